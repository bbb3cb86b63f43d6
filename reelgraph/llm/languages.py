"""The language of web pages, from their text and from what surrounds it.

Four sources of evidence are combined by Bayes' rule:

- the main text's likelihood under byte four-gram models, learnt from all documents
  whose language is known;
- the language that the markup declares, weighed by how often pages that declare it
  are in fact written in each language;
- the suffix of the address, weighed likewise;
- the languages of the host's other pages as a prior.  A host with few pages leans on
  its domain, a domain with few pages on all pages.

Those weights and priors are sums of text-only probabilities over grouped pages; a
page's own share is taken out again, so no page confirms itself.  A long text decides
alone, a short or empty one is settled by the rest.

Edge cases: null texts, addresses and declarations are empty ones; an empty value is
evidence like any other.  Documents without a language are not learnt from; if none has
one, all languages are null.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import stored
from . import extraction
from .urls import host_and_path

BUCKETS = 1 << 14
GRAM = 4
#: Grams from which on more text adds little: they repeat words and topics.
ENOUGH = 100
SMOOTHING = 0.5
#: Pages that a wider group's languages count for.
PRIOR_PAGES = 5.0
CHUNK = 1 << 22


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Bucket of each run of four bytes, A-Z lower-cased, ``CHUNK`` runs at a time."""
    all_bytes = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    for at in range(0, len(all_bytes) - GRAM + 1, CHUNK):
        b = all_bytes[at:at + CHUNK + GRAM - 1].astype(np.uint32)
        h = np.zeros(len(b) - GRAM + 1, np.uint32)
        for i in range(GRAM):
            h = h * np.uint32(0x01000193) ^ b[i:len(b) - GRAM + 1 + i]
        yield (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all of ``docs(text, lang)`` with a language."""
    def rows(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).cast(pa.large_binary()),
                                  batch.column(1).to_pylist()):
                if lang not in counts:
                    counts[lang] = np.zeros(BUCKETS, np.int64)
                for grams in _grams(text.as_py() or b""):
                    counts[lang] += np.bincount(grams, minlength=BUCKETS)
        for lang, count in counts.items():
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(count[at])],
                ["lang", "bucket", "n"])

    return (docs.where(F.col("lang").isNotNull()).select(F.col("text").cast("string"), "lang")
            .mapInArrow(rows, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, per language, the log-probability of each bucket: as many
    numbers as there are languages times BUCKETS, whatever the number of documents."""
    found = gram_counts(docs).toPandas()
    langs = sorted(found["lang"].unique())
    table = np.full((len(langs), BUCKETS), SMOOTHING)
    table[found["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int),
          found["bucket"].to_numpy(int)] += found["n"].to_numpy()
    return langs, np.log(table / table.sum(1, keepdims=True))


def text_probabilities(text: str, model: np.ndarray) -> np.ndarray:
    """Each language's probability by the text alone."""
    total, n = np.zeros(len(model)), 0
    for grams in _grams(text.encode()):
        total += model[:, grams].sum(1)
        n += len(grams)
    score = total * ENOUGH / (n + ENOUGH)
    p = np.exp(score - score.max())
    return p / p.sum()


HTML_TAG = r"(?i)<html\b[^>]*"
DECLARED = r"""(?i)\slang\s*=\s*["']?([a-z]{2,3})"""


def _evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """(page_id, declared, suffix, domain, host, p) for every page."""
    names = ["page_id", "declared", "host", "p"]
    content = extraction.trained()

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sources = [s or "" for s in part.column(3).to_pylist()]
                p = [text_probabilities(t, model).tolist()
                     for t in extraction.main_texts(sources, content)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(p, pa.list_(pa.float64()))], names)

    declared = F.lower(F.coalesce(F.regexp_extract(
        F.regexp_extract("html", HTML_TAG, 0), DECLARED, 1), F.lit("")))
    found = pages.select(F.col("page_id").cast("bigint"), declared.alias("declared"),
                         host_and_path(F.col("url"))[0].alias("host"), "html").mapInArrow(
        rows, "page_id bigint, declared string, host string, p array<double>")
    return found.select("*", F.substring_index("host", ".", -1).alias("suffix"),
                        F.substring_index("host", ".", -2).alias("domain"))


def _sums(e: DataFrame, keys: Sequence[str], n: int, name: str) -> DataFrame:
    return e.groupBy(*keys).agg(F.array(*[F.sum(F.col("p")[i]) for i in range(n)]).alias(name))


def _total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda x, y: x + y)


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)``: page_id, lang, probability,
    text_lang (by the text alone) and declared.  ``docs(text, lang)`` teaches the
    languages' texts."""
    langs, model = text_model(docs)
    if not langs:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double")
                            .alias("probability"), none.alias("text_lang"), none.alias("declared"))
    n = len(langs)
    e = stored(_evidence(pages, model), "language_evidence")
    everywhere = [x or 0.0 for x in e.agg(*[F.sum(F.col("p")[i]) for i in range(n)]).first()]
    pages_in_all = sum(everywhere)
    hosts = _sums(e, ["domain", "host"], n, "on_host")
    domains = _sums(e, ["domain"], n, "on_domain")
    joined = e
    for table, keys in ((stored(hosts.join(domains, "domain").drop("domain"), "language_hosts"),
                         "host"),
                        (stored(_sums(e, ["declared"], n, "by_markup"), "language_markup"),
                         "declared"),
                        (stored(_sums(e, ["suffix"], n, "by_suffix"), "language_suffixes"),
                         "suffix")):
        joined = joined.join(table, keys)

    own = lambda i: F.col("p")[i]
    others = lambda name, i: F.greatest(F.col(name)[i] - own(i), F.lit(0.0))

    def share(name: str, i: int, wider: Column) -> Column:
        """Of a group's other pages, those in language i, filled up by ``wider``."""
        return ((others(name, i) + PRIOR_PAGES * wider)
                / (F.greatest(_total(F.col(name)) - 1, F.lit(0.0)) + PRIOR_PAGES))

    def likelihood(name: str, i: int) -> Column:
        """How often pages in language i carry this page's value."""
        usual = _total(F.col(name)) / pages_in_all
        return (others(name, i) + usual) / (F.greatest(F.lit(everywhere[i]) - own(i), F.lit(0.0)) + 1)

    scores = []
    for i in range(n):
        anywhere = F.lit((everywhere[i] + 1) / (pages_in_all + n))
        prior = share("on_host", i, share("on_domain", i, anywhere))
        scores.append(F.greatest(own(i), F.lit(1e-300)) * prior * likelihood("by_markup", i)
                      * likelihood("by_suffix", i))
    best = F.array_max(F.array(*[F.struct(s.alias("score"), F.lit(lang).alias("lang"))
                                 for s, lang in zip(scores, langs)]))
    text_best = F.array_max(F.array(*[F.struct(own(i), F.lit(lang).alias("lang"))
                                      for i, lang in enumerate(langs)]))
    return joined.select("page_id", "declared", best.alias("_b"), text_best["lang"]
                         .alias("text_lang"), sum(scores, F.lit(0.0)).alias("_all")).select(
        "page_id", F.col("_b.lang").alias("lang"), (F.col("_b.score") / F.col("_all"))
        .alias("probability"), "text_lang", F.nullif("declared", F.lit("")).alias("declared"))
