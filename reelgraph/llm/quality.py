"""Quality rules for documents: fixed limits, then outliers of each source.

What counts as odd differs by language and source, so a document's statistics are
judged against the bulk of its own group.  The bulk is found by the minimum
covariance determinant: of all subsets holding ``SHARE`` of a group, that whose
covariance has the smallest determinant, reached by concentration steps (estimate,
keep the nearest rows, estimate again) from medians and absolute deviations.  Junk
may thus fill a large part of a group without hiding itself.  Documents too far
from the centre by Mahalanobis distance are rejected.

The statistics are shares and means over a text.  They are transformed so that
their spread depends neither on their level (arcsine of the square root) nor on the
text's length (short texts vary more), and no spread is taken to be below FLOOR, so
that a rare sign in an otherwise even group is not an outlier.

Each step is a few grouped aggregates that begin on the map side; a group is never
gathered, and what comes out has one row per group.

Edge cases: a null text is an empty one and fails the fixed limits.  Null languages
and sources are groups of their own.  Sources with fewer than ``MIN_GROUP`` documents are
judged by all documents of their language, rare languages by all documents, however many
there are.  Repeated rows are judged alike.  Texts of any length are measured whole.  Other
columns, whatever their names, are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import stored

WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
SHARE, MIN_GROUP = 0.6, 100
#: Words from which on a longer text is not expected to vary less.
STEADY_WORDS = 200
FLOOR = 0.35
#: Share of normally distributed documents that the distance may reject.
REJECTED = 1e-6
AXES = ("word_length", "symbols", "capitals", "stutter")

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(128, 192))
_MULTIPLIER = 0x9E3779B97F4A7C15


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that stand in a window of ``window`` words found twice or more.

    Windows are compared by a rolling hash first; only where hashes repeat are the
    words themselves compared.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(_MULTIPLIER) + ids[i:i + n] + np.uint64(1)
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    likely = np.flatnonzero(count[place] > 1)
    if not len(likely):
        return 0
    rows = [ids[i:i + window].tobytes() for i in likely]
    seen = Counter(rows)
    cover = np.zeros(len(words) + 1, np.int64)
    starts = likely[[seen[r] > 1 for r in rows]]
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + window, -1)
    return int((np.cumsum(cover) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(lines) < 2:
        return 0
    seen: set[bytes] = set()
    again = 0
    for line in lines:
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    return again


def _angle(share: float) -> float:
    return math.asin(math.sqrt(min(1.0, share)))


def statistics(text: bytes | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, *AXES)."""
    text = text or b""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.translate(None, _CONTINUATION))
    symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    same = sum(map(bytes.__eq__, words, words[1:])) if n > 1 else 0
    axes = (math.log(chars / n) if n else 0.0, _angle(symbols / max(chars, 1)),
            _angle(capitals / max(chars, 1)), _angle(same / max(n, 1)))
    return (n, chars, symbols, repeated_lines(text), repeated_words(words), *axes)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """Statistics of ``docs(doc_id, text, lang, source)``, without the texts."""
    names = ["doc_id", "lang", "source", *COUNTS, *AXES]
    types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(AXES)

    def rows(batches):
        for batch in batches:
            found = [statistics(t.as_py()) for t in batch.column(3).cast(pa.large_binary())]
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(3)]
                + [pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"),
                       F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, lang string, source string, "
        + ", ".join([f"{c} bigint" for c in COUNTS] + [f"{c} double" for c in AXES]))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _grouped(stats: DataFrame) -> DataFrame:
    """Add ``group``, by which a document is judged: language and source, or less where
    there are few documents; and ``fits``, all groups in use that it belongs to."""
    by_source = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("_n"))
    by_lang = by_source.groupBy("lang").agg(F.sum("_n").alias("_m"), F.min("_n").alias("_least"))
    by_lang = by_lang.crossJoin(by_lang.agg(F.min("_m").alias("_rarest")))
    both = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    alone = F.to_json(F.struct("lang"), {"ignoreNullFields": "false"})
    group = (F.when(F.col("_n") >= MIN_GROUP, both).when(F.col("_m") >= MIN_GROUP, alone)
             .otherwise(""))
    language_used = (F.col("_least") < MIN_GROUP) & (F.col("_m") >= MIN_GROUP)
    fits = F.array_distinct(F.array_compact(F.array(
        group, F.when(language_used, alone), F.when(F.col("_rarest") < MIN_GROUP, ""))))
    groups = stored(
        by_source.join(by_lang.withColumnRenamed("lang", "_l"), F.col("lang").eqNullSafe(
            F.col("_l"))).select(
            F.col("lang").alias("_l"), F.col("source").alias("_s"),
            group.alias("group"), fits.alias("fits")), "quality_groups")
    return stats.join(groups, stats.lang.eqNullSafe(groups._l)
                      & stats.source.eqNullSafe(groups._s)).drop("_l", "_s")


def chi_square(x: float, even: int) -> float:
    """Distribution function of the chi-square law with an even number of degrees."""
    term, total = 1.0, 1.0
    for i in range(1, even // 2):
        term *= x / 2 / i
        total += term
    return 1 - math.exp(-x / 2) * total


def chi_square_at(share: float, even: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square(mid, even) < share else (low, mid)
    return high


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` by the model columns beside it."""
    d = len(AXES)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    return sum((F.col("inverse")[i * d + j] * off[i] * off[j]
                for i in range(d) for j in range(d)), F.lit(0.0))


MODEL = "group string, centre array<double>, inverse array<double>, size double"


def _invert(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Models from means and mean products, one row per group."""
    d = len(AXES)
    grow = SHARE / chi_square(chi_square_at(SHARE, d), d + 2)
    for m in moments:
        centre = np.array(m["mean"].tolist(), float).reshape(-1, d)
        products = np.array(m["products"].tolist(), float).reshape(-1, d, d)
        spread = products - centre[:, :, None] * centre[:, None, :]
        spread = grow * spread + FLOOR ** 2 * np.eye(d)
        yield pd.DataFrame({
            "group": m["group"], "centre": list(centre),
            "inverse": list(np.linalg.inv(spread).reshape(-1, d * d)),
            "size": np.linalg.slogdet(spread)[1]})


def _moments(rows: DataFrame) -> DataFrame:
    d = range(len(AXES))
    return rows.groupBy("group").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in d]).alias("mean"),
        F.array(*[F.avg(F.col("x")[i] * F.col("x")[j]) for i in d for j in d])
        .alias("products"))


def robust_models(points: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """The concentrated centre and inverse covariance of each group of
    ``points(group, x)``; steps end when no determinant shrinks by more than the
    share ``tolerance``, which is well above what approximate quantiles sway."""
    d = len(AXES)
    spread = points.groupBy("group").agg(F.array(*[
        F.percentile_approx(F.abs(F.col("x")[i]), F.lit(0.5)) * 1.4826 for i in range(d)])
        .alias("s"))
    models = stored(spread.select(
        "group", F.array(*[F.lit(0.0)] * d).alias("centre"),
        F.array(*[1 / (F.col("s")[i] ** 2 + FLOOR ** 2) if i == j else F.lit(0.0)
                  for i in range(d) for j in range(d)]).alias("inverse"),
        F.lit(math.inf).alias("size")), "quality_models")
    while True:
        near = points.join(models, "group").select("group", "x", _distance().alias("_d"))
        limits = stored(near.groupBy("group").agg(
            F.percentile_approx("_d", F.lit(SHARE), F.lit(1000)).alias("_limit"))
            .join(models, "group"), "quality_limits")
        core = points.join(limits, "group").where(_distance() <= F.col("_limit"))
        new = stored(_moments(core).mapInPandas(_invert, MODEL), "quality_models")
        better = new.join(models.select("group", F.col("size").alias("_old")), "group").where(
            F.col("size") < F.col("_old") - tolerance)
        done = better.isEmpty()
        models = new
        if done:
            return models


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, source, the counts, base_failed,
    distance (null if all of its group fails the fixed limits) and kept."""
    stats = stored(measured(docs), "quality_statistics")
    grouped = (_grouped(stats.withColumn("base_failed", base_failed()))
               .withColumn("_fit", F.explode("fits"))
               .withColumn("own", F.col("_fit") == F.col("group"))
               .withColumn("group", F.col("_fit")).drop("fits", "_fit"))
    medians = stored(grouped.groupBy("group").agg(
        F.array(*[F.percentile_approx(a, F.lit(0.5), F.lit(1000)) for a in AXES]).alias("_mid")),
        "quality_medians")
    weight = F.sqrt(F.col("n_words") * STEADY_WORDS / (F.col("n_words") + STEADY_WORDS))
    x = F.array(*[(F.col(a) - F.col("_mid")[i]) * weight for i, a in enumerate(AXES)])
    points = stored(grouped.join(medians, "group").withColumn("x", x)
                    .drop("_mid", *AXES), "quality_points")
    models = robust_models(points.where(~F.col("base_failed"))
                           .select("group", "x"))
    judged = points.where("own").join(models, "group", "left").withColumn("distance", _distance())
    limit = chi_square_at(1 - REJECTED, len(AXES))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))
    return judged.select("doc_id", "lang", "source", *COUNTS, "base_failed", "distance",
                         kept.alias("kept"))
