"""Allow or block pages by their address.

Rules name hosts and leading paths; the longest that fits decides.  Addresses no
rule fits are judged by two character models, one learnt from allowed and one from
blocked addresses: the difference of their log-likelihoods per character, cut where
it best tells held-out addresses apart.

The models are Markov chains of variable order: the next character is predicted
from the longest context seen, and each context leaves its rarer continuations to
the shorter one in proportion to how many different characters have followed it
(Witten-Bell smoothing).  They are fitted on all different addresses that a rule
decides: the tasks count their runs of ``ORDER`` + 1 characters, and only those counts
make the models, which grow with the variety of the addresses and not with their number.
The cut is set on all of them too: each half is judged by models of the other half.

Edge cases: a null address, or one without ``://``, has an empty host and path.  If
the rules allow or block nothing, or a single address, there is nothing to learn and
addresses without a rule are allowed.  Repeated rows get the same verdict.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Decimal places of scores; the cut is set on the number of addresses at each score.
PLACES = 4
START = "\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

RULES = (("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW),
         ("net/es/", BLOCK), ("net/fr/", BLOCK))


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def runs(text: str, order: int = ORDER) -> Iterator[str]:
    """Every character of the text, and its end, after the ``order`` characters before it."""
    padded = START * order + text + START
    return (padded[i:i + order + 1] for i in range(len(text) + 1))


class MarkovModel:
    """Log-probabilities of continuations seen, and what contexts leave to shorter ones."""

    def __init__(self, texts: Iterable[str] = (), order: int = ORDER,
                 counted: Iterable[tuple[str, int]] = ()):
        """From texts, from counted :func:`runs` of texts, or from both."""
        self.order = order
        counts: dict[str, Counter] = defaultdict(Counter)
        for run, n in chain(((r, 1) for t in texts for r in runs(t, order)), counted):
            for k in range(order + 1):
                counts[run[order - k:order]][run[order]] += n
        self.seen: dict[str, float] = {}
        self.left: dict[str, float] = {}
        alphabet = 1 / 0x110000
        chance: dict[str, float] = {}
        for context in sorted(counts, key=len):
            follow = counts[context]
            total, kinds = sum(follow.values()), len(follow)
            self.left[context] = math.log(kinds / (total + kinds))
            for char, n in follow.items():
                shorter = chance[context[1:] + char] if context else alphabet
                p = chance[context + char] = (n + kinds * shorter) / (total + kinds)
                self.seen[context + char] = math.log(p)
        self.unknown = math.log(alphabet)

    def log_likelihood(self, text: str) -> float:
        """Per character, the end of the text included."""
        padded, total = START * self.order + text + START, 0.0
        for i in range(self.order, len(padded)):
            for k in range(self.order, -1, -1):
                p = self.seen.get(padded[i - k:i + 1])
                if p is not None:
                    total += p
                    break
                total += self.left.get(padded[i - k:i], 0.0)
            else:
                total += self.unknown
        return total / (len(text) + 1)


def best_cut(scores: Iterable[tuple[float, int, int]]) -> float:
    """The cut above which the shares of both verdicts that are told right are largest,
    from (score, allowed addresses, blocked addresses)."""
    scores = sorted(scores)
    allowed, blocked = (sum(s[i] for s in scores) for i in (1, 2))
    best, at, gain = 0.0, scores[0][0], 0.0
    for (score, good, bad), (after, *_) in zip(scores, scores[1:]):
        gain += bad / blocked - good / allowed
        if gain > best:
            best, at = gain, (score + after) / 2
    return at


def _counted_runs(known: DataFrame) -> dict[tuple[str, int], list[tuple[str, int]]]:
    """How often each run of characters occurs, by verdict and half."""
    def count(batches):
        for batch in batches:
            found = Counter((v, h, r) for a, v, h in zip(*(c.to_pylist() for c in batch.columns))
                            for r in runs(a))
            verdicts, halves, texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(verdicts, pa.string()), pa.array(halves, pa.int32()),
                 pa.array(texts, pa.string()), pa.array(found.values(), pa.int64())],
                ["verdict", "half", "run", "n"])

    rows = (known.mapInArrow(count, "verdict string, half int, run string, n bigint")
            .groupBy("verdict", "half", "run").agg(F.sum("n").alias("n")))
    counted = defaultdict(list)
    for r in rows.toLocalIterator():
        counted[r.verdict, r.half].append((r.run, r.n))
    return counted


def _score(models: tuple[MarkovModel, MarkovModel], address: str) -> float:
    allowed, blocked = models
    return round(allowed.log_likelihood(address) - blocked.log_likelihood(address), PLACES)


def _cut(known: DataFrame, counted: dict[tuple[str, int], list[tuple[str, int]]]) -> float:
    """The best cut for all known addresses, each judged by models of the other half."""
    models = known.sparkSession.sparkContext.broadcast(
        [tuple(MarkovModel(counted=counted[v, 1 - half]) for v in (ALLOW, BLOCK)) for half in (0, 1)])

    def scores(batches):
        for batch in batches:
            addresses, verdicts, halves = batch.columns
            found = [_score(models.value[h], a)
                     for a, h in zip(addresses.to_pylist(), halves.to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), verdicts],
                                             ["score", "verdict"])

    rows = known.mapInArrow(scores, "score double, verdict string").groupBy("score").agg(
        F.count_if(F.col("verdict") == ALLOW), F.count_if(F.col("verdict") == BLOCK)).collect()
    models.unpersist()
    return best_cut(map(tuple, rows))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per row of ``pages(page_id, url)``: page_id, host, path, rule,
    score (null if a rule decided) and verdict."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.select("*", F.concat("host", "path").alias("address"),
                         matching_rule(F.col("host"), F.col("path"), rules).alias("_r")).select(
        "page_id", "host", "path", "address", "_r.rule", "_r.verdict")
    half = F.pmod(F.xxhash64("address"), F.lit(2)).cast("int").alias("half")
    known = ruled.where(F.col("verdict").isNotNull()).select("address", "verdict").distinct().select(
        "address", "verdict", half)
    counted = _counted_runs(known)
    if len(counted) < 4:
        return ruled.select("page_id", "host", "path", "rule", F.lit(None).cast("double")
                            .alias("score"), F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
    cut = _cut(known, counted)
    models = pages.sparkSession.sparkContext.broadcast(tuple(
        MarkovModel(counted=chain(counted[v, 0], counted[v, 1])) for v in (ALLOW, BLOCK)))
    names = ["page_id", "host", "path", "rule", "score", "verdict"]

    def rows(batches):
        for batch in batches:
            page, host, path, address, rule, verdict = batch.columns
            scores = [None if v is not None else _score(models.value, t)
                      for v, t in zip(verdict.to_pylist(), address.to_pylist())]
            verdicts = [v or (ALLOW if s >= cut else BLOCK)
                        for v, s in zip(verdict.to_pylist(), scores)]
            yield pa.RecordBatch.from_arrays(
                [page, host, path, rule, pa.array(scores, pa.float64()),
                 pa.array(verdicts, pa.string())], names)

    page_type = dict(ruled.dtypes)["page_id"]
    return ruled.mapInArrow(rows, f"page_id {page_type}, host string, path string, rule string, "
                            "score double, verdict string")
