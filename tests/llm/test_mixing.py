"""Targets, nested thresholds and repeatability of the source mix."""

import re

from pyspark.sql import functions as F

from reelgraph.llm import mixing

from .odd_rows import TEXTS, documents, empty


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Reshare the excess until no target is above its cap."""
    names = sorted((k for k in sizes if k is not None)) + [k for k in sizes if k is None]
    w = {k: weights[i % len(weights)] for i, k in enumerate(names)}
    full, budget = set(), share * sum(sizes.values())
    while True:
        rest = budget - sum(most * sizes[k] for k in full)
        total = sum(w[k] for k in names if k not in full)
        out = {k: most * sizes[k] if k in full else rest * w[k] / total for k in names}
        over = {k for k in names if out[k] > most * sizes[k] + 1e-9}
        if not over:
            return out
        full |= over


def _many(spark, n=4000):
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(
        F.concat(F.lit("s"), F.col("id") % 5))
    return spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"),
                                 F.repeat(F.lit("a b "), (F.col("id") % 40).cast("int"))
                                 .alias("text"))


def test_words_are_counted_as_stated(spark):
    got = documents(spark).select("text", mixing.count_words(F.col("text")).alias("n")).collect()
    for r in got:
        assert r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")), r.text


def test_sources_come_near_their_targets(spark):
    rows = mixing.document_shares(_many(spark)).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    want = plain_targets(sizes)
    assert len(rows) == 4000 and len(want) == 7
    for k in want:
        assert abs(target[k] - want[k]) < 1e-6 * max(want[k], 1)
        assert abs(taken[k] - want[k]) <= 80


def test_mix_repeats_rows_and_reruns_agree(spark):
    docs = _many(spark)
    shares = {r.doc_id: (r.size, r.taken) for r in mixing.document_shares(docs).collect()}
    again = {r.doc_id: (r.size, r.taken)
             for r in mixing.document_shares(docs.repartition(5)).collect()}
    assert shares == again
    counts = {r.doc_id: r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()}
    for doc, (size, taken) in shares.items():
        assert counts.get(doc, 0) * size == taken


def test_larger_budgets_take_supersets(spark):
    docs = _many(spark).where("source = 'hot'")
    taken = [{r.doc_id for r in mixing.document_shares(docs, share=s).collect() if r.taken}
             for s in (0.3, 0.6)]
    assert taken[0] < taken[1]


def test_odd_rows_and_nothing(spark):
    docs = documents(spark)
    assert mixing.document_shares(docs).count() == len(TEXTS) + 3
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.document_shares(empty(spark)).count() == 0
    assert mixing.mix(empty(spark)).count() == 0
