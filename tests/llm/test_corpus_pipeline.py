"""The stages on odd rows, and what each takes out."""

import random

import pytest

import corpus_pipeline
from reelgraph.settings import stored

from .odd_rows import documents, empty


def _run(spark, docs):
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, "unused"), "stage")
        assert name == "packing" or out.columns == docs.columns
        kept.append(out)
        docs = out
    return kept


def test_stages_take_effect(spark):
    rnd = random.Random(12)
    word = lambda: "".join(rnd.choices("aeinorst", k=rnd.randint(1, 9)))
    texts = [" ".join(word() for _ in range(200)) for _ in range(120)]
    # Made-up rows: copies of one text, an address to hide, and a text too short to keep.
    texts += [texts[0], texts[0] + " more", texts[1] + " write to ann@example.org", "too short"]
    docs = documents(spark, texts)
    quality, copies, private, mixed, packed = _run(spark, docs)
    assert {r.doc_id for r in quality.collect()} == set(range(123))
    left = {r.doc_id for r in copies.collect()}
    assert left >= set(range(120)) and left.isdisjoint({120, 121})
    assert not private.where("text LIKE '%ann@%'").count()
    words = lambda df: sum(len(r.text.split()) for r in df.collect())
    assert abs(words(mixed) - 1.5 * words(private)) < 1000
    assert packed.count() and packed.where("length > 2048").count() == 0


@pytest.mark.parametrize("make", [documents, empty])
def test_odd_rows_and_nothing(spark, make):
    assert _run(spark, make(spark))[-1].columns[0] == "doc_id"
