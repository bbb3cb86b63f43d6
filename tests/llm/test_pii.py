"""Spans against the plain patterns, and what disclosing terms are."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelgraph.llm import pii

from .odd_rows import TEXTS, documents, empty

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, hit):
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in
                   enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(PLAIN)
             for m in re.finditer(PLAIN[kind], text or "") if _valid(kind, m[0])]
    return ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_spans_equal_the_plain_patterns(spark):
    got = pii.find(documents(spark)).select("text", pii.written(F.col("_spans")).alias("s"))
    rows = got.collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        assert r.s == plain_spans(r.text), r.text
    assert sum(bool(r.s) for r in rows) >= 5


def test_sanitised_text_keeps_all_else(spark):
    docs = documents(spark)
    clean = pii.sanitise(docs)
    assert clean.columns == docs.columns
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert by_id[0] is None and by_id[5] == TEXTS[5]
    assert by_id[14] == "\U0001f600 [PHONE], [CARD] at [IP] by [EMAIL]"
    assert "ann.lee" not in by_id[10]


def test_a_term_that_only_stands_with_a_value_discloses_it(spark):
    # Made-up names and numbers: Quentin always stands beside one address,
    # "writes" beside it and everywhere else.
    with_name = [f"w{i} v{i} Quentin writes from q@example.org on w{i + 50} v{i + 50}"
                 for i in range(6)]
    copies = ["once upon Ramona told r@example.org about it"] * 9
    other = [f"nobody writes anything from here on {i} {i * 7}" for i in range(300)]
    docs = documents(spark, with_name + copies + other + ["and quentin left alone"])
    rows = {r.doc_id: r for r in pii.find(docs).select(
        "doc_id", "text", pii.written(F.col("_spans")).alias("s")).collect()}
    assert "term:6:13" in rows[0].s and "email" in rows[0].s
    assert rows[len(rows) - 1].s == "term:4:11"
    assert "term" not in rows[7].s  # nine copies are one observation
    assert rows[20].s == ""
    clean = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert clean[0] == "w0 v0 [TERM] writes from [EMAIL] on w50 v50"


def test_copies_do_not_hide_a_disclosing_term(spark):
    # Made-up name and number, in three texts of which there are twenty copies each.
    texts = [f"w{i} Quentin answers from desk{i} +1 555 010 7713 from v{i} on" for i in range(3)]
    other = [f"nobody answers calls from here {i} {i * 7} on" for i in range(300)]
    docs = documents(spark, texts * 20 + other)
    clean = {r.text for r in pii.sanitise(docs).where("text LIKE 'w%'").collect()}
    assert clean == {f"w{i}  answers from desk{i} [PHONE] from v{i} on" for i in range(3)}


def test_names_at_the_edge_of_a_text(spark):
    # Made-up names and numbers.
    texts = ([f"Smith: +1 555 010 7713 room{i} here now" for i in range(3)]
             + [f"now here room{i} +1 555 010 8824 Jones" for i in range(3)])
    other = [f"nobody here now room{i % 3} {i} {i * 7}" for i in range(300)]
    clean = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts + other)).collect()}
    assert [clean[i] for i in range(6)] == (
        [f": [PHONE] room{i} here now" for i in range(3)]
        + [f"now here room{i} [PHONE] " for i in range(3)])


def test_spellings_of_a_value_are_one_value(spark):
    # Made-up name and number.
    texts = ["one Quentin desk1 +1 (055) 501-7713 here", "two Quentin desk2 +10555017713 here",
             "three Quentin desk3 +1 055 501 7713 here"]
    other = [f"nobody here one two three desk{i % 4} {i} {i * 7}" for i in range(300)]
    clean = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts + other)).collect()}
    assert [clean[i] for i in range(3)] == [
        "one  desk1 [PHONE] here", "two  desk2 [PHONE] here", "three  desk3 [PHONE] here"]


def test_short_names_disclose_too(spark):
    # Made-up name and number.
    texts = [f"w{i} Li answers +1 555 010 7713 from v{i} on" for i in range(3)]
    other = [f"nobody answers from here on {i} {i * 7}" for i in range(300)]
    clean = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts + other)).collect()}
    assert [clean[i] for i in range(3)] == [f"w{i}  answers [PHONE] from v{i} on" for i in range(3)]


def measured(texts, min_contexts=3):
    """{term: disclosure} of all terms, counted text by text."""
    texts = {t for t in texts}
    around, holding, with_value = defaultdict(set), defaultdict(set), defaultdict(set)
    for t in texts:
        for term in set(re.findall(r"\w+", t.lower())):
            holding[term].add(t)
        for m in re.finditer(PLAIN["email"], t):
            before = re.findall(r"\w+", t[:m.start()].lower())[::-1][:5]
            after = re.findall(r"\w+", t[m.end():].lower())[:5]
            with_value[m[0]].add(t)
            for term in {*before, *after}:
                around[term, m[0]].add((tuple(before), tuple(after), t))
    found = {}
    for (term, value), seen in around.items():
        if len({s[:2] for s in seen}) >= min_contexts and len(with_value[value]) < len(texts):
            both, rare = len({s[2] for s in seen}), len(texts) / len(with_value[value])
            told = math.log(rare * both / len(holding[term])) / math.log(rare)
            found[term] = max(found.get(term, -9), told)
    return found


def test_disclosure_equals_counting_text_by_text(spark):
    # Made-up words and addresses.
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "uvwxyz"]
    texts = []
    for _ in range(400):
        who = rng.randrange(12)
        text = rng.choices(words, k=6)
        if rng.random() < 0.4:
            text[2:2] = [words[who], f"{words[who]}@example.org"]
        texts += [" ".join(text)] * rng.choice([1, 1, 1, 4])
    docs = documents(spark, texts, extra=False).select("text")
    found = pii.with_spans(docs)
    got = {r.term: r.disclosure for r in pii.disclosing_terms(
        docs, found, generalise_at=0.5).collect()}
    want = {t: d for t, d in measured(texts).items() if d >= 0.5}
    assert len(want) >= 5
    assert got == pytest.approx(want)


def test_places_after_many_values(spark):
    # Made-up addresses.
    text = " ".join(f"x{'y' * (i % 7)} a{i}@b.example" for i in range(1500))
    row = pii.with_spans(spark.createDataFrame([(text,)], "text string")).select(
        pii.written(F.col("_spans"))).first()
    assert row[0] == plain_spans(text)


def test_nothing(spark):
    assert pii.find(empty(spark)).count() == 0
    assert pii.sanitise(empty(spark)).count() == 0
