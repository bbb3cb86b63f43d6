"""Counts against a plain computation; outliers of made groups."""

import random
import re
from collections import Counter

from reelgraph.llm import quality

from .odd_rows import TEXTS, documents, empty


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
             for j in range(8)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in set(lines[:i])
              for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(again))


def test_counts():
    rnd = random.Random(4)
    some = [" ".join(rnd.choice("ab") for _ in range(rnd.randrange(60))) for _ in range(200)]
    lines = ["\n".join(rnd.choice(["a b", "a b ", "", " ", "é #"]) for _ in range(9))
             for _ in range(50)]
    for text in [t for t in TEXTS if len(t or "") < 10_000] + some + lines:
        assert quality.statistics(None if text is None else text.encode())[:5] == plain_counts(text)


def _clean(rnd, lang):
    letters = "aeinorst" if lang == "a" else "bdglmpuvxyz"
    size = int(20 * 10 ** rnd.uniform(0.05, 2))
    words = ["".join(rnd.choices(letters, k=rnd.randint(1, 10 if lang == "a" else 14)))
             for _ in range(size)]
    return " ".join(w.capitalize() if rnd.random() < 0.1 else w for w in words)


def test_junk_is_rejected_and_clean_text_kept(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(1500):
        lang, source = rnd.choice("ab"), rnd.choice(["x", "x", "x", "y", None])
        text, junk = _clean(rnd, lang), i % 5 == 0
        if junk:
            text = [re.sub(" ", "### ", text), text.upper() + " A" * 30,
                    re.sub(r"(\S+) ", r"\1 \1 \1 \1 ", text)][i % 3]
        rows.append((i, text, lang, source, junk))
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, kept boolean")
    kept = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i, *_, junk in rows if not junk)
    assert sum(kept[i] for i, *_, junk in rows if junk) <= 6


def test_small_sources_are_judged_by_their_language(spark):
    rnd = random.Random(7)
    rows = [(i, _clean(rnd, "a"), "a", "large") for i in range(400)]
    rows += [(i, re.sub(" ", "### ", _clean(rnd, "a")), "a", "small") for i in range(400, 460)]
    rows += [(i, re.sub(" ", "### ", _clean(rnd, "a")), "rare", "other") for i in range(460, 480)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = quality.judge(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(480))
    assert {r.doc_id for r in found if r.kept} == set(range(400))


def test_a_few_documents_are_judged_too(spark):
    rnd = random.Random(9)
    rows = [(i, _clean(rnd, "a")) for i in range(40)]
    rows += [(40, re.sub(" ", "### ", _clean(rnd, "a")))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "'a' AS lang", "'x' AS source")
    assert {r.doc_id for r in quality.judge(docs).collect() if r.kept} == set(range(40))


def test_odd_rows_and_nothing(spark):
    rows = quality.judge(documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 3
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].base_failed and not by_id[0].kept
    assert by_id[16].n_repeat_words == 2000 and not by_id[16].kept
    assert quality.judge(empty(spark)).count() == 0


def test_chi_square():
    assert abs(quality.chi_square_at(0.95, 4) - 9.4877) < 1e-3
    assert abs(quality.chi_square_at(0.95, 6) - 12.5916) < 1e-3
