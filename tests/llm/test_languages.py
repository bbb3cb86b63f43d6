"""Held-out accuracy with and without text, and odd pages."""

import random

import numpy as np
import pytest

from reelgraph.llm import languages

LETTERS = {"aa": "aeinorst", "bb": "bdglmpuv", "cc": "aekmtxyz"}


def _text(rnd, lang, words):
    return " ".join("".join(rnd.choices(LETTERS[lang], k=rnd.randint(2, 7))) for _ in range(words))


def test_evidence_beyond_the_text_helps(spark):
    rnd = random.Random(11)
    docs = spark.createDataFrame(
        [(_text(rnd, lang, 60), lang) for lang in LETTERS for _ in range(60)]
        + [("not labelled", None), (None, "aa")], "text string, lang string")
    rows, truth = [], {}
    for i in range(900):
        lang = rnd.choice(list(LETTERS))
        words = rnd.choice([0, 1, 40])
        declared = lang if rnd.random() < 0.8 else rnd.choice(["aa", "xx", ""])
        host = f"h{rnd.randrange(3)}.site.{lang}" if rnd.random() < 0.7 else f"h{i}.mixed.org"
        truth[i] = lang, words
        rows.append((i, f"http://{host}/x", f'<html lang="{declared}"><article><p>'
                     f"{_text(rnd, lang, words)}</p></article></html>"))
    rows += [(None, None, None), (1000, "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr(
        "*", "1 AS p", "2 AS host", "3 AS declared")
    found = languages.identify(pages, docs).collect()
    assert len(found) == len(rows) and all(0 < r.probability <= 1 for r in found)
    right = {w: [] for w in (0, 1, 40)}
    by_text = {w: [] for w in (0, 1, 40)}
    for r in found:
        if r.page_id in truth:
            lang, words = truth[r.page_id]
            right[words].append(r.lang == lang)
            by_text[words].append(r.text_lang == lang)
    share = lambda x: sum(x) / len(x)
    assert share(right[40]) >= 0.99
    assert share(right[0]) >= share(by_text[0]) + 0.3
    assert share(right[1]) >= 0.9


def test_probabilities_equal_counting_page_by_page(spark):
    rnd = random.Random(3)
    docs = spark.createDataFrame([(_text(rnd, lang, 40), lang) for lang in LETTERS for _ in range(9)],
                                 "text string, lang string")
    langs, model = languages.text_model(docs)
    pages = []
    for i in range(60):
        lang, domain = rnd.choice(langs), rnd.choice(["one.aa", "two.bb", "three.aa"])
        pages.append((i, f"www{i % 3}.{domain}", rnd.choice([lang, "xx", ""]),
                      _text(rnd, lang, rnd.choice([0, 1, 2]))))
    html = "<!--" + " " * 5000 + '--><html x lang="{}"><article><p>{}</p></article></html>'
    df = spark.createDataFrame([(i, f"http://{host}/", html.format(declared, text))
                                for i, host, declared, text in pages],
                               "page_id int, url string, html string")
    p = np.array([languages.text_probabilities(text, model) for *_, text in pages])
    want = {}
    for i, host, declared, _ in pages:
        def others(same):
            chosen = [k for k, page in enumerate(pages) if k != i and same(page)]
            return p[chosen].sum(0), len(chosen)

        prior = (p.sum(0) + 1) / (len(pages) + len(langs))
        for same in (lambda q: q[1][5:] == host[5:], lambda q: q[1] == host):
            there, n = others(same)
            prior = (there + 5 * prior) / (n + 5)
        score = p[i] * prior
        for same in (lambda q: q[2] == declared, lambda q: q[1][-2:] == host[-2:]):
            there, n = others(same)
            score *= (there + (n + 1) / len(pages)) / (p.sum(0) - p[i] + 1)
        want[i] = langs[score.argmax()], pytest.approx(score.max() / score.sum())
    found = languages.identify(df, docs).collect()
    assert {r.page_id: (r.lang, r.probability) for r in found} == want
    assert {r.declared for r in found} == {*LETTERS, "xx", None}


def test_long_texts_are_read_in_seamless_parts(monkeypatch):
    text = "".join(random.Random(1).choices("ab cd", k=1000)).encode()
    whole = np.concatenate(list(languages._grams(text)))
    monkeypatch.setattr(languages, "CHUNK", 7)
    assert (np.concatenate(list(languages._grams(text))) == whole).all()


def test_nothing(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>")], "page_id bigint, url string, html string")
    docs = spark.createDataFrame([("text", "aa")], "text string, lang string")
    assert languages.identify(pages, docs.where("1 = 0")).first().lang is None
    assert languages.identify(pages.where("1 = 0"), docs).count() == 0
