"""Marginals against all labellings, and texts of held-out and broken pages."""

import itertools

import numpy as np

from reelgraph.llm import extraction, labelled_pages


def test_messages_give_exact_marginals():
    page = extraction.Page("<body><nav><a>x</a></nav><div><p>a, b.</p><p>c</p></div></body>")
    forest = extraction.Forest([page])
    rnd = np.random.default_rng(0)
    weights, edge = rnd.normal(size=extraction.N_FEATURES), rnd.normal(size=(2, 2))
    n = len(page.parent)
    own, total, want = forest.features @ weights, 0.0, np.zeros(n)
    for y in itertools.product((0, 1), repeat=n):
        score = sum(own[i] * y[i] for i in range(n)) + sum(
            edge[y[page.parent[i]], y[i]] for i in range(1, n))
        total += np.exp(score)
        want += np.exp(score) * np.array(y)
    single, joint = extraction.marginals(forest, weights, edge)
    assert np.allclose(single[:, 1], want / total)
    assert np.allclose(joint[1:].sum(1)[:, 1], single[1:, 1])


def test_held_out_pages():
    right = shown = 0
    for source in labelled_pages.pages(5, seed=1234):
        page = extraction.Page(source)
        found = extraction.marginals(extraction.Forest([page]), *extraction.trained())[0][:, 1] > 0.5
        for chars, label, f in zip(page.chars, page.labels, found):
            shown += chars > 3
            right += chars > 3 and bool(label) == f
    assert right >= 0.98 * shown


def test_layouts_left_out_of_training():
    """Every layout is judged by a model that has seen none of its pages."""
    n = len(labelled_pages.LAYOUTS)
    right = shown = 0
    for left_out in range(n):
        model = extraction.fit((s for i, s in enumerate(labelled_pages.pages(2))
                                if i % n != left_out), steps=300)
        for source in list(labelled_pages.pages(2, seed=99))[left_out::n]:
            page = extraction.Page(source)
            found = extraction.marginals(extraction.Forest([page]), *model)[0][:, 1] > 0.5
            for chars, label, f in zip(page.chars, page.labels, found):
                shown += chars * (chars > 3)
                right += chars * (chars > 3 and bool(label) == f)
    assert right >= 0.9 * shown, right / shown


def test_no_text_is_lost_or_parted():
    texts = extraction.main_texts([
        "<article><p title=it's>Hello it's me</p></article>",
        """<article><p title = "a > b" alt='"' x=>More "words</p></article>""",
        "<article><p>foo<img src=x>bar<script>no</script>baz<my-word>qux</my-word>, one<br>two"
        "<picture><img></picture> three.</p></article>"], extraction.trained())
    assert texts == ["Hello it's me", 'More "words', "foobarbazqux, one two three."]


PAGE = """<!DOCTYPE html><html lang="en"><head><title>no</title><style>p{}</style>
<script>var t="</p>"; no</script></head><body><nav><ul><li><a href="/">no</a></ul></nav><!-- no -->
<div class="ad">Buy this, no.</div><article><h1>A  title &amp; more</h1><p>One<b>word</b>,
&eacute;&#x1F600; <i>then</i><br>a&nbsp;break.<p>Unclosed, but fine.</article>
<section class="comments"><p>I say no, and no.</p></section><footer>&copy; no</footer></body></html>"""


def test_pages_odd_and_plain(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<" * 3000 + "\"'" * 500),
            (5, "u", "<div>" * 3000 + "deep"), (6, "u", "</p></div>" * 2000 + "<p>text, text.</p>"),
            (None, "u", PAGE), (7, "u", "<article><p>" + "long text, " * 50000 + "</p></article>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr(
        "*", "1 AS text")
    found = extraction.extract(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[None] == (
        "A title & more Oneword, é\U0001f600 then a break. Unclosed, but fine.")
    assert texts[2] == texts[3] == ""
    assert texts[7] == ("long text, " * 50000).strip()
    assert len(found) == len(rows)
    assert extraction.extract(pages.where("1 = 0")).count() == 0
