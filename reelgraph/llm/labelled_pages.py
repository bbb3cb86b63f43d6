"""Hand-labelled page layouts that the extraction model is trained on.

``data-main`` marks an element whose text is the page's main text, ``data-not`` an
element inside it that is not.  ``{s}``, ``{p}`` and ``{w}`` stand for a sentence, a
paragraph and one to three words, filled in by :func:`pages`; all text is made up.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

LAYOUTS = (
    """<html><head><title>{w}</title></head><body><nav><ul><li><a href="#">{w}</a></li>
    <li><a>{w}</a></li><li><a>{w}</a></li></ul></nav><div class="ad">{s}</div>
    <article data-main><h1>{s}</h1><p>{p}</p><p>{s}</p><p>{w}.</p><p>{p}</p></article>
    <footer>{w} {s}</footer></body></html>""",
    """<body><header><a>{w}</a><p>{s}</p><nav><a>{w}</a> <a>{w}</a></nav></header>
    <aside><h2>{w}</h2><p>{s}</p><ul><li><a>{w}</a></li></ul></aside>
    <main data-main><header><h1>{w}</h1><p>{s}</p></header><p>{p}</p><h2>{w}</h2><p>{p}</p>
    <ul><li>{s}</li><li>{w}</li></ul><blockquote><p>{s}</p></blockquote></main>
    <section id="comments" class="comments"><h3>{w}</h3><div class="comment"><p>{p}</p></div>
    <div class="comment"><p>{s}</p></div><form><label>{w}</label><button>{w}</button></form>
    </section><footer><p>{s}</p></footer></body>""",
    """<body><div id="cookie-notice" class="banner"><p>{s}</p><button>{w}</button></div>
    <div id="header"><div class="menu"><a>{w}</a><a>{w}</a><a>{w}</a></div></div>
    <div id="wrapper"><div class="sidebar"><h3>{w}</h3><p>{s}</p><div>{s}</div></div>
    <div id="content" class="post" data-main><h1>{s}</h1><p>{p}</p>
    <div class="advert" data-not><p>{s}</p></div><p>{p}</p><p>{s}</p>
    <div class="share" data-not><a>{w}</a><a>{w}</a></div></div></div>
    <div id="footer"><p>{s}</p><p>{w}</p></div></body>""",
    """<body><table><tr><td><a>{w}</a><br><a>{w}</a></td><td><div data-main><h1>{w}</h1><p>{p}</p>
    <p>{p}</p><table><tr><th>{w}</th><td>{w}</td></tr><tr><td>{s}</td><td>{w}</td></tr></table>
    <p>{s}</p></div></td></tr></table><div class="copyright">{s}</div></body>""",
    """<body data-main><h1>{w}</h1><p>{p}</p><p>{s}</p><pre>{s}</pre><p>{w}</p></body>""",
    """<body><div class="topbar"><form class="search"><input><button>{w}</button></form></div>
    <div class="notice alert">{s}</div><article class="story" data-main><h1>{s}</h1>
    <div class="text"><p>{p}</p><figure><figcaption>{s}</figcaption></figure><p>{s}</p></div>
    <form data-not><p>{s}</p><label>{w}</label><select><option>{w}</option></select></form>
    <aside data-not><p>{s}</p><a>{w}</a></aside>
    <section class="comments" data-not><p>{s}</p><p>{p}</p></section></article>
    <div class="related"><h2>{w}</h2><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></div>
    <footer><div><p>{s}</p></div></footer></body>""",
    """<body><div class="nav"><ul><li><a>{w}</a></li><li><a>{w}</a></li></ul></div>
    <div><div class="entry-content" data-main><p>{s}</p><p>{p}</p><div>{p}</div><div>{s}</div>
    <ol><li>{s}</li><li>{s}</li></ol></div><div class="newsletter signup"><p>{s}</p></div></div>
    <div id="disqus" class="reply"><ol><li><p>{p}</p></li><li><p>{s}</p></li></ol></div></body>""",
    """<body><div role="navigation"><a>{w}</a><a>{w}</a></div><div role="main" data-main>
    <section><h2>{w}</h2><p>{p}</p></section><section><h2>{w}</h2><p>{s}</p><p>{w}</p></section>
    </div><div role="complementary"><p>{s}</p></div><div role="contentinfo">{s}</div></body>""",
    """<body><nav><ul><li><a>{w}</a></li><li><a>{w}</a></li><li><a>{w}</a></li></ul></nav>
    <div class="ad">{s}</div><article data-main><h1>{w}</h1><p><b>{w}<br><p>{s}</article>
    <footer>{s}</footer></body>""",
    """<body><header><h1>{w}</h1></header><main data-main><p>{w}</p></main><aside><p>{p}</p></aside>
    <footer><p>{s}</p></footer></body>""",
    """<body><div id="menu"><a>{w}</a></div><div id="main-content" data-main><h1>{w}</h1>{s}</div>
    <div class="comments"><p>{p}</p><p>{p}</p></div><div class="footer">{s}</div></body>""",
    """<body><header><nav><a>{w}</a></nav></header><article data-main>{w}</article>
    <section class="comments"><p>{p}</p></section><footer>{s}</footer></body>""",
)


def _sentence(rnd: random.Random) -> str:
    words = ["".join(rnd.choices("aeinorst", k=rnd.randint(2, 9))) for _ in
             range(rnd.randint(4, 18))]
    return " ".join(words).capitalize() + "."


def pages(copies: int = 6, seed: int = 7) -> Iterator[str]:
    """Each layout ``copies`` times with different texts."""
    rnd = random.Random(seed)
    fill = {"{s}": lambda: _sentence(rnd),
            "{p}": lambda: " ".join(_sentence(rnd) for _ in range(rnd.randint(2, 9))),
            "{w}": lambda: " ".join(_sentence(rnd)[:-1].split()[:rnd.randint(1, 3)])}
    for _ in range(copies):
        for layout in LAYOUTS:
            yield re.sub(r"\{[spw]\}", lambda m: fill[m[0]](), layout)
