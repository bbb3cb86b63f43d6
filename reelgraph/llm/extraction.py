"""The main text of web pages, by a graphical model on their element trees.

Every block element is content or not.  How likely it is follows from what it looks
like (its tag, the words of its class, how much of its text is links) and from what
its parent is: potentials connect each element with its parent, so that whatever
stands in a menu or a comment section goes with it.  Sum-product messages, passed up
the trees and down again, give each element's exact probability.  All trees of a
batch are solved together, one depth at a time.

The potentials are fitted to hand-labelled pages by maximum likelihood.

Edge cases: a null page is an empty one and has an empty text.  Unclosed, stray and
wrongly nested tags are accepted.  Text outside any element belongs to the page's
root.  Pages are processed whole; repeated rows have equal results.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import labelled_pages

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<[!?/][^>]*+>?""", re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|data-main|data-not)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""",
                   re.I)

#: Elements whose text is never shown as text of the page.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp", "template"}
#: Elements that stand in a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose borders part blocks of text, with those of TAG_GROUPS.
BLOCKS = set("address br caption center col colgroup dd details dir div figcaption figure head hgroup "
             "hr optgroup search section summary tfoot title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag on the left ends an open element on the right, up to the container.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}),
        "th": ({"td", "th"}, {"table"}), "option": ({"option"}, {"select"})}

TAG_GROUPS = (
    {"nav", "menu"}, {"aside"}, {"header"}, {"footer"},
    {"form", "button", "select", "option", "label", "fieldset", "legend", "dialog"},
    {"article", "main"}, {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"},
    {"li", "ul", "ol", "dl", "dt", "dd"}, {"table", "tbody", "thead", "tr", "td", "th"},
    {"html", "body", ""})
#: Words of class, id and role that name what is not, or is, the main text.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus footer form gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo recommended related reply replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split())
MAIN_WORDS = set("article body content entry main post story text".split())
BLOCKS |= set().union(*TAG_GROUPS)
N_FEATURES = len(TAG_GROUPS) + 7


class Page:
    """The elements of one page, but for those that only style text, and its runs of text:
    each with its element and whether a block's border stands before it."""

    def __init__(self, source: str):
        self.parent, self.tag, self.marks = [-1], [""], [0]
        self.chars, self.linked, self.stops = [0], [0], [0]
        self.runs: list[tuple[int, bool, str]] = []
        self.labels: list[int] = [0]
        self._read(source)

    def _open(self, tag: str, attributes: str, above: int) -> int:
        marks, label = 0, self.labels[above]
        if attributes and not attributes.isspace():
            for name, value in NAMED.findall(attributes):
                if name.startswith("data-"):
                    label = int(name == "data-main")
                    continue
                words = set(re.findall(r"[a-z]+", value.lower()))
                marks |= bool(words & ASIDE_WORDS) | 2 * bool(words & MAIN_WORDS)
        self.parent.append(above)
        self.tag.append(tag)
        self.marks.append(marks)
        self.labels.append(label)
        for column in (self.chars, self.linked, self.stops):
            column.append(0)
        return len(self.parent) - 1

    def _read(self, source: str) -> None:
        stack, opened, links, at, border = [0], Counter(), 0, 0, True

        def close() -> None:
            opened[self.tag[stack.pop()]] -= 1

        while at < len(source):
            token = TOKEN.search(source, at)
            begin = token.start() if token else len(source)
            if begin > at:
                piece = source[at:begin]
                piece = html.unescape(piece) if "&" in piece else piece
                node = stack[-1]
                self.runs.append((node, border, piece))
                border = False
                size = len(piece)
                self.chars[node] += size
                self.linked[node] += size if links else 0
                self.stops[node] += piece.count(".") + piece.count(",")
            if not token:
                break
            at = token.end()
            if not token[2]:
                continue
            tag = token[2].lower()
            if tag in INLINE:
                links = max(0, links + (-1 if token[1] else 1)) if tag == "a" else links
                continue
            border |= tag in BLOCKS
            if token[1]:
                if opened[tag]:
                    while self.tag[stack[-1]] != tag:
                        close()
                    close()
            elif tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag not in VOID:
                if tag in BLOCKS:
                    links = 0
                    if self.tag[stack[-1]] == "p":
                        close()
                ended, container = ENDS.get(tag, ((), ()))
                if any(opened[t] for t in ended):
                    for i in range(len(stack) - 1, 0, -1):
                        if self.tag[stack[i]] in container:
                            break
                        if self.tag[stack[i]] in ended:
                            while len(stack) > i:
                                close()
                            break
                opened[tag] += 1
                stack.append(self._open(tag, token[3], stack[-1]))

    def text(self, content: np.ndarray) -> str:
        """Runs of the elements that are content, white space and borders turned into one
        space."""
        kept, apart = [], False
        for node, border, piece in self.runs:
            apart |= border
            if content[node]:
                kept += [" ", piece] if apart else [piece]
                apart = False
        return " ".join("".join(kept).split())


GROUP_OF = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group}


class Forest:
    """The trees of several pages: parents, depths and features of all elements."""

    def __init__(self, pages: list[Page]):
        self.starts = np.cumsum([0] + [len(p.parent) for p in pages])
        join = lambda name: np.array([x for p in pages for x in getattr(p, name)], float)
        parent = join("parent").astype(np.int64)
        self.parent = np.where(parent < 0, -1, parent + np.repeat(
            self.starts[:-1], np.diff(self.starts)))
        depth: list[int] = []
        for above in self.parent.tolist():
            depth.append(0 if above < 0 else depth[above] + 1)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(np.array(depth)[order])) + 1)
        chars, marks = join("chars"), join("marks").astype(int)
        f = np.zeros((len(self.parent), N_FEATURES))
        groups = np.array([GROUP_OF.get(t, -1) for p in pages for t in p.tag], int)
        known = np.flatnonzero(groups >= 0)
        f[known, groups[known]] = 1
        shown = np.maximum(chars, 1)
        f[:, -7:] = np.column_stack([
            np.ones(len(f)), marks & 1, marks >> 1 & 1, join("linked") / shown,
            np.minimum(np.log1p(chars), 7) / 7, np.minimum(join("stops") * 20 / shown, 1),
            chars == 0])
        self.features = f


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(np.take(x, 0, axis), np.take(x, 1, axis))


def marginals(forest: Forest, weights: np.ndarray, edge: np.ndarray) -> tuple:
    """Each element's probabilities of (not, content), and with its parent's.

    ``edge[a, b]`` is the potential of a parent that is a with a child that is b.
    """
    n = len(forest.parent)
    own = np.zeros((n, 2))
    own[:, 1] = forest.features @ weights
    up, down, message = own.copy(), np.zeros((n, 2)), np.zeros((n, 2))
    for level in forest.levels[:0:-1]:
        above = forest.parent[level]
        message[level] = _log_sum(up[level][:, None, :] + edge, 2)
        np.add.at(up, above, message[level])
    pairs = np.zeros((n, 2, 2))
    for level in forest.levels[1:]:
        above = forest.parent[level]
        outside = up[above] - message[level] + down[above]
        pairs[level] = outside[:, :, None] + edge
        down[level] = _log_sum(pairs[level], 1)
    joint = pairs + up[:, None, :]
    joint = np.exp(joint - joint.max((1, 2), keepdims=True))
    total = up + down
    single = np.exp(total - _log_sum(total, 1)[:, None])
    return single, joint / joint.sum((1, 2), keepdims=True)


@cache
def trained(steps: int = 600, rate: float = 0.3, shrink: float = 0.0005) -> tuple:
    """(weights, edge) fitted to the labelled pages."""
    return fit(labelled_pages.pages(), steps, rate, shrink)


def fit(labelled: Iterable[str], steps: int = 600, rate: float = 0.3,
        shrink: float = 0.0005) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient steps: what is observed less what is expected."""
    pages = [Page(source) for source in labelled]
    forest = Forest(pages)
    y = np.array([x for p in pages for x in p.labels])
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[forest.parent[child]], y[child]), 1)
    weights, edge = np.zeros(N_FEATURES), np.zeros((2, 2))
    speed = [np.full(N_FEATURES, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(steps):
        single, joint = marginals(forest, weights, edge)
        slopes = (forest.features.T @ (y - single[:, 1]) / len(y) - shrink * weights,
                  (seen - joint[child].sum(0)) / len(y) - shrink * edge)
        for value, slope, s in zip((weights, edge), slopes, speed):
            s += slope ** 2
            value += rate * slope / np.sqrt(s)
    return weights, edge


def main_texts(sources: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    if not sources:
        return []
    pages = [Page(s) for s in sources]
    forest = Forest(pages)
    content = marginals(forest, *model)[0][:, 1] > 0.5
    return [p.text(content[a:b]) for p, a, b in zip(pages, forest.starts, forest.starts[1:])]


BATCH_CHARS = 1 << 21


def extract(pages: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """(page_id, url, text) for every row of ``pages(page_id, url, html)``."""
    model = model or trained()
    names = ["page_id", "url", "text"]

    def rows(batches):
        for batch in batches:
            texts, waiting, size = [], [], 0
            for source in batch.column(2):
                waiting.append(source.as_py() or "")
                size += len(waiting[-1])
                if size > BATCH_CHARS:
                    texts += main_texts(waiting, model)
                    waiting, size = [], 0
            texts += main_texts(waiting, model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names)

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        rows, "page_id bigint, url string, text string")
