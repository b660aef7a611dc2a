"""The main text of web pages, as their maximum-scoring run of tokens.

Words score positive and tags negative, and the contiguous run with the largest sum, found in one scan, is the article.
The weights come from labelled pages, those that mark their article with an ``article`` or ``main`` element: a word
counts by how often words under the same element lie inside, a tag by how seldom it does.  Tags inside a line of text, such
as links, score nothing, and no other tag but the marks can outweigh more than a few words.  The run is then extended over
the headings, paragraphs, lists and tables next to it.  Elements beside the article, such as menus, forms, adverts and
reader comments, are left out wherever they stand, unless they wrap the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 5_000  # pages that the weights are learned from, at most
RARE = 20.0  # pseudo-counts: how much evidence moves a weight off its default
HARSHEST = -4.0  # what a tag may cost at most
UNSEEN = -0.25  # what a tag costs that no labelled page has
EDGE = -20.0  # what the ends of a marked article cost that no labelled page has

_TOKEN = re.compile(r"""<!--.*?-->|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>|[^<]+|<""", re.S)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_FLOW = _INLINE | frozenset("h1 h2 h3 h4 h5 h6 p hr ul ol li dl dt dd table caption thead tbody tfoot tr th td blockquote pre figure figcaption".split())
_NEVER = frozenset("head nav footer aside form button select menu dialog object audio video canvas".split())
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAMED = re.compile(
    r"(?:^|\s)(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|footer|cookies?|consent|notice|popup|modal|"
    r"comments?|replies|disqus|share|sharing|social|related|newsletter|subscribe|login|signup|search|pagination|complementary)(?:$|\s)",
    re.I,
)
_TALK = re.compile(r"(?:^|\s)(?:comments?|replies|disqus)(?:$|\s)", re.I)
_MARKS = frozenset(("article", "main"))


class _Tree:
    """The elements of a page in page order, with their words; element 0 is the page."""

    def __init__(self) -> None:
        self.parent, self.aside, self.talk, self.words, self.article = [0], [False], [False], [0], [0]
        self.menu, self.linked = [False], [0]

    def add(self, parent: int, aside: bool, talk: bool, menu: bool) -> int:
        for column, value in ((self.parent, parent), (self.aside, aside), (self.talk, talk), (self.menu, menu)):
            column.append(value)
        for column in (self.words, self.article, self.linked):
            column.append(0)
        return len(self.parent) - 1

    def left_out(self) -> list[bool]:
        """Whether each element stands beside the article, or lies in one that does.

        What holds most words of the marked articles, or of a page without any, wraps the article and stays.  As reader
        comments may outgrow a marked article, they must hold all of it.  A list outside marked articles whose words are all
        linked is a menu.
        """
        for i in range(len(self.parent) - 1, 0, -1):
            self.words[self.parent[i]] += self.words[i]
            self.article[self.parent[i]] += self.article[i]
            self.linked[self.parent[i]] += self.linked[i]
        held, out = self.article if self.article[0] else self.words, [False]
        for i in range(1, len(self.parent)):
            wraps = held[i] == held[0] if self.talk[i] and self.article[0] else 2 * held[i] > held[0]
            menu = self.menu[i] and 0 < self.words[i] == self.linked[i]
            out.append(out[self.parent[i]] or ((self.aside[i] or menu) and not wraps))
        return out


def _elements(html: str) -> list[tuple[str, str, str, bool, bool]]:
    """Text and tags in page order: ``(kind, name, value, left out, inside a marked article)``; kind is ``text``, ``open`` or ``close``."""
    tree, found = _Tree(), []
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]  # name, name with class, element, marked
    at, end, linked = 0, len(html), False
    while at < end:
        token = _TOKEN.match(html, at)
        at = token.end()
        text, name = token.group(), (token.group(2) or "").lower()
        _, under, element, marked = stack[-1]
        if not name:
            if text[0] != "<" or text == "<":
                n = len(text.split())
                tree.words[element] += n
                tree.linked[element] += n * linked
                if marked:
                    tree.article[element] += n
                found.append(("text", under, text, element, marked))
            continue
        if name == "a":
            linked = not token.group(1)
        if token.group(1):
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
            found.append(("close", name, "", element, stack[-1][3] and marked))
            continue
        if name in _RAW_END:
            close = _RAW_END[name].search(html, at)
            at = close.end() if close else end if name in ("script", "style") else at
            continue
        label = " ".join(a or b or c for a, b, c in _LABEL.findall(token.group(3))) if token.group(3) else ""
        named = bool(label and name not in ("html", "body") and _NAMED.search(label))
        own = tree.add(element, named or name in _NEVER or (name == "header" and not marked), named and bool(_TALK.search(label)), name in ("ul", "ol") and not marked)
        key = f"{name}.{label.split()[0].lower()}" if label.split() else name
        found.append(("open", key, name, own, marked))
        if name == "p" and stack[-1][0] == "p":
            stack.pop()
        if name not in _VOID and name not in _INLINE:
            stack.append((name, key, own, marked or name in _MARKS))
    out = tree.left_out()
    return [(kind, name, value, out[element], marked) for kind, name, value, element, marked in found]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words under each element and tags, inside and outside marked articles."""
    inside: Counter = Counter()
    outside: Counter = Counter()
    for frame in batches:
        for html in frame["html"]:
            tokens = _elements(html or "")
            if any(marked for *_, marked in tokens):
                for kind, name, value, out, marked in tokens:
                    if not out:
                        (inside if marked else outside)[kind, name] += len(value.split()) if kind == "text" else 1
    keys = sorted(inside.keys() | outside.keys())
    yield pd.DataFrame([(k, n, inside[k, n], outside[k, n]) for k, n in keys], columns=["kind", "name", "inside", "outside"])


Weights = dict[tuple[str, str], float]


def fit_weights(pages: DataFrame, sample: int = SAMPLE) -> Weights:
    """Learn the weights from ``pages(page_id, html)``; of more than ``sample`` pages, those with the lowest hashed ids."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct()
    rows = pages.select("page_id", F.col("html").cast("string").alias("html")).join(F.broadcast(chosen), "page_id")
    parts = rows.select("html").mapInPandas(_counted, "kind string, name string, inside long, outside long")
    weights: Weights = {}
    for kind, name, inside, outside in parts.groupBy("kind", "name").agg(F.sum("inside"), F.sum("outside")).collect():
        if kind == "text":  # from 0 for words that are always outside to 1
            weights[kind, name] = (inside + RARE / 2) / (inside + outside + RARE)
        else:  # from -1/4 for tags that are always inside
            weights[kind, name] = min(log((inside + 1) / (outside + 1)) * 2, 0) - 0.25
    return weights


def best_run(scores: list[float]) -> tuple[int, int]:
    """The bounds of the contiguous run with the largest positive sum; the first of equals, empty without one."""
    best, where, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, where = total, (start, i + 1)
    return where


def _score(token: tuple[str, str, str, bool, bool], weights: Weights) -> float:
    kind, name, value, out, _ = token
    tag = value or name
    if out or (kind != "text" and tag in _INLINE):
        return 0.0
    if kind == "text":
        return len(value.split()) * weights.get((kind, name), 0.5)
    return weights.get((kind, name), EDGE) if tag in _MARKS else max(weights.get((kind, name), UNSEEN), HARSHEST)


def _whole_blocks(tokens: list[tuple[str, str, str, bool, bool]], start: int, stop: int) -> tuple[int, int]:
    """The bounds of a run with the blocks next to it, as far as only text, text elements and what is left out follow."""

    def flows(at: int) -> bool:
        kind, name, value, out, _ = tokens[at]
        return out or kind == "text" or (value or name) in _FLOW

    while 0 < start < stop and flows(start - 1):
        start -= 1
    while start < stop < len(tokens) and flows(stop):
        stop += 1
    return start, stop


def main_text(html: str | None, weights: Weights) -> str:
    """The blocks of a page's best run, one a line."""
    tokens = _elements(html or "")
    start, stop = _whole_blocks(tokens, *best_run([_score(token, weights) for token in tokens]))
    blocks, parts = [], []
    for kind, name, value, out, _ in tokens[start:stop]:
        if kind == "text":
            if not out:
                parts.append(value)
        elif (value or name) == "br":
            parts.append(" ")
        elif (value or name) not in _INLINE:
            blocks.append("".join(parts))
            parts = []
    blocks.append("".join(parts))
    lines = (" ".join(unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """The main text of every whole page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by a line
    feed.  A null or empty page, and one without text, gives an empty string.  Unclosed elements run to the end of the
    page.  One row comes back per input row; repeated pages give equal texts, and further columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            text = [main_text(html, weights).encode("utf-8", "replace").decode("utf-8") for html in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"page_id {kind}, url string, text string, n_chars long")
