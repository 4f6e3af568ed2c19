"""The main text of web pages: a minimum cut separates it from everything around it."""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
#: Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that don't start a new block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that hold the article, or something else than the article.
CONTENT = {"article", "main"}
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words in the class, id or role of elements that hold something else than the article.
AROUND_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "toolbar", "header", "masthead", "footer",
    "sidebar", "aside", "widget", "related", "recommended", "share", "social", "complementary", "contentinfo", "search",
    "cookie", "cookies", "consent", "notice", "notification", "alert", "popup", "modal", "overlay", "disclaimer", "copyright",
    "newsletter", "subscribe", "subscription", "signup", "login", "form", "comment", "comments", "respond", "replies", "disqus",
}
#: A header of these is the head of the article.
CONTENT_WORDS = {"article", "content", "entry", "headline", "post", "story", "title"}
#: First and last words of names that say what an element has or lacks, not what it is, as in ``with-sidebar`` or ``ad-free``.
HAVING, LACKING = {"with", "has", "have", "no", "non", "not", "without", "hide"}, {"free", "less", "off"}
#: Elements with such names, and forms, may hold a whole page with the article in it.
WRAPPING = {"container", "inner", "layout", "outer", "page", "site", "wrap", "wrapper"}
_NAME_WORD = re.compile(r"[a-z]+")
#: Costs of a wrong label, and of giving different labels to neighbours in the page and to children of one element.
IN_CONTENT, IN_AROUND, LONG_TEXT, LINKS, NEXT_TO, SIBLING = 4.0, 9.0, 1.5, 3.0, 0.5, 1.0


def named_around(names: str) -> bool:
    """Whether the class, id and role of an element say that it holds something else than the article."""
    for name in names.lower().split():
        words = _NAME_WORD.findall(name)
        if not words or words[0] in HAVING or words[-1] in LACKING:
            continue
        found = AROUND_WORDS.intersection(words)
        if found and not (found == {"header"} and not CONTENT_WORDS.isdisjoint(words)):
            return True
    return False


@dataclass
class Block:
    """A stretch of text between the starts and ends of block elements.

    ``content`` and ``marks`` number the elements around it that hold the
    article or, by their tag or name, something else.
    """

    parent: int
    content: tuple[int, ...]
    marks: tuple[int, ...]
    around: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, tuple[int, ...], tuple[int, ...]]] = []  # tag, number, and as in Block: content, marks
        self.wrapping: set[int] = set()
        self.elements = self.hidden = self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._space(tag)
            return
        if tag not in INLINE:
            self.fresh = True
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option", "body"):
                self._close_unended(tag)
        _, _, content, marks = self.open[-1] if self.open else ("", 0, (), ())
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        around = tag in AROUND or (tag == "header" and not content and CONTENT_WORDS.isdisjoint(_NAME_WORD.findall(names.lower())))
        around = around or (tag not in ("html", "body", *CONTENT) and named_around(names))
        self.elements += 1
        own = (self.elements,)
        if tag == "form" or not WRAPPING.isdisjoint(_NAME_WORD.findall(names.lower())):
            self.wrapping.add(self.elements)
        self.open.append((tag, self.elements, content + own * (tag in CONTENT), marks + own * around))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # only these can end in their start tag
            self.handle_endtag(tag)

    def _space(self, tag: str) -> None:
        if tag == "hr":
            self.fresh = True
        elif tag == "br" and self.blocks and not self.fresh:
            self.blocks[-1].parts.append(" ")

    def _close_unended(self, tag: str) -> None:
        """End an element such as ``<p>`` or ``<head>`` that the next one ends without an end tag."""
        ends = {"body": ("head",), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd")}.get(tag, (tag,))
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in ends:
                self._end(i)
                return
            if name not in INLINE and tag != "body":
                return

    def _end(self, i: int) -> None:
        for name, *_ in self.open[i:]:
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._end(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.fresh:
            if data.isspace():
                return
            holder = next((x for x in reversed(self.open) if x[0] not in INLINE), ("", 0, (), ()))
            at = self.open.index(holder) if holder in self.open else 0
            _, _, content, marks = self.open[-1] if self.open else holder
            self.blocks.append(Block(self.open[at - 1][1] if at else 0, content, marks))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)


def text_blocks(html: str) -> list[Block]:
    """The visible blocks of a page in page order, white space made single."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [block for block in parser.blocks if block.text]
    void = _void_marks(blocks, parser.wrapping)
    for block in blocks:
        block.around = not void.issuperset(block.marks)
    return blocks


def _void_marks(blocks: list[Block], wrapping: set[int]) -> set[int]:
    """Marks that say nothing: of elements around all text of a page, and of wrapping ones around the article.

    The latter matters only if no article lies outside marked elements.
    """
    void = set.intersection(*[set(block.marks) for block in blocks]) if blocks else set()
    articles = [block for block in blocks if block.content]
    if not any(void.issuperset(block.marks) for block in articles):
        void |= {mark for block in articles if (void | wrapping).issuperset(block.marks) for mark in block.marks}
    return void


def content_score(block: Block, alone: bool) -> float:
    """Cost of calling ``block`` boilerplate (if positive) or main text (if negative).

    On a page that marks an article, short text outside it counts against it;
    where none is marked (``alone``), any words without links may be the article.
    """
    share_linked = min(1.0, block.linked / len(block.text))
    likely = 1.0 if alone and any(map(str.isalnum, block.text)) else -0.5
    score = LONG_TEXT * min(1.0, len(block.text) / 100) + likely - LINKS * share_linked * (not block.content)
    return score + IN_CONTENT * bool(block.content) - IN_AROUND * block.around


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of links is cut.

    Node i is tied to the source with ``scores[i]`` if that is positive, else
    to the sink; ``edges`` tie nodes to each other. The maximum flow is found
    along shortest paths, level by level.
    """
    source, sink = len(scores), len(scores) + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(len(scores) + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, score in enumerate(scores):
        tie(*((source, i) if score > 0 else (i, sink)), abs(score), 0.0)
    for a, b, weight in edges:
        tie(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(out)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, at = [], source
            elif tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level.get(to[e]) == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page, one block to a line; empty if there is none."""
    blocks = text_blocks(html or "")
    edges = [(i, i + 1, NEXT_TO) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    alone = not any(block.content and not block.around for block in blocks)
    kept = minimum_cut([content_score(block, alone) for block in blocks], edges)
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str, name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` as column ``name``, in place of ``html_col``.

    Every block of text is scored by the elements it lies in, their names, its
    length and its links. The scores tie it to the article or to the rest; ties
    also join blocks that follow each other and blocks under one element. The
    cheapest cut gives the labels. Whatever is labelled article is kept whole:
    character references decoded, white space single, one block to a line.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows are kept. An existing column called ``name`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(some: pd.Series) -> pd.Series:
        return some.map(main_text, na_action=None)

    return pages.withColumn(name, extract(F.col(html_col).cast("string"))).drop(*{html_col} - {name})
