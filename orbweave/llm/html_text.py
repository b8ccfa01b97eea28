"""Main text of web pages: blocks of a page are labelled as content or boilerplate by a minimum cut."""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from orbweave.llm.frames import slices

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*?)>|<[!?][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Names that tell a page's state or subject and not what the element is, such as "has-sidebar" or "comments-open".
_STATE = re.compile(r"""(?<![\w-])(?:(?:has|with|no|without|category|tag)-[\w-]+|[\w-]+-(?:open|closed))(?![\w-])""")
_SPACE = re.compile(r"\s+")

#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "annotation", "annotation-xml"}
#: Elements within a line of text; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark object q s samp small span strike strong sub sup time tt u var wbr".split())
INLINE |= set("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Evidence for content (above 0) or boilerplate of the elements around a block, and of words in their class, id or role.
ELEMENTS = {"article": 4.0, "main": 3.0, "h1": 1.0, "nav": -9.0, "footer": -9.0, "header": -9.0, "aside": -9.0, "form": -9.0, "button": -9.0, "select": -9.0, "menu": -9.0, "dialog": -9.0, "head": -20.0}
WORDS = {
    -9.0: "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer form gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related reply replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split(),
    2.0: "article body content entry main post story text".split(),
}
_EVIDENCE = {word: value for value, words in WORDS.items() for word in words}
_COMMENT = re.compile(r"\b(?:comments?|repl(?:y|ies))\b", re.I)
#: Words that say where a part of a page is, and with names for boilerplate make up an id such as "main-nav".
_PLACES = set("area block bottom box container global left list main page primary right secondary section site top wrapper".split())
HEADINGS = {f"h{i}" for i in range(1, 7)}


@dataclass
class Element:
    """An element with its evidence; `doubtful` is what does not count if the element holds the core of the page."""

    name: str
    parent: int
    evidence: float = 0.0
    doubtful: float = 0.0
    comment: bool = False
    size: int = 0
    blocks: int = 0


@dataclass
class Block:
    """A run of text between block boundaries, with the element that holds it and the evidence from all around it."""

    parent: int
    evidence: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order; broken markup is read as far as it goes."""
    found: list[Block] = []
    elements = [Element("", -1)]
    stack: list[tuple[str, int]] = [("", 0)]
    current, links, code, at, size = None, 0, 0, 0, len(page)
    lowered = ""

    def add(text: str) -> None:
        nonlocal current
        if text:
            if current is None:
                current = Block(stack[-1][1])
                found.append(current)
            current.parts.append(text)
            current.linked += len(text) if links else 0

    def within_text(name: str) -> bool:
        """Whether an inline element that has just begun stands in code or in a line with other text."""
        if code or any(open_name == "pre" for open_name, _ in stack) or current and any(map(str.strip, current.parts)):
            return True
        end = page.find(">", page.find(f"</{name}", at)) + 1
        return end > at and bool(page[end : page.find("<", end) if "<" in page[end : end + 200] else end + 200].strip())

    while at < size:
        tag = _TAG.search(page, at)
        if not tag:
            add(page[at:])
            break
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1]:
            if not tag[3].endswith("/"):
                lowered = lowered or page.translate(_LOWER)
                end = lowered.find(f"</{name}", at)
                close = page.find(">", end) if end >= 0 else -1
                at = close + 1 if close >= 0 else size
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        if name == "code":
            code = 0 if tag[1] else 1
        if name in INLINE and not (name == "span" and stack[-1][0] == "span") and (not _marked(tag) or within_text(name)):
            if name == "br":
                add(" ")
            if not tag[1] or all(name != open_name for open_name, *_ in stack):
                continue
        current = None
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            links = 0
        elif name not in VOID:
            while name in _CLOSES.get(stack[-1][0], ()):
                stack.pop()
            evidence, doubtful = _evidence(name, tag[3], stack)
            comment = doubtful < 0 and any(_COMMENT.search(names) for _, names in _names(tag[3]))
            elements.append(Element(name, stack[-1][1], evidence, doubtful, comment))
            stack.append((name, len(elements) - 1))
    for block in found:
        block.text = _SPACE.sub(" ", html.unescape("".join(block.parts))).strip()
        elements[block.parent].size += max(0, len(block.text) - block.linked)
        elements[block.parent].blocks += bool(block.text)
    evidence = _all_around(elements)
    for block in found:
        block.evidence = evidence[block.parent]
    return [block for block in found if block.text]


def _all_around(elements: list[Element]) -> list[float]:
    """The evidence of each element and all that enclose it.

    A layout's class or a form around the whole page says nothing about the text in it. So doubtful evidence does not count
    for elements that hold the longest article, if that is a quarter of the page's text or more, or most of the text. Readers'
    comments are no part of it; and a single block, such as a notice on an empty page, is no layout.
    """
    for element in reversed(elements[1:]):
        elements[element.parent].size += element.size
        elements[element.parent].blocks += element.blocks
    inside, everything = [False], elements[0].size
    for element in elements[1:]:
        inside.append(inside[element.parent] or element.comment and element.name not in ("html", "body", "main") and 2 * element.size < elements[0].size)
        if inside[-1] and not inside[element.parent]:
            everything -= element.size
    core = {i for i, e in enumerate(elements) if 2 * e.size > everything and not inside[i] and (e.name == "form" or e.blocks > 1)}
    for name in ("article", "main"):
        sizes = [(e.size, -i) for i, e in enumerate(elements) if e.name == name and e.size and 4 * e.size >= everything and not e.comment]
        if sizes:
            at = -max(sizes)[1]
            while at >= 0:
                core.add(at)
                at = elements[at].parent
            break
    total = [0.0]
    for i, element in enumerate(elements[1:], 1):
        total.append(total[element.parent] + element.evidence + (0.0 if i in core or element.name in ("html", "body") else element.doubtful))
    return total


_LOWER = {i: i + 32 for i in range(65, 91)}
#: Elements that end where one of these begins.
_CLOSES = {
    "p": {"p", "div", "ul", "ol", "li", "table", "section", "article", "aside", "nav", "footer", "header", "form", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "main", "dl", "figure"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"},
}


def _marked(tag: re.Match) -> bool:
    """Whether an inline element names itself boilerplate, such as a span of class "ad"."""
    return bool(tag[3]) and sum(_evidence(tag[2].lower(), tag[3], [])) < -5


def _names(attributes: str) -> list[tuple[str, str]]:
    """Class, id and role with their values, without names of a state."""
    return [(kind.lower(), _STATE.sub(" ", names.lower())) for kind, names in _NAMES.findall(attributes)]


def _words(name: str, attributes: str) -> Iterator[str]:
    """The words that name an element. An id often comes from a title, so all of it must be known names, and not on a heading."""
    for kind, names in _names(attributes):
        words = [word for word in re.split(r"[^a-z]+", names) if word]
        if kind != "id" or name not in HEADINGS and all(word in _EVIDENCE or word in _PLACES for word in words):
            yield from words


def _evidence(name: str, attributes: str, stack: list) -> tuple[float, float]:
    """What an element tells of the text in it; the second part is that of a form and of names for boilerplate."""
    value, doubtful = ELEMENTS.get(name, 0.0), 0.0
    if name == "form":
        value, doubtful = 0.0, value
    if name == "header" and any(open_name in ("article", "main") for open_name, *_ in stack):
        value = 0.0  # the heading of the article itself
    if attributes:
        if _HIDDEN.search(attributes):
            value -= 20
        signs = [_EVIDENCE[word] for word in _words(name, attributes) if word in _EVIDENCE]
        if signs and min(signs) < 0:
            doubtful += min(signs)
        elif signs:
            value += max(signs)
    return value, doubtful


def content_score(block: Block) -> float:
    """How much a classifier prefers content (above 0) to boilerplate for a block, by itself."""
    length = len(block.text)
    links = min(1.0, block.linked / length)
    return block.evidence + 0.8 * math.log1p(length / 40) - 4.0 * links - 0.3


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: scores above 0 tie a node to the source, below 0 to the sink.

    An edge (a, b, weight) is what it costs to part a from b. The maximum flow is found in rounds: each gives the nodes
    levels by their distance from the source and then fills all paths that rise level by level.
    """
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight
    ways, left, least = [list(near) for near in around], list(scores), 1e-9
    while True:
        level = {i: 0 for i, score in enumerate(left) if score > least}
        sources, queue, open_sink = list(level), deque(level), False
        while queue:
            node = queue.popleft()
            open_sink |= left[node] < -least
            for other, room in around[node].items():
                if room > least and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not open_sink:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(scores)
        for source in sources:
            path = [source]
            while path:
                node = path[-1]
                if left[node] < -least:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[source], -left[node], *(around[a][b] for a, b in steps))
                    left[source] -= flow
                    left[node] += flow
                    for a, b in steps:
                        around[a][b] -= flow
                        around[b][a] += flow
                    path = [source] if left[source] > least else []
                    continue
                while tried[node] < len(ways[node]):
                    other = ways[node][tried[node]]
                    if around[node][other] > least and level.get(other) == level[node] + 1:
                        path.append(other)
                        break
                    tried[node] += 1
                else:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by empty lines."""
    found = blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, 0.3))  # neighbours on the page
        if block.parent in last:
            edges.append((last[block.parent], i, 0.7))  # within the same element
        last[block.parent] = i
    kept = minimum_cut([content_score(block) for block in found], edges)
    return "\n\n".join(block.text for block, keep in zip(found, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its number of characters for each page; without html or content the text is empty.

    A classifier scores each block by the elements around it, its length and its links. These scores are the terminal
    capacities of a graph whose edges join neighbours on the page and blocks of one element; the minimum cut parts
    content from boilerplate. Each page is handled by itself, so nothing is shuffled.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
