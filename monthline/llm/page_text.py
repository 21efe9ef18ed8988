"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into text blocks at its block-level tags. Each block's elements, length and
share of link text give a score: positive scores are its capacity from the content side,
negative ones its capacity to the boilerplate side. Blocks that follow each other, and
neighbours in the same container, are joined by smoothness edges that grow weaker with
their distance in the element tree. A maximum flow then separates the page where that
costs least, so a short block inside an article stays and a long notice between menus goes.

Character references are decoded, white space inside a block becomes one space, and the
kept blocks are joined by newlines. Null and empty pages, and pages without any content,
give an empty text. Broken markup is read as far as it makes sense: unclosed elements end
with their container, and a tag without an end is text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.sources.tables import read_table

# A quote opens a value only after an equals sign; elsewhere it is part of a name or value.
_ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|title|iframe|textarea)\b" + _ATTRIBUTES + r">.*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)(" + _ATTRIBUTES + ")>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that stay inside a line of text, and elements without an end tag.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that begins ends an open one of these names.
_ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_ENDS |= {t: ("p",) for t in "article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main menu nav ol pre section table ul".split()}

_TAG_SCORES = {"article": 5.0, "main": 4.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0,
               "button": -9.0, "dialog": -9.0, "header": -6.0, "head": -20.0, "address": -3.0, "label": -5.0}
_BAD_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertorial|banner|bottom-?bar|breadcrumbs?|comments?|comment-?list|consent|cookies?|copyright|disqus"
    r"|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|pager|pagination|popup|promo\w*"
    r"|replies|sidebar|sign-?up|sponsor\w*|subscribe|toolbar|top-?bar|widgets?|complementary|contentinfo|reader-?comments)(?![a-z])", re.I)
# Words that also name subjects: a "share-price" is no row of share buttons. They count in names
# that say nothing else.
_AMBIGUOUS = frozenset("alert discuss discussion header legal notice notices recommended related respond response responses search share sharing skip social tags".split())
_STRUCTURE = frozenset("area articles bar block bottom box button buttons container content form group icons inner item items left link links list main "
                       "page panel posts right row section site top wrap wrapper".split())
_GOOD_NAMES = re.compile(r"(?<![a-z])(?:article|content|entry|main|post|story|body|text)(?![a-z])", re.I)
_NAME_SCORES = (-9.0, 2.5)
# Elements whose content isn't shown as text.
_HIDDEN = frozenset("noscript template svg select".split())


@lru_cache(4096)
def name_score(attributes: str) -> float:
    """Evidence in an element's class, id and role."""
    names = " ".join(_NAMES.findall(attributes))
    if not names:
        return 0.0
    for name in re.findall(r"[^\s\"']+", names.lower()):
        parts = set(re.split("[-_]+", name))
        if _BAD_NAMES.search(name) or parts & _AMBIGUOUS and parts <= _AMBIGUOUS | _STRUCTURE:
            return _NAME_SCORES[0]
    return _NAME_SCORES[1] if _GOOD_NAMES.search(names) else 0.0


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with what its names and those around it say."""

    name: str
    outer: Element | None
    depth: int
    markup: float


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, in its innermost block-level element."""

    text: str
    inside: Element
    linked: int  # characters inside links

    @property
    def score(self) -> float:
        """Evidence for content (positive) or boilerplate."""
        length = len(self.text)
        return self.inside.markup + min(length, 300) / 100 - 4 * self.linked / length + 0.1


def blocks(page: str) -> list[Block]:
    found: list[Block] = []
    page_element = Element("", None, 0, 0.0)
    open_ = [page_element]
    names: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    link = 0  # number of elements open where a link began
    hidden = ""

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, open_[-1], min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(count: int) -> None:
        nonlocal link
        names.subtract(e.name for e in open_[count:])
        del open_[count:]
        if link > count:
            link = 0

    # Nothing after the last ">" can be a tag.
    for tag in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if tag.start() > at and not hidden:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (link > 0)
        at = tag.end()
        if tag[3] is None:
            continue
        name, ends, attributes = tag[3].lower(), bool(tag[2]), tag[4]
        if hidden:
            # Page elements end a drawing that isn't closed.
            if hidden == "svg" and (names[name] > 0 if ends else "p" in _ENDS.get(name, ())):
                hidden = ""
            else:
                hidden = "" if ends and name == hidden else hidden
                continue
        if name in _HIDDEN:
            hidden = "" if ends or name == "svg" and attributes.endswith("/") else name
            continue
        if name in _INLINE:
            if name == "a":
                link = 0 if ends and link == len(open_) else link if ends else len(open_)
            elif name in ("br", "img"):
                parts.append(" ")
            continue
        finish()
        if ends:
            if names[name] > 0:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name))
            continue
        if name in _VOID:
            continue
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].name in _ENDS.get(name, ()):
                close(i)
                break
            if open_[i].name not in ("p", "td", "th"):
                break
        score = _TAG_SCORES.get(name, 0.0) + (name_score(attributes) if attributes and name not in ("html", "body") else 0.0)
        open_.append(Element(name, open_[-1], len(open_), open_[-1].markup + score))
        names[name] += 1
    if not hidden:
        parts.append(page[at:])
    finish()
    return found


def _steps_between(a: Element, b: Element) -> int:
    """Number of elements that hold one of the two but not both."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.outer
        else:
            b = b.outer
        steps += 1
    return steps


def smoothness(found: list[Block]) -> list[dict[int, float]]:
    """Edge capacities between following blocks and between neighbours in one container."""
    edges: list[dict[int, float]] = [{} for _ in found]
    latest: dict[int, int] = {}
    for i, block in enumerate(found):
        container = id(block.inside.outer)
        for j in {latest.get(container, i - 1), i - 1} - {-1}:
            edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + 2 / (1 + _steps_between(block.inside, found[j].inside))
        latest[container] = i
    return edges


def content_side(scores: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay with the content when the cheapest cut is made.

    Each node with supply sends it along shortest paths to nodes with demand. Once a search
    finds none, no flow can leave the nodes it reached any more: they are the content side, and
    later searches pass them over. So a long page costs little more for each of its blocks.
    """
    supply = [max(0.0, s) for s in scores]
    demand = [max(0.0, -s) for s in scores]
    left = [dict(e) for e in edges]
    content = [False] * len(scores)
    for source in range(len(scores)):
        while supply[source] > 1e-9 and not content[source]:
            came, queue, end = {source: -1}, deque([source]), None
            while queue and end is None:
                i = queue.popleft()
                for j, capacity in left[i].items():
                    if capacity > 1e-9 and j not in came and not content[j]:
                        came[j] = i
                        if demand[j] > 1e-9:
                            end = j
                            break
                        queue.append(j)
            if end is None:
                for i in came:
                    content[i] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min([demand[end], supply[source], *(left[b][a] for a, b in zip(path, path[1:]))])
            demand[end] -= flow
            supply[source] -= flow
            for a, b in zip(path, path[1:]):
                left[b][a] -= flow
                left[a][b] += flow
    return content


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by newlines."""
    found = blocks(page or "")
    kept = content_side([b.score for b in found], smoothness(found))
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Each row's id and the main `text` of its page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its address and length in code points."""
    pages = read_table(spark, folder, "pages").withColumn("page", F.struct("page_id", "url"))
    return extract_text(pages, "page").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
