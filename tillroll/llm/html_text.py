"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of elements from the root to it. Blocks
with one path look alike and are judged together: long texts with much punctuation mark an
article, short ones a menu. Text length and punctuation per path are smoothed over
neighbouring blocks, fused, and compared with a threshold from the page itself. Elements that
say what they are (navigation, forms, adverts, comments and so on) never count as content. A
class or id says so only on a part of the page: around the article, "has-sidebar" is a layout.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without content of their own, as HTML lists them.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not shown as running text.
HIDDEN = "script|style|title|textarea|noscript|template|iframe|svg|select|object|canvas"
#: Elements that flow within a line; they don't start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that never belong to an article.
APART = frozenset("nav footer aside form button menu dialog".split())
#: Words in class, id and role that name such parts of a page.
APART_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination paywall popup promo
    promoted recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: What an opening tag closes: the elements, and those at which the search for them ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Names of what readers write, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
THRESHOLD = 0.2
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class _Path(dict):
    """A place in the tree of paths, with the next ones by tag and names."""

    __hash__, __eq__ = object.__hash__, object.__eq__


class _Element:
    __slots__ = ("apart", "comments", "depth", "in_main", "inside", "named", "parent", "path", "tag", "under_named")

    def __init__(self, tag: str, names: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        if parent is None:
            self.path, self.depth = _Path(), 0
            self.apart = self.comments = self.named = self.under_named = self.in_main = self.inside = False
            return
        label = (tag, names)
        if label not in parent.path:
            parent.path[label] = _Path()
        self.path, self.depth = parent.path[label], parent.depth + 1
        self.apart = parent.apart or tag in APART or tag == "header" and not parent.inside
        self.inside = parent.inside or tag in ("article", "main")
        self.in_main = parent.in_main or parent.tag == "main"
        words = _WORD.findall(names) if tag not in ("html", "body") else ()
        self.named = not APART_NAMES.isdisjoint(words)
        self.under_named = parent.under_named or self.named
        self.comments = parent.comments or not COMMENT_NAMES.isdisjoint(words)


def blocks(html: str) -> list[tuple[_Element, str]]:
    """Blocks of text in page order, each with its element; markup and hidden text are gone."""
    here, found, parts, end = _Element("", "", None), [], [], 0
    opened = Counter()

    def finish() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            found.append((here, text))
        parts.clear()

    def leave(tags: set[str], stop: set[str]) -> None:
        nonlocal here
        if not any(opened[tag] for tag in tags):
            return
        element, last = here, None
        while element.parent and element.tag not in stop:
            if element.tag in tags:
                last = element
            element = element.parent
        while last and here is not last.parent:
            opened[here.tag] -= 1
            here = here.parent

    for match in _TAG.finditer(html):
        parts.append(html[end : match.start()])
        end = match.end()
        tag = (match[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE or tag in VOID and tag != "hr":
            continue
        finish()
        if match[2]:
            leave({tag}, set())
        elif tag != "hr":
            leave({"p"}, {"table", "td", "th", "button", "object"})
            if tag in CLOSES:
                leave(*CLOSES[tag])
            names = " ".join(filter(None, (x for m in _NAMES.findall(match[4]) for x in m))).lower() if match[4] else ""
            here = _Element(tag, names, here)
            opened[tag] += 1
    parts.append(html[end:])
    finish()
    return found


def _path_scores(found: list[tuple[_Element, str]]) -> np.ndarray:
    """Fused ratio of each block: text length times punctuation, per block of its path, both smoothed."""
    totals: dict[_Path, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for element, text in found:
        totals[element.path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([totals[element.path][:2] / totals[element.path][2] for element, _ in found])
    weight = np.convolve(np.ones(len(found)), SMOOTHING, "full")[2:-2]
    length, punctuation = (np.convolve(column, SMOOTHING, "full")[2:-2] / weight for column in ratios.T)
    return np.sqrt(length * punctuation)


def _path_means(found: list[tuple[_Element, str]]) -> dict[_Path, float]:
    by_path = defaultdict(list)
    for (element, _), score in zip(found, _path_scores(found), strict=True):
        by_path[element.path].append(score)
    return {path: float(np.mean(values)) for path, values in by_path.items()}


def _without_named_parts(found: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """Blocks outside the elements whose names set them apart.

    Names don't count on an element that is or holds `main`, or whose inner elements hold most
    of the text on high-ratio paths. Comments only count as such text where there is no other.
    """
    if not any(element.under_named for element, _ in found):
        return found
    means = _path_means(found)
    least = THRESHOLD * max(means.values())
    rich = [(element, len(text)) for element, text in found if means[element.path] >= least]
    rich = [x for x in rich if not x[0].comments] or rich
    held = _totals((element if element.tag == "article" else element.parent, size) for element, size in rich)
    around = _around(element for element, _ in found)
    around_main = set(map(id, _around(x for x in around if x.tag == "main" and not x.in_main)))
    most = sum(size for _, size in rich) / 2
    gone = _within(around, lambda x: x.named and held[id(x)] <= most and id(x) not in around_main)
    return [x for x in found if not gone[id(x[0])]]


def _around(elements: Iterable[_Element]) -> list[_Element]:
    """The elements and all that hold them, each once, inner ones first."""
    seen = {}
    for element in elements:
        while element and id(element) not in seen:
            seen[id(element)] = element
            element = element.parent
    return sorted(seen.values(), key=lambda x: -x.depth)


def _totals(sizes: Iterable[tuple[_Element, int]]) -> dict[int, int]:
    """How much each element holds, itself included."""
    sizes, total = list(sizes), defaultdict(int)
    for element, size in sizes:
        total[id(element)] += size
    for element in _around(element for element, _ in sizes):
        if element.parent:
            total[id(element.parent)] += total[id(element)]
    return total


def _within(around: list[_Element], chosen: Callable[[_Element], bool]) -> dict[int, bool]:
    """Whether each element is a chosen one or lies in one."""
    found = {id(None): False}
    for element in reversed(around):
        found[id(element)] = found[id(element.parent)] or chosen(element)
    return found


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by an empty line.

    A path is content if the mean of its blocks reaches a fifth of the page's highest. Blocks on
    other paths, such as headings, are kept if they lie in the innermost element that holds all
    content.
    """
    found = _without_named_parts([x for x in blocks(html) if not x[0].apart])
    if not found:
        return ""
    means = _path_means(found)
    least = THRESHOLD * max(means.values())
    content = [element for element, _ in found if means[element.path] >= least]
    held = _totals((element.parent or element, 1) for element in content)
    around = _around(element for element, _ in found)
    holder = next(x for x in around if held[id(x)] == len(content))
    inside = _within(around, lambda x: x is holder)
    return "\n\n".join(text for element, text in found if means[element.path] >= least or inside[id(element)])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    `pages` has page_id, url and html. Null html counts as empty, and a page without an article
    gives an empty text. Each row is read alone; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    types = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
