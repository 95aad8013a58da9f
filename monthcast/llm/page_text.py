"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text (paragraphs, headings, list items and so
on). Signs in a block and in the elements around it give the cost of calling
it content or boilerplate; these costs are the capacities of its edges to the
two terminals. Blocks that follow each other, or belong to the same element,
are joined by edges whose capacity falls with their distance in the document
tree. The cheapest cut separates the blocks: a short line between paragraphs
stays with them, a teaser among links goes with the links.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from monthcast.llm.words import pieces

_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_SIGNS = re.compile(r"""[>"']""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\bhidden\b|\baria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")

#: Elements without markup inside: all up to their end tag is theirs, and none of it is text of the page.
RAW = frozenset("script style textarea title".split())
#: Elements whose text is no text of the page either, if their end tag shows how far they reach.
SILENT = frozenset(
    "noscript template select datalist optgroup option button iframe object svg annotation annotation-xml".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end when another of them, or of the listed kind, begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option", "optgroup"}}

#: What an element says about the text in it: above 0 for content, below for boilerplate.
ELEMENT_COSTS = {"article": 3.0, "main": 2.0, "nav": -7.0, "footer": -7.0, "aside": -7.0, "header": -2.5, "form": -5.0, "dialog": -5.0}
#: The same for words in an element's class, id or role.
NAME_COSTS = {
    **dict.fromkeys("article content entry main post story text".split(), 1.0),
    **dict.fromkeys("banner header masthead meta tags toolbar".split(), -2.5),
    **dict.fromkeys(
        "ad ads advert advertisement breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion "
        "disqus feedback footer gdpr login menu modal nav navbar navigation newsletter notice pagination pager popup promo "
        "recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
        "teaser toc widget".split(),
        -7.0,
    ),
}
HIDDEN_COST, LINK_COST = -8.0, -5.0
#: For the text at the start of a silent element that has no end tag; blocks after it are judged like any other.
SILENT_COST = -20.0
#: Every block starts as content by this much, and gains with each word up to a limit.
START, PER_WORD, MOST_WORDS = 0.5, 0.05, 40
#: Capacity between neighbouring blocks of one element; it is divided by their distance in the tree.
SMOOTHNESS = 1.2
#: An element that holds more than this share of the page's text says nothing about it.
WHOLE_PAGE = 0.7


class _Markup:
    """Finds a page's tags and comments one after the other, in time that grows with the page however it is written.

    A tag ends at the first ``>`` outside quotes. Once a tag has none, because a
    quote was left open, the ends of all tags are worked out from the last sign
    backwards, instead of reading on from each tag again. A tag that still has
    none ends at the next ``>``.
    """

    def __init__(self, html: str) -> None:
        self.html, self.last = html, html.rfind(">")
        self.signs: list[int] | None = None
        self.ends: list[int] = []

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """Start and end of the next tag or comment from ``at`` on, ``/`` for an end tag, the tag's name and its attributes."""
        html = self.html
        while found := _START.search(html, at):
            start = found.start()
            if html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                return start, (end + 3 if end >= 0 else len(html)), "", "", ""
            if start > self.last:
                # Without a closing sign ahead only a comment can follow.
                at = html.find("<!--", start)
                if at < 0:
                    return None
                continue
            if html[start + 1] in "!?":
                return start, html.index(">", start) + 1, "", "", ""
            if self.signs is None:
                if tag := _TAG.match(html, start):
                    return start, tag.end(), *tag.groups()
                self._work_out_ends()
            name = _TAG_NAME.match(html, start)
            end = self.ends[bisect_left(self.signs, name.end())]
            if end < 0:
                return start, html.index(">", start) + 1, "", "", ""
            return start, end + 1, *name.groups(), html[name.end() : end]
        return None

    def _work_out_ends(self) -> None:
        self.signs = [found.start() for found in _SIGNS.finditer(self.html)]
        self.ends = [-1] * (len(self.signs) + 1)
        later = {'"': len(self.signs), "'": len(self.signs)}
        for i in range(len(self.signs) - 1, -1, -1):
            sign = self.html[self.signs[i]]
            if sign == ">":
                self.ends[i] = self.signs[i]
            else:
                # Outside quotes, reading goes on behind the closing quote.
                self.ends[i] = self.ends[min(later[sign] + 1, len(self.signs))]
                later[sign] = i


class _Element:
    __slots__ = ("tag", "parent", "depth", "cost", "chars", "good", "bad", "before", "first", "names")

    def __init__(self, tag: str, parent: _Element | None, cost: float):
        self.tag, self.parent, self.cost, self.chars = tag, parent, cost, 0
        #: The highest and lowest cost of the element and those around it.
        self.good = self.bad = 0.0
        self.depth = parent.depth + 1 if parent else 0
        #: Of a silent element: the block that it interrupts, and the number of the first block in it.
        self.before: _Block | None = None
        self.first = 0
        #: The words in class, id and role of the closest element that has any.
        self.names: set[str] = set()


class _Block:
    __slots__ = ("parts", "element", "linked", "text")

    def __init__(self, element: _Element):
        self.parts: list[str] = []
        self.element, self.linked, self.text = element, 0, ""


def _element_cost(tag: str, attributes: str, names: set[str], name_costs: Mapping[str, float]) -> float:
    cost = ELEMENT_COSTS.get(tag, 0.0)
    named = [name_costs[name] for name in names if name in name_costs]
    if named:
        # The header of an article is part of it, but its comments are not.
        cost += min(named) if min(named) < -3 else sum(named)
    return cost + (HIDDEN_COST if attributes and tag not in ("html", "body") and _HIDDEN.search(attributes) else 0)


def _names(tag: str, attributes: str) -> set[str]:
    """The words in an element's class, id and role; those of the whole page tell nothing about its parts."""
    if not attributes or tag in ("html", "body"):
        return set()
    return {part.lower() for found in _NAMES.findall(attributes) for part in _PARTS.findall("".join(found))}


def read_blocks(html: str, name_costs: Mapping[str, float] = NAME_COSTS) -> list[_Block]:
    """The page's blocks of text in order, white space within them turned into single spaces."""
    here = _Element("", None, 0.0)
    block = _Block(here)
    elements, blocks, links, at, lower = [here], [block], 0, 0, ""
    markup, inside = _Markup(html), Counter()

    def enter(tag: str, cost: float, names: set[str]) -> _Element:
        element = _Element(tag, here, cost)
        element.names = names or here.names
        elements.append(element)
        inside[tag] += 1
        return element

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if links and not text.isspace():
                block.linked += len(text.strip())

    def begin(element: _Element) -> None:
        nonlocal block
        block = _Block(element)
        blocks.append(block)

    def leave(outer: _Element, tag: str = "") -> None:
        """Ends all elements within ``outer``; the last of them has the end tag ``tag``, if any."""
        nonlocal here, block
        while here is not outer:
            ended, here = here, here.parent
            inside[ended.tag] -= 1
            if ended.before:
                if here is outer and ended.tag == tag:
                    del blocks[ended.first :]
                if len(blocks) <= ended.first + 1:
                    block = ended.before
                else:
                    begin(here)

    while True:
        found = markup.next(at)
        add(html[at : found[0] if found else len(html)])
        if not found:
            break
        _, at, ending, tag, attributes = found
        tag = tag.lower()
        if not tag:
            continue
        if ending:
            if inside[tag]:
                holder = here
                while holder.tag != tag:
                    holder = holder.parent
                leave(holder.parent, tag)
            links = max(0, links - 1) if tag == "a" else links
        elif attributes.endswith("/") and _SELF_CLOSED.search(attributes) and (tag in SILENT or inside["svg"] or inside["math"]):
            continue
        elif tag in RAW:
            lower = lower or html.lower()
            end = lower.find(f"</{tag}", at)
            at = len(html) if end < 0 else end
        elif tag in VOID:
            block.parts.append(" ")
        else:
            while here.tag in CLOSED_BY and tag in CLOSED_BY[here.tag]:
                leave(here.parent)
            silent = tag in SILENT
            names = _names(tag, attributes)
            here = enter(tag, 0.0 if silent else _element_cost(tag, attributes, names, name_costs), names)
            links += tag == "a"
            if silent:
                here.before, here.first = block, len(blocks)
                begin(_Element("", here, SILENT_COST))
                elements.append(block.element)
        if tag in BLOCKS:
            begin(here)
        elif tag in ("td", "th"):
            block.parts.append(" ")
    out = []
    for block in blocks:
        text = "".join(block.parts)
        block.text = " ".join((unescape(text) if "&" in text else text).split())
        if block.text:
            out.append(block)
            block.element.chars += len(block.text)
    # An element comes after the one that holds it.
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
    for element in elements:
        outer = element.parent or element
        tells = element.chars <= WHOLE_PAGE * elements[0].chars or element.cost > 0
        element.good = max(outer.good, element.cost if tells else 0.0)
        element.bad = min(outer.bad, element.cost if tells else 0.0)
    return out


def _preference(block: _Block) -> float:
    """How much more it costs to call the block boilerplate than content."""
    words = block.text.count(" ") + 1
    score = START + PER_WORD * min(words, MOST_WORDS) + LINK_COST * min(1.0, block.linked / len(block.text)) ** 2
    return score + block.element.good + block.element.bad


def _tree_distance(a: _Element, b: _Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def _edges(blocks: list[_Block]) -> dict[tuple[int, int], float]:
    """Capacities between blocks that follow each other in the page or within an element."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        holder = id(block.element.parent or block.element)
        for j in {i - 1, last.get(holder, -1)} - {-1}:
            edges[j, i] = SMOOTHNESS / (1 + _tree_distance(blocks[j].element, block.element))
        last[holder] = i
    return edges


def content_side(preferences: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    A node's preference is its capacity to that terminal if positive, to the
    other if negative. Flow is sent along shortest paths, level by level.
    """
    near: list[dict[int, float]] = [{} for _ in preferences]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    left = list(preferences)
    tiny = 1e-9
    while True:
        level = {i: 0 for i, amount in enumerate(left) if amount > tiny}
        queue = deque(level)
        while queue:
            i = queue.popleft()
            for j, capacity in near[i].items():
                if capacity > tiny and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not any(left[i] < -tiny for i in level):
            return [i in level for i in range(len(left))]
        ways = {i: iter(list(near[i])) for i in level}
        for start in [i for i in level if left[i] > tiny]:
            path = [start]
            while path and left[start] > tiny:
                i = path[-1]
                if left[i] < -tiny:
                    amount = min([left[start], -left[i], *(near[a][b] for a, b in zip(path, path[1:], strict=False))])
                    left[start] -= amount
                    left[i] += amount
                    for a, b in zip(path, path[1:], strict=False):
                        near[a][b] -= amount
                        near[b][a] += amount
                    path = [start]
                    continue
                for j in ways[i]:
                    if near[i][j] > tiny and level.get(j) == level[i] + 1:
                        path.append(j)
                        # The same way may carry more flow later in this level.
                        ways[i] = iter([j, *ways[i]])
                        break
                else:
                    path.pop()
                    if path:
                        next(ways[path[-1]], None)


def main_text(html: str | None, name_costs: Mapping[str, float] = NAME_COSTS) -> str:
    """The page's content blocks, one per line."""
    blocks = read_blocks(html, name_costs) if html else []
    kept = content_side([_preference(block) for block in blocks], _edges(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def learn_name_costs(
    pages: DataFrame, html_column: str = "html", url_column: str = "url", min_hosts: int = 20, most_names: int = 5_000
) -> dict[str, float]:
    """Learns from the pages which words in a class, id or role mark boilerplate, in whatever language.

    Text that comes back on different pages of a host is an example of
    boilerplate, text that does not is one of content. A name's cost is the
    logarithm of its odds, each host counting once: by the share of the words under
    the name that come back. Hosts with the name on one page only tell nothing,
    and neither do exact copies of a page. Names seen on fewer than
    ``min_hosts`` hosts are left out; the model holds the ``most_names`` most
    widespread ones at most. Names in :data:`NAME_COSTS` keep their cost. Pages without a host are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            rows = []
            for host, html in zip(piece["host"].to_pylist(), piece["html"].to_pylist(), strict=True):
                page = xxh3_64_intdigest(html.encode("utf-8", "replace")) >> 1
                for block in read_blocks(html):
                    if new := block.element.names - NAME_COSTS.keys():
                        text = xxh3_64_intdigest(block.text.encode("utf-8", "replace")) >> 1
                        rows += [(host, name, text, page, block.text.count(" ") + 1) for name in new]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "name", "block", "page", "words"])

    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    host = F.lower(F.regexp_extract(url_column, "^[^:/?#]+://([^/?#]+)", 1))
    known = pages.select(host.alias("host"), F.col(html_column).alias("html")).where("host <> '' AND html <> ''")
    pages_seen = [F.min("page").alias("first"), F.max("page").alias("last")]
    texts = known.mapInArrow(run, "host string, name string, block long, page long, words long").groupBy("host", "name", "block").agg(
        *pages_seen, F.max("words").alias("words")
    )
    back = F.sum(F.when(F.col("first") < F.col("last"), F.col("words")).otherwise(0)) / F.sum("words")
    by_host = texts.groupBy("host", "name").agg(back.alias("back"), (F.min("first") < F.max("last")).alias("tells")).where("tells")
    by_name = by_host.groupBy("name").agg(F.count(F.lit(1)).alias("hosts"), F.sum("back").alias("back")).where(F.col("hosts") >= min_hosts)
    cost = F.log((F.col("hosts") - F.col("back") + 1) / (F.col("back") + 1))
    marks = by_name.withColumn("cost", F.greatest(cost, F.lit(min(NAME_COSTS.values())))).where("cost <= -1")
    widespread = marks.orderBy(F.desc("hosts"), "name").limit(most_names)
    return {row["name"]: row["cost"] for row in widespread.collect()}


def extract_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text", learned: Mapping[str, float] | None = None
) -> DataFrame:
    """Replaces the html by the page's main text in column ``text_column``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded. Null
    and empty pages, and pages without content, give an empty text. Other
    columns are kept; none of them may be called ``text_column``. ``learned``
    holds costs of further names, as :func:`learn_name_costs` returns them.
    """
    name_costs = {**(learned or {}), **NAME_COSTS}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, html_column):
            texts = pa.array([main_text(html, name_costs) for html in piece[html_column].to_pylist()], pa.string())
            yield piece.drop_columns([html_column]).append_column(text_column, texts)

    kept = [field for field in pages.schema.fields if field.name != html_column]
    return pages.mapInArrow(run, T.StructType(kept).add(text_column, "string"))
