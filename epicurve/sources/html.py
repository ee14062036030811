"""Extract rows from stored HTML pages.

Pages live in a table (one page per row).  Each page is parsed inside a
``mapInPandas`` task with the standard library's ``html.parser``, so parsing
scales with the number of pages and nothing passes through the driver.  The
parsers emit plain rows; choosing the newest page and resolving repeated
entries is done afterwards with ordinary Spark aggregates.

Three extractions are offered:

* ``division_lists``  -- census divisions and their member states from a
  nested list (``Region`` items holding ``Division N:`` items).
* ``table_pairs``     -- the first two cells of each row of the first table body.
* ``select_elements`` -- one row per element that satisfies a caller's predicate.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from epicurve.executors import ship_with_tasks

# Elements that never have content or a closing tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# " (not yet started)" after a division title, with any Unicode space before it.
NOT_STARTED = re.compile(r"\s\(not yet started\)")


@dataclass
class Element:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)
    parent: "Element | None" = None

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order (not including self)."""
        for node in self.walk():
            if isinstance(node, Element):
                yield node

    def walk(self) -> Iterator["Element | str"]:
        """Everything below the element in document order; pages may be nested to any depth."""
        waiting = self.children[::-1]
        while waiting:
            node = waiting.pop()
            yield node
            if isinstance(node, Element):
                waiting.extend(reversed(node.children))

    def find(self, tag: str) -> "Element | None":
        return next((e for e in self.iter() if e.tag == tag), None)

    def find_all(self, tag: str) -> list["Element"]:
        return [e for e in self.iter() if e.tag == tag]

    @property
    def string(self) -> str | None:
        """Text of an element with exactly one child, looking through a lone tag."""
        node = self
        while isinstance(node, Element):
            if len(node.children) != 1:
                return None
            node = node.children[0]
        return node

    @property
    def plain_text(self) -> str | None:
        """Text of an element whose only child is text; NULL if it holds markup."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return None

    @property
    def text(self) -> str:
        """All text below the element, concatenated."""
        return "".join([node for node in self.walk() if isinstance(node, str)])


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        el = Element(tag, dict(attrs), parent=self.current)
        self.current.children.append(el)
        if tag not in VOID_TAGS:
            self.current = el

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(attrs), parent=self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        kids = self.current.children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def is_division_item(el: Element) -> bool:
    """A list item whose first child is text mentioning ``Division``."""
    return (
        el.tag == "li"
        and bool(el.children)
        and isinstance(el.children[0], str)
        and "Division" in el.children[0]
    )


def division_entries(html: str) -> list[tuple[str, list[str]]]:
    """(division, states) in page order, repeats included, from the first list.

    Division items are searched below every item of the first ``ul``; the
    name is the cleaned ``title`` of the item's first link and the states are
    the plain-text items of its first inner list.
    """
    doc = parse(html)
    top = doc.find("ul")
    if top is None:
        return []
    out = []
    for div in top.find_all("li"):
        if not (is_division_item(div) and _inside_item(div, top)):
            continue
        link = div.find("a")
        title = link.attrs.get("title") if link is not None else None
        if title is None:
            continue
        inner = div.find("ul")
        states = [] if inner is None else [li.plain_text for li in inner.find_all("li")]
        out.append((NOT_STARTED.sub("", title), [s for s in states if s is not None]))
    return out


def _inside_item(el: Element, top: Element) -> bool:
    """True when ``el`` lies inside another ``li`` below ``top``."""
    node = el.parent
    while node is not None and node is not top:
        if node.tag == "li":
            return True
        node = node.parent
    return False


def table_entries(html: str) -> list[tuple[str | None, str | None]]:
    """(cell 1, cell 2) of each row of the first ``tbody`` with two or more cells."""
    doc = parse(html)
    body = doc.find("tbody")
    if body is None:
        return []
    out = []
    for row in body.find_all("tr"):
        cells = row.find_all("td")
        if len(cells) >= 2:
            out.append((cells[0].string, cells[1].string))
    return out


DIVISION_ROWS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("division", T.StringType()),
        T.StructField("states", T.ArrayType(T.StringType())),
    ]
)

TABLE_ROWS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("first", T.StringType()),
        T.StructField("second", T.StringType()),
    ]
)

ELEMENT_ROWS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)


def _division_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            for pos, (name, states) in enumerate(division_entries(html), start=1):
                rows.append((page_id, pos, name, states))
        yield pd.DataFrame(rows, columns=DIVISION_ROWS.fieldNames())


def _table_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            for pos, (a, b) in enumerate(table_entries(html), start=1):
                rows.append((page_id, pos, a, b))
        yield pd.DataFrame(rows, columns=TABLE_ROWS.fieldNames())


def division_lists(pages: DataFrame) -> DataFrame:
    """(page_id, pos, division, states) for every division entry of every page."""
    return pages.select("page_id", "html").mapInPandas(_division_batches, DIVISION_ROWS)


def table_pairs(pages: DataFrame) -> DataFrame:
    """(page_id, pos, first, second): the first two cells of each table row."""
    return pages.select("page_id", "html").mapInPandas(_table_batches, TABLE_ROWS)


def select_elements(pages: DataFrame, predicate: Callable[[Element], bool]) -> DataFrame:
    """One row per element of each page for which ``predicate(element)`` is true.

    Columns: page_id, pos (1-based, document order among matches), tag, the
    element's full text and its attributes.  The predicate is any Python
    function of an :class:`Element`; it runs on the executors, and its errors fail the job.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                if html is None:
                    continue
                pos = 0
                for el in parse(html).iter():
                    if predicate(el):
                        pos += 1
                        rows.append((page_id, pos, el.tag, el.text, el.attrs))
            yield pd.DataFrame(rows, columns=ELEMENT_ROWS.fieldNames())

    return pages.select("page_id", "html").mapInPandas(run, ELEMENT_ROWS)


ship_with_tasks(sys.modules[__name__])
