"""Render web pages as the text a reader would see, laid out like the page.

A tree builder adds the end tags that HTML lets authors leave out, and
visibility rules skip what a browser does not show.  Blocks are set apart by
line breaks or blank lines, list items carry bullets or numbers and are
indented by depth, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.rows import slices, text_or_empty

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("audio canvas datalist head iframe noscript object script style template title video".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body center dd details div dt fieldset figcaption footer form "
                            "header hr html legend li main nav option section summary tr".split())
# A start tag of the first kind ends an open element of the second, unless one of the third stands between.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS - {"li", "dd", "dt", "tr", "option", "html", "body"}, ({"p"}, {"table", "td", "th", "button"})),
    "li": ({"li", "p"}, {"ul", "ol", "table"}), "dd": ({"dd", "dt", "p"}, {"dl", "table"}), "dt": ({"dd", "dt", "p"}, {"dl", "table"}),
    "tr": ({"tr", "td", "th", "p", "caption"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}), "tbody": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption", "colgroup", "p"}, {"table"}),
    "body": ({"head"}, set()),
}
IMPLIED_ENDS["tfoot"] = IMPLIED_ENDS["thead"] = IMPLIED_ENDS["tbody"]
HIDING_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
LABELLED = frozenset(("submit", "button", "reset"))  # inputs that show their value
WIDEST = 80  # characters in a line of a table cell
DEEPEST = 40  # characters of indentation
SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds a tree of nodes and strings from any markup, however broken."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.open = [self.root]
        self.held = Counter()  # tags of the open elements, so that the list is searched only for what it holds

    def close_from(self, depth: int) -> None:
        self.held.subtract(node.tag for node in self.open[depth:])
        del self.open[depth:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers do

    def end_head(self) -> None:
        """Content that may not stand in a head belongs to the body, although neither was marked."""
        if self.open[-1].tag == "head":
            self.close_from(-1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        ended, walls = IMPLIED_ENDS.get(tag, ((), ()))
        depth = len(self.open) - 1
        while depth > 0 and any(self.held[t] for t in ended) and self.open[depth].tag not in walls:
            if self.open[depth].tag in ended:
                self.close_from(depth)
            depth -= 1
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.held[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.held["svg"]:  # elsewhere the slash means nothing
            self.close_from(-1)

    def handle_endtag(self, tag: str) -> None:
        if not self.held[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_from(depth)
                return
            if self.open[depth].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if SPACES.sub("", data):
            self.end_head()
        self.open[-1].children.append(data)


class Renderer:
    """Collects lines of text; ``gap`` line breaks are due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap = 0
        self.space = False
        self.mark = ""  # bullet that stands before the next text

    def breaks(self, n: int) -> None:
        self.gap, self.space = max(self.gap, n), False

    def write(self, text: str, prefix: str, kept: bool = False) -> None:
        if not kept:
            body = SPACES.sub(" ", text)
            self.space |= body[:1] == " "
            text = body.strip(" ")
        if not text:
            return
        if self.gap or not self.parts:
            self.parts.append("\n" * (self.gap if self.parts else 0) + (self.mark or prefix))
            self.mark = ""
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.space = 0, not kept and body[-1:] == " "

    def text(self) -> str:
        return "".join(self.parts)


def hidden(node: Node) -> bool:
    return (node.tag in UNSEEN or "hidden" in node.attrs or node.tag == "input" and (node.attrs.get("type") or "").lower() not in LABELLED
            or bool(HIDING_STYLE.search(node.attrs.get("style") or "")) or node.tag == "dialog" and "open" not in node.attrs)


def render(page: Node) -> str:
    """The visible text of a page.  Tables are laid out first, inner ones before those around them."""
    tables, stack = [], [page]
    while stack:
        node = stack.pop()
        if node.tag == "table":
            tables.append(node)
        stack += [c for c in node.children if isinstance(c, Node) and not hidden(c)]
    for table in reversed(tables):
        lay_out(table)
    return text_below(page)


def text_below(top: Node) -> str:
    """The visible text below a node, whose tables are laid out.  The walk keeps its own stack, so depth is not limited."""
    out = Renderer()
    stack: list = [(top, "", False)]
    while stack:
        item, indent, kept = stack.pop()
        if isinstance(item, int):
            out.breaks(item)
        elif isinstance(item, tuple):
            out.breaks(1)
            out.mark = indent + item[0]
        elif isinstance(item, str):
            out.write(item, indent, kept)
        elif item.tag == "br":
            out.gap, out.space = out.gap + 1, False
        elif item.tag == "#lines":
            for line in item.children:
                out.write(line, indent, True)
                out.breaks(1)
        elif not hidden(item):
            gap = 2 if item.tag in SPACED and not (item.tag in ("ul", "ol") and indent) else 1 if item.tag in BLOCKS else 0
            if gap:
                out.breaks(gap)
                stack.append((gap, "", False))
            label = item.attrs.get({"img": "alt", "input": "value"}.get(item.tag))
            if label:
                out.write(label, indent)
            below, number = [], 0
            for child in shown_children(item):
                if isinstance(child, Node) and child.tag == "li" and not hidden(child):
                    number += 1
                    mark = f"{number}. " if item.tag == "ol" else "- "
                    below += [((mark,), indent), (child, (indent + " " * len(mark))[:DEEPEST])]
                else:
                    below.append((child, indent))
            stack += [(*x, kept or item.tag in ("pre", "textarea")) for x in reversed(below)]
    return out.text()


def shown_children(node: Node) -> list:
    if node.tag == "svg":
        return drawn_texts(node)
    if node.tag == "details" and "open" not in node.attrs:
        return [c for c in node.children if isinstance(c, Node) and c.tag == "summary"][:1]
    return node.children


def drawn_texts(drawing: Node) -> list[Node]:
    """The texts of an SVG drawing, each as a block of its own."""
    found, stack = [], [drawing]
    while stack:
        node = stack.pop()
        if node.tag in ("text", "foreignobject"):
            block = Node("div", node.attrs)
            block.children = [c for c in node.children if isinstance(c, str) or c.tag not in ("desc", "metadata")]
            found.append(block)
        elif node.tag in ("svg", "g", "a", "switch"):
            stack += [c for c in reversed(node.children) if isinstance(c, Node) and not hidden(c)]
    return found


def lay_out(table: Node) -> None:
    """Replace the content of a table by its lines, the cells of each column below each other.

    Line breaks in cells become spaces, and long cells go on in the next line.  A table of
    a single cell only frames its content, which then stays as it is.
    """
    rows, stack, lines = [], list(reversed(table.children)), []
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            if text := SPACES.sub(" ", node).strip():
                lines.append(text)
        elif node.tag in ("td", "th"):
            rows = rows or [[]]
            rows[-1].append(node)
        elif node.tag == "caption":
            lines.append(flat_text(node))
        elif not hidden(node):
            if node.tag == "tr":
                rows.append([])
            stack += reversed(node.children)
    rows = [[cell for cell in row if not hidden(cell)] for row in rows]
    if sum(map(len, rows)) == 1 and not lines:
        table.children = [Node("div", {})]
        table.children[0].children = next(row[0] for row in rows if row).children
        return
    columns = max(map(len, rows), default=0)
    widths, placed = [0] * columns, []
    for row in rows:
        placed.append([])
        at = 0
        for left, cell in zip(range(len(row), 0, -1), row):
            span = min(int(found[0]) if (found := re.match(r"[1-9]\d{0,3}", cell.attrs.get("colspan") or "")) else 1, columns - at - left + 1)
            text = flat_text(cell)
            if span == 1:
                widths[at] = max(widths[at], min(len(text), WIDEST))
            placed[-1].append((at, span, text))
            at += span
    for row in placed:
        spaces = [sum(widths[at:at + span]) + 2 * (span - 1) for at, span, _ in row]
        parts = [wrapped(text, width if k < len(row) - 1 else max(width, WIDEST)) for k, ((_, _, text), width) in enumerate(zip(row, spaces))]
        for line in zip_longest(*parts, fillvalue=""):
            lines.append("  ".join(part.ljust(width) for part, width in zip(line, spaces)).rstrip())
    table.children = [Node("#lines", {})]
    table.children[0].children = [line for line in lines if line]


def wrapped(text: str, width: int) -> list[str]:
    return [text] if len(text) <= width else textwrap.wrap(text, max(width, 8), break_on_hyphens=False)


def flat_text(cell: Node) -> str:
    inner = Node("#cell", {})
    inner.children = cell.children
    return SPACES.sub(" ", text_below(inner))


def visible_text(html: str) -> str:
    """The text that a page shows; an empty or textless page gives an empty string."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Rows ``(id, text)`` for every page; null markup counts as empty."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 64):
            yield pa.RecordBatch.from_arrays([b[id_col], pa.array([visible_text(h) for h in b["html"].to_pylist()], pa.string())],
                                             [id_col, "text"])

    rows = pages.select(F.col(id_col), text_or_empty(html_col).alias("html"))
    return rows.mapInArrow(convert, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
