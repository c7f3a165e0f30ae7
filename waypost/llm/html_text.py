"""Visible text of web pages, laid out as a reader sees it.

The markup becomes a tree, with the end tags that HTML lets authors leave out.
What a browser does not show stays away: scripts, styles, the head, comments,
templates, and elements hidden by attribute or inline style.  All other text
is kept, menus and footers too.  Blocks stand on lines of their own, paragraphs
and headings with an empty line around them, list items behind a bullet or
their number, and table cells in columns of equal width.  Labels of drawings
have lines of their own, formulas are the row of their symbols, and a drop-down
list shows its chosen option.

A null or empty page gives an empty text.  Broken markup never fails: unknown
end tags are ignored and open elements end with the page.  Elements nested
deeper than 200 levels count as children of the 200th.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import map_texts

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript title meta link object iframe canvas audio video datalist".split())
#: Parts of drawings and formulas that are not shown in place.
UNDRAWN = set("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | set("html body div section article aside header footer main nav address form fieldset hr li dt dd tr td th caption thead tbody tfoot details summary figcaption option center".split())
#: An opening tag ends an open element of the second set, if none of the third lies between.
IMPLIED_ENDS = {
    **{tag: ({"p"}, {"button", "table", "td", "th", "object"}) for tag in BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "option"}},
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **{tag: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
}
#: Any other tag, and any text, ends an open head.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
DEEPEST = 200


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def shown(self) -> bool:
        return self.tag not in UNSEEN and "hidden" not in self.attributes and not HIDING.search(self.attributes.get("style") or "")

    @property
    def content(self) -> list[Element | str]:
        """The children, but of a drop-down list only what the chosen option holds."""
        if self.tag != "select":
            return self.children
        options = [o for c in self.children if isinstance(c, Element) and c.shown for o in (c.children if c.tag == "optgroup" else [c]) if isinstance(o, Element) and o.shown]
        if "multiple" in self.attributes or (self.attributes.get("size") or "1").strip() not in ("0", "1"):
            return options
        chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
        return chosen[0].children if chosen else []


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def close_to(self, ends: set[str], limits: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ends:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in IMPLIED_ENDS:
            self.close_to(*IMPLIED_ENDS[tag])
        element = Element(tag, dict(attrs))
        if tag in UNDRAWN and any(e.tag in ("svg", "math") for e in self.open):
            element.attributes["hidden"] = None
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self.close_to({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        self.open[-1].children.append(data)


class Layout:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = [""]
        self.blank_due = False

    def word(self, text: str) -> None:
        plain = re.sub(r"[ \t\n\r\f]+", " ", text)
        if not self.lines[-1] or self.lines[-1].endswith(" "):
            plain = plain.lstrip(" ")
        if plain:
            self._fill()
            self.lines[-1] += plain

    def line(self, text: str) -> None:
        """A finished line, kept as it is."""
        self.end()
        self._fill()
        self.lines[-1] = text
        self.lines.append("")

    def end(self, spaced: bool = False) -> None:
        if self.lines[-1].strip():
            self.lines.append("")
        self.blank_due |= spaced

    def _fill(self) -> None:
        if self.blank_due and not self.lines[-1] and len(self.lines) > 1:
            self.lines.append("")
        self.blank_due = False

    def text(self) -> str:
        return "\n".join(line.rstrip() for line in self.lines).strip("\n")


def render(element: Element, out: Layout) -> None:
    number = 0
    for child in element.content:
        if isinstance(child, str):
            out.word(child)
        elif not child.shown:
            continue
        elif child.tag == "br":
            out.lines.append("")
        elif child.tag == "table":
            out.end(True)
            for line in table_lines(child):
                out.line(line)
            out.end(True)
        elif child.tag in ("pre", "textarea"):
            out.end(True)
            for line in plain_text(child).strip("\n").split("\n"):
                out.line(line)
            out.end(True)
        elif child.tag == "li":
            number += 1
            inner = Layout()
            render(child, inner)
            mark = f"{number}. " if element.tag == "ol" else "- "
            for i, line in enumerate(inner.text().split("\n")):
                out.line((mark if not i else " " * len(mark)) + line)
        elif child.tag in BLOCKS or child.tag == "text":  # a label in a drawing
            out.end(child.tag in SPACED)
            render(child, out)
            out.end(child.tag in SPACED)
        else:
            render(child, out)


def plain_text(element: Element) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else plain_text(c) if c.shown else "" for c in element.content)


def table_lines(table: Element) -> list[str]:
    """Rows of cells in columns of equal width; text outside cells, such as a caption, on lines before them."""
    rows: list[list[str]] = []
    beside = Layout()

    def collect(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                beside.word(child)
            elif child.shown and child.tag == "tr":
                rows.append([])
                collect(child)
            elif child.shown and child.tag in ("td", "th"):
                inner = Layout()
                render(child, inner)
                if not rows:
                    rows.append([])
                rows[-1].append(" ".join(inner.text().split()))
            elif child.shown and child.tag in ("thead", "tbody", "tfoot"):
                collect(child)
            elif child.shown:
                render(child, beside)
                beside.end()

    collect(table)
    widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
    lines = ["  ".join(cell.ljust(width) for cell, width in zip(r, widths, strict=False)).rstrip() for r in rows]
    return [x for x in beside.text().split("\n") if x] + lines


def page_text(html: str | None) -> str:
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and html[cut + 1 : cut + 2].isalpha() | html.startswith(("</", "<!"), cut):
        html = html[:cut]  # a tag that the page's end cuts off
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    out = Layout()
    if builder.root.shown:
        render(builder.root, out)
    return out.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible text of each page, a row for a row."""

    def make(batch: pa.RecordBatch) -> dict:
        return {"page_id": batch.column(0), "text": pa.array([page_text(x.as_py()) for x in batch.column(1)], pa.string())}

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_texts(pages.select("page_id", "html"), "html", f"page_id {kind}, text string", make)


def text_report(spark, location: str) -> DataFrame:
    """The visible text of every page, and its length."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return extract_text(pages).select("page_id", F.length("text").cast("bigint").alias("n_chars"), "text")
