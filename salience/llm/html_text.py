"""Visible text of web pages, laid out as a browser would show it.

The parser keeps the stack of open elements, closes those whose end tag may be
left out, and skips what a browser doesn't show. Text goes to the innermost
open list item, table cell or page; when one of these closes, its lines are
laid out and handed to what surrounds it. So tables can align their columns
and lists can indent, at any depth and without recursion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"style\s*=.*visibility\s*:\s*(visible|hidden|collapse)", re.I | re.S)
_SPAN = re.compile(r"(?:^|\s)(col|row)span\s*=\s*[\"']?\s*([0-9]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

# Elements whose content is never shown.
UNSEEN = {"head", "title", "script", "style", "template", "noembed", "noframes", "iframe", "object", "svg", "datalist"}
# What may stand in a head; anything else ends it.
HEAD = {"head", "html", "title", "script", "noscript", "style", "template", "base", "basefont", "bgsound", "link", "meta"}
# Elements of a drawing that show text, and those whose text is not drawn.
DRAWN, UNDRAWN = {"text", "foreignobject"}, {"defs", "desc", "metadata", "symbol", "clippath", "mask", "pattern", "marker"}
# Elements whose content is plain text up to their end tag.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks with a blank line around them, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "fieldset"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "figcaption",
    "footer", "form", "header", "hr", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tr",
}
# Open elements that a start tag closes, and those that such a search stops at.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tr", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "tbody"}, {"table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
# An end tag finds its element only inside the innermost of these; those of table parts look through the whole table.
CELLS, TABLE_PARTS = {"td", "th", "caption", "table"}, {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
# A cell spans so many columns and rows at most, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
# Columns wider than this are not padded.
WIDEST = 40


class _Box:
    """Text of a page, list item, cell or table while it is open."""

    def __init__(self, is_table: bool = False, attributes: str = ""):
        self.is_table = is_table
        spans = {kind.lower(): int(n[:9]) for kind, n in _SPAN.findall(attributes)} if "span" in attributes.lower() else {}
        self.across = min(spans.get("col") or 1, MOST_COLUMNS)
        self.down = min(spans.get("row", 1) or MOST_ROWS, MOST_ROWS)
        self.lines: list[str] = [""]
        self.gap = 0  # line ends owed before the next text
        self.rows: list[list[tuple[str, int, int]]] = []  # cells with the columns and rows that they span
        self.items = 0

    def write(self, text: str, keep_spaces: bool) -> None:
        if self.rows and not text.isspace():
            self.end_rows()
        if not keep_spaces:
            text = _SPACE.sub(" ", text)
            if self.gap or not self.lines[-1] or self.lines[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.turn()
            first, *rest = text.split("\n") if keep_spaces else (text,)
            self.lines[-1] += first
            self.lines += rest

    def turn(self) -> None:
        if self.gap and len(self.lines) + len(self.lines[0]) > 1:
            self.lines[-1] = self.lines[-1].rstrip(" ")
            self.lines += [""] * self.gap
        self.gap = 0

    def block(self, gap: int) -> None:
        self.gap = max(self.gap, gap)

    def paste(self, lines: list[str]) -> None:
        """Add lines that are laid out already."""
        self.end_rows()
        if any(lines):
            self.turn()
            self.lines[-1] += lines[0]
            self.lines += lines[1:]
            self.gap = max(self.gap, 1)

    def end_rows(self) -> None:
        """Lay out cells that stand outside any table, before what follows them."""
        if self.rows and not self.is_table:
            lines, self.rows = self.table(), []
            self.block(1)
            self.paste(lines)

    def placed(self) -> list[list[tuple[int, int, str]]]:
        """Rows of cells with their first column and the one after their last."""
        rows, below = [], {}  # rows that a cell from above still covers, by column
        for row in self.rows:
            covered, below = below, {c: n - 1 for c, n in below.items() if n > 1}
            cells, column = [], 0
            for text, across, down in row:
                while column in covered:
                    cells.append((column, column + 1, ""))
                    column += 1
                cells.append((column, column + across, text))
                if down > 1:
                    below.update(dict.fromkeys(range(column, column + across), down - 1))
                column += across
            rows.append(cells)
        return rows

    def table(self) -> list[str]:
        rows = self.placed()
        # Columns in which no cell starts take no room.
        widths = dict.fromkeys(sorted({start for row in rows for start, _, _ in row}), 0)
        room = lambda start, end: widths[start] if end == start + 1 else sum(w + 3 for c, w in widths.items() if start <= c < end) - 3
        for spanning in (False, True):
            for start, end, cell in (c for row in rows for c in row if (c[1] > c[0] + 1) == spanning):
                if len(cell) <= WIDEST and len(cell) > room(start, end):
                    last = max(c for c in widths if start <= c < end) if spanning else start
                    widths[last] += len(cell) - room(start, end)
        return [" | ".join(cell.ljust(room(start, end)) for start, end, cell in row).rstrip() for row in rows]


def visible_text(html: str | None) -> str:
    """All visible text of a page; blocks on lines of their own, list items marked, table cells aligned."""
    html = html or ""
    boxes, open_tags, unseen, pre = [_Box()], [], 0, 0
    veiled = [False]  # whether text is invisible but for elements that say otherwise, for each open element
    place = 0

    def close() -> None:
        nonlocal unseen, pre
        tag, hidden = open_tags.pop()
        veiled.pop()
        if hidden < 0 and not unseen:
            boxes[-1].write(" ", False)
        unseen -= hidden
        pre -= tag == "pre"
        if tag in ("li", "td", "th", "table") and len(boxes) > 1:
            box, outer = boxes.pop(), boxes[-1]
            box.end_rows()
            lines = [line.rstrip(" ") for line in box.lines]
            if tag == "li":
                outer.items += 1
                kind = next((t for t, _ in reversed(open_tags) if t in ("ul", "ol")), "ul")
                mark = f"{outer.items}. " if kind == "ol" else "- "
                outer.paste([(" " * len(mark) if k else mark) + line if line else "" for k, line in enumerate(lines)] if any(lines) else [])
            elif tag == "table":
                outer.paste(lines if any(lines) else [])
                outer.paste(box.table())
            else:
                outer.rows = outer.rows or [[]]
                outer.rows[-1].append((" ".join(filter(None, lines)), box.across, box.down))
        if tag in BLOCKS and not unseen:
            boxes[-1].block(2 if tag in SPACED and not any(t == "li" for t, _ in open_tags) else 1)

    def in_drawing() -> bool:
        return next((t == "svg" for t, _ in reversed(open_tags) if t == "svg" or t in DRAWN), False)

    while place < len(html):
        token = _TOKEN.search(html, place)
        text = html[place : token.start() if token else len(html)]
        if unseen and open_tags[-1][0] == "head" and text.strip():
            close()
        if text and not unseen and not veiled[-1]:
            boxes[-1].write(unescape(text) if "&" in text else text, pre > 0)
        if not token:
            break
        place = token.end()
        if not token[2]:
            continue
        end, tag, attributes = token[1], token[2].lower(), token[3]
        if end:
            around = {"table"} if tag in TABLE_PARTS else CELLS
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    while len(open_tags) > k:
                        close()
                    break
                if open_tags[k][0] in around:
                    break
            continue
        if unseen and open_tags[-1][0] == "head" and tag not in HEAD:
            close()
        drawing = unseen > 0 and in_drawing()
        if drawing and tag in BLOCKS:
            # Blocks of a page can't stand in a drawing: its end tag is missing.
            while in_drawing():
                close()
            drawing = False
        if attributes.endswith("/") and (drawing or tag == "svg"):
            continue
        stop: tuple[set, set] = CLOSES.get(tag, ({"p"}, {"table", "td", "th", "li", "div"}) if tag in BLOCKS else (set(), set()))
        for k in range(len(open_tags) - 1, -1, -1):
            if open_tags[k][0] in stop[0]:
                while len(open_tags) > k:
                    close()
            elif open_tags[k][0] in stop[1]:
                break
        if tag == "br" and not unseen and not veiled[-1]:
            boxes[-1].end_rows()
            boxes[-1].lines.append("")
        hidden = tag in UNSEEN or bool(attributes) and (
            "hid" in attributes.lower() or "none" in attributes or "collapse" in attributes
        ) and bool(_HIDDEN.search(re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)) or re.search(r"style\s*=", attributes, re.I) and _HIDDEN_STYLE.search(attributes))
        if drawing:
            hidden = hidden + (tag in UNDRAWN) - (tag in DRAWN)
        if tag == "details" and not re.search(r"(?:^|\s)open(?=[\s=/]|$)", attributes, re.I):
            hidden = hidden + 1
        elif tag == "summary" and open_tags and open_tags[-1][0] == "details" and open_tags[-1][1]:
            hidden = hidden - 1  # the only part of closed details that is shown
        if tag in EMPTY:
            if tag == "hr":
                boxes[-1].block(1)
            continue
        if tag in BLOCKS and not unseen:
            boxes[-1].block(2 if tag in SPACED and not any(t == "li" for t, _ in open_tags) else 1)
        if tag in ("li", "td", "th", "table"):
            boxes.append(_Box(tag == "table", attributes))
        if tag == "tr":
            boxes[-1].rows.append([])
        if tag in ("ul", "ol"):
            boxes[-1].items = 0
        open_tags.append((tag, hidden))
        visibility = _VISIBILITY.search(attributes) if "isib" in attributes.lower() else None
        veiled.append(visibility[1].lower() != "visible" if visibility else veiled[-1])
        unseen += hidden
        if hidden < 0 and not unseen:
            boxes[-1].write(" ", False)
        pre += tag == "pre"
        if tag in RAW:
            finish = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, place)
            body = html[place : finish.start() if finish else len(html)]
            if not unseen and not veiled[-1]:
                boxes[-1].write(unescape(body), True)
            place = finish.start() if finish else len(html)
    while open_tags:
        close()
    boxes[0].end_rows()
    return "\n".join(line.rstrip(" ") for line in boxes[0].lines).strip("\n")


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text`` for every row of ``pages``.

    Pages that are null, empty or without visible text give an empty text.
    Broken mark-up never fails: stray end tags are ignored, and open elements
    end with the page. Repeated rows are read one by one.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], texts], ["page_id", "text"])

    return rows.mapInArrow(read, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")
