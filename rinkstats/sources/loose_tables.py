"""Statistics tables of pages whose markup only a browser accepts.

:mod:`rinkstats.sources.pages` rejects such tables. Here one pass over the tags of a
page finds the rows of its first table: end tags may be missing, comments and scripts
hide what is in them, and a table inside a cell is no part of the cell. A cell that
spans rows or columns then stands in each of them.

Spark deals out the pages; a task reads one page at a time. A table is usable if it
begins with a row of header cells, the last of which name at least the players.
Numbers that can't be read (``-``, ``n/a``) are NULL, as are the cells of short rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.schemas import HISTORY, LINE_COLUMNS, PAGE_LABELS

TAGS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)(table|tr|t[dh])\b([^>]*)>", re.I | re.S)
SPAN = re.compile(r"\b(row|col)span\s*=\s*[\"']?\s*(\d+)", re.I)
MARKUP = re.compile(r"<[^>]*>")
NUMBER = re.compile(r"-?\d+(?:\.\d+)?")
LINE = [HISTORY[c] for c in LINE_COLUMNS]
LINE_TYPE = "struct<" + ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in LINE) + ">"
# Columns a cell may span, as in browsers.
WIDEST = 1000
# Pages whose lines a task holds at once.
PAGES_AT_ONCE = 64


def first_table(html: str) -> list[list[tuple[bool, str, dict[str, int]]]]:
    """Cells of each row of the first table: header or not, markup, spans."""
    rows, depth, at, open_cell = [], 0, 0, False

    def take(end: int) -> None:
        if open_cell and depth == 1:
            head, text, spans = rows[-1][-1]
            rows[-1][-1] = (head, text + html[at:end], spans)

    for tag in TAGS.finditer(html):
        take(tag.start())
        at = tag.end()
        ends, name = tag[2], (tag[3] or "").lower()
        if name == "table":
            depth += -1 if ends else 1
            if ends and depth <= 0 and rows:
                return rows
            depth = max(depth, 0)
        elif name and depth == 1:
            open_cell = not ends and name != "tr"
            if name == "tr" and not ends:
                rows.append([])
            elif open_cell:
                rows = rows or [[]]
                rows[-1].append((name == "th", "", {kind.lower(): int(n) for kind, n in SPAN.findall(tag[4])}))
    take(len(html))
    return rows


def spread(rows: list[list[tuple[bool, str, dict[str, int]]]]) -> list[tuple[bool, dict[int, str | None]]]:
    """Rows as (all cells are headers, text by column), with every spanning cell in all its places."""
    from_above: dict[int, tuple[int, str | None]] = {}
    found = []
    for cells in rows:
        if not cells:
            continue
        row = {column: text for column, (_, text) in from_above.items()}
        from_above = {column: (left - 1, text) for column, (left, text) in from_above.items() if left > 1}
        column = 0
        for _, markup, spans in cells:
            text = " ".join(unescape(MARKUP.sub("", markup)).split()) or None
            while column in row:
                column += 1
            for column in range(column, column + min(max(spans.get("col", 1), 1), WIDEST)):
                row[column] = text
                if spans.get("row", 1) != 1:
                    # A span of 0 reaches the end of the table.
                    from_above[column] = (spans["row"] - 1 if spans["row"] else len(rows), text)
        found.append((all(head for head, *_ in cells), row))
    return found


def _value(text: str | None, kind: str) -> str | int | float | None:
    if kind == "string" or text is None:
        return text
    digits = re.sub(r"[,\s]", "", text)
    if not NUMBER.fullmatch(digits):
        return None
    return float(digits) if kind == "double" else int(float(digits)) if "." in digits else int(digits)


def player_lines(html: str | None) -> list[dict] | None:
    """The player lines of a page in order, or None where it has no usable table."""
    rows = spread(first_table(html or ""))
    heads = next((i for i, (head, _) in enumerate(rows) if not head), len(rows))
    labels = {PAGE_LABELS[text]: column for column, text in reversed((rows[heads - 1][1] if heads else {}).items())
              if text in PAGE_LABELS}
    if "name" not in labels:
        return None
    return [{f.name: _value(row.get(labels.get(f.name, -1)), f.dataType.simpleString()) for f in LINE}
            for head, row in rows[heads:] if not head]


def with_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of pages with ``lines`` in place of ``html``, a few pages at a time."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
    lines = pa.list_(pa.struct([(f.name, kinds[f.dataType.simpleString()]) for f in LINE]))
    for batch in batches:
        keep = [c for c in batch.schema.names if c != "html"]
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(at, PAGES_AT_ONCE)
            found = pa.array([player_lines(html.as_py()) for html in part.column("html")], lines)
            yield pa.record_batch([*(part.column(c) for c in keep), found], [*keep, "lines"])
    # Spark keeps the Python process, with all it holds, for later tasks.
    pa.default_memory_pool().release_unused()


def loose_tables(pages: DataFrame) -> DataFrame:
    """``pages`` with ``lines``, an array of player lines, in place of ``html``; NULL where no table is usable."""
    keep = [c for c in pages.columns if c != "html"]
    fields = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.mapInArrow(with_lines, f"{fields}, lines array<{LINE_TYPE}>")


def loose_page_lines(pages: DataFrame) -> DataFrame:
    """Player lines of every successful fetch, in the columns of the strict extraction."""
    tables = loose_tables(pages.where(F.col("status") == 200).select("fetch_id", "html"))
    lines = tables.select("fetch_id", F.posexplode("lines").alias("at", "line"))
    return lines.select("fetch_id", (F.col("at") + 1).alias("row_no"), "line.*")
