"""Recovering extraction of statistics tables, as a browser-grade parser reads them.

The strict extractor in :mod:`rinkstats.sources.pages` rejects pages whose
table is nested, lacks its title row or is otherwise malformed. This variant
recovers such pages the way an HTML parser builds its document tree: the
first top-level table is the statistics table; a table nested in a cell
contributes its text to that cell; unclosed cells and rows end where the next
one starts; the last row of header cells before the first body row gives the
labels, whether or not a title row precedes it; comments, scripts and styles
are ignored and character references decoded.

It runs the standard library's HTML tokenizer over Arrow batches of pages
(``mapInPandas``), one page at a time inside each task; Spark partitions the
pages, and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.schemas import PAGE_LABELS

LINES_SCHEMA = ("fetch_id long, row_no int, name string, jersey string, team string, gp long, "
                "goals long, assists long, hat_tricks long, minutes long, pts_per_game double, "
                "pts long, header_rows int")

_INTEGERS = ("gp", "goals", "assists", "hat_tricks", "minutes", "pts")
_SPACE = re.compile(r"\s+")


class _FirstTable(HTMLParser):
    """Rows of the first top-level table: (is_header_row, [cell texts])."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.hidden = 0
        self.rows: list[tuple[bool, list[str]]] = []
        self._row: list[tuple[str, str]] | None = None
        self._cell: list[str] | None = None
        self._kind = "td"

    def _close_cell(self) -> None:
        if self._cell is not None:
            if self._row is None:
                self._row = []
            self._row.append((self._kind, "".join(self._cell)))
            self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row:
            self.rows.append((all(k == "th" for k, _ in self._row), [t for _, t in self._row]))
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in ("script", "style"):
            self.hidden += 1
        elif tag == "table":
            self.depth += 1
            if self.depth > 1 and self._cell is not None:
                self._cell.append(" ")
        elif self.depth == 1:
            if tag == "tr":
                self._close_row()
                self._row = []
            elif tag in ("td", "th"):
                self._close_cell()
                self._cell, self._kind = [], tag
        elif self.depth > 1 and self._cell is not None and tag in ("td", "th", "tr", "br"):
            self._cell.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
        elif self.done:
            return
        elif tag == "table":
            if self.depth == 1:
                self._close_row()
                self.done = True
            self.depth = max(0, self.depth - 1)
        elif self.depth == 1:
            if tag in ("td", "th"):
                self._close_cell()
            elif tag == "tr":
                self._close_row()

    def handle_data(self, data):
        if not self.hidden and not self.done and self.depth >= 1 and self._cell is not None:
            self._cell.append(data)

    def finish(self) -> list[tuple[bool, list[str]]]:
        self.close()
        if not self.done:
            self._close_row()
        return self.rows


def _text(value: str | None) -> str | None:
    if value is None:
        return None
    cleaned = _SPACE.sub(" ", value.replace("\xa0", " ")).strip()
    return cleaned or None


def _number(value: str | None, kind):
    if value is None:
        return None
    try:
        return kind(value.replace(",", "").replace(" ", ""))
    except ValueError:
        return None


def parse_page(html: str | None) -> tuple[int, list[dict]]:
    """(header rows, player lines) of a page's first table; no lines without labels."""
    if not html:
        return 0, []
    parser = _FirstTable()
    parser.feed(html)
    rows = parser.finish()
    headers = 0
    while headers < len(rows) and rows[headers][0]:
        headers += 1
    if headers == 0:
        return 0, []
    labels = [_text(t) for t in rows[headers - 1][1]]
    where = {col: labels.index(label) for label, col in PAGE_LABELS.items() if label in labels}
    lines = []
    for is_header, cells in rows[headers:]:
        if is_header:
            continue
        texts = [_text(c) for c in cells]
        pick = {col: (texts[i] if i < len(texts) else None) for col, i in where.items()}
        line = {c: pick.get(c) for c in ("name", "jersey", "team")}
        for c in _INTEGERS:
            line[c] = _number(pick.get(c), int)
        line["pts_per_game"] = _number(pick.get("pts_per_game"), float)
        lines.append(line)
    return headers, lines


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["fetch_id", "row_no", "name", "jersey", "team", "gp", "goals", "assists",
               "hat_tricks", "minutes", "pts_per_game", "pts", "header_rows"]
    for batch in batches:
        out = []
        for fetch_id, html in zip(batch["fetch_id"], batch["html"]):
            headers, lines = parse_page(html)
            for n, line in enumerate(lines, start=1):
                out.append({"fetch_id": fetch_id, "row_no": n, **line, "header_rows": headers})
        frame = pd.DataFrame(out, columns=columns)
        for c in _INTEGERS + ("fetch_id",):
            frame[c] = frame[c].astype("Int64")
        yield frame


def recovered_page_lines(pages: DataFrame) -> DataFrame:
    """Player lines of every successful fetch, recovering malformed tables.

    ``header_rows`` tells how many header rows the table began with (two on a
    well-formed page).
    """
    ok = pages.where(F.col("status") == 200).select("fetch_id", "html")
    return ok.mapInPandas(_parse_batches, LINES_SCHEMA)
