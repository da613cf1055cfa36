"""Column values from the first table of stored HTML pages.

Chart pages are untidy markup (unclosed cells and rows, links and entities in
cells), which Spark's XPath functions reject, so each page is tokenised with
the standard library's forgiving HTML parser inside ``mapInPandas``. Pages are
spread over tasks by Spark; a task parses one page at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value


class _FirstTable(HTMLParser):
    """Collects the cell texts of the first table's rows; tags dropped, entities decoded."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.depth = 0
        self.done = False
        self.cell: list[str] | None = None
        self.row: list[str] | None = None

    def _end_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def _end_row(self) -> None:
        self._end_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._end_row()
            self.row = []
        elif tag in ("td", "th"):
            self._end_cell()
            if self.row is None:
                self.row = []
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            if self.depth == 1:
                self._end_row()
                self.done = True
            self.depth = max(0, self.depth - 1)
        elif self.depth == 1 and tag in ("td", "th"):
            self._end_cell()
        elif self.depth == 1 and tag == "tr":
            self._end_row()

    def handle_data(self, data):
        if not self.done and self.depth == 1 and self.cell is not None:
            self.cell.append(data)

    def table(self) -> list[list[str]]:
        if not self.done:
            self._end_row()
        return self.rows


def first_table_column(html: str, column: str) -> list[str | None]:
    """Values of ``column`` in the first table of ``html``, one per row after the header.

    Empty when the header row has no cell whose text equals ``column``; a row
    without a cell at that position gives None.
    """
    parser = _FirstTable()
    parser.feed(html or "")
    parser.close()
    rows = parser.table()
    if not rows or column not in rows[0]:
        return []
    at = rows[0].index(column)
    return [row[at] if at < len(row) else None for row in rows[1:]]


def _extract(column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            page_ids, rows, names = [], [], []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                for i, value in enumerate(first_table_column(html, column)):
                    page_ids.append(page_id)
                    rows.append(i)
                    names.append(value)
            yield pd.DataFrame(
                {"page_id": pd.Series(page_ids, dtype="int64"), "row": pd.Series(rows, dtype="int64"), "name": pd.Series(names, dtype=object)}
            )

    return run


def table_values(pages: DataFrame, column: str = "Artist") -> DataFrame:
    """``(page_id, row, name)``: every value of ``column`` in the first table of each page."""
    return pages.select("page_id", "html").mapInPandas(_extract(column), "page_id bigint, row bigint, name string")


def html_table_column(pages: DataFrame, column: str = "Artist", limit: int = 1000) -> DataFrame:
    """The first ``limit`` values of ``column`` over all pages in page order: ``(pos, page_id, name)``."""
    top = table_values(pages, column).orderBy("page_id", "row").limit(limit)
    return top.select(
        (F.row_number().over(Window.orderBy("page_id", "row")) - 1).cast("bigint").alias("pos"), "page_id", "name"
    )


ship_by_value(__name__)
