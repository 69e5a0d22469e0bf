"""Parse stock index constituents from saved web pages, landed as ``pages/INDEX/DAY.html``."""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DATE_PATTERN, parse_day
from barlake.sources.files import decode_files, match_paths

# The HTML id of the constituents table, and the names of its leading columns.
TABLE_ID = "constituents"
MEMBER_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "sub_industry",
    "headquarters",
    "date_added",
    "filer_id",
    "founded",
]

_ROW_SCHEMA = pa.schema({"member_no": pa.int32(), "cells": pa.list_(pa.string())})


def decode_pages(files: DataFrame) -> DataFrame:
    """Decode the non-header rows of each page's table into ``cells``. Only complete rows get a ``member_no``."""
    pages = match_paths(
        files.select("path", "content"),
        rf"pages/([^/]+)/({DATE_PATTERN})\.html",
        index_name=1,
        day=2,
    )
    dated_pages = pages.withColumn("day", parse_day(F.col("day"))).dropna(subset="day")
    return decode_files(dated_pages, _decode_page, _ROW_SCHEMA)


def members_of(pages: DataFrame) -> DataFrame:
    """Extract the index constituents from decoded pages, numbered by ``row_no`` within each page."""
    columns = [
        F.get("cells", index).alias(name) for index, name in enumerate(MEMBER_COLUMNS)
    ]
    members = pages.filter(F.col("member_no").isNotNull())
    return members.select(
        "path", "index_name", "day", F.col("member_no").alias("row_no"), *columns
    )


def problems_of(pages: DataFrame) -> DataFrame:
    """Return ``path`` and ``error`` for decoded pages with a missing or empty table, and for incomplete rows."""
    short_row_error = F.format_string(
        "row %d below the heading has only %d cells", "row_no", F.size("cells")
    )
    error = F.coalesce(
        "error",
        F.when(F.col("row_no").isNotNull(), short_row_error),
        F.lit("the table has no rows"),
    )
    return pages.filter(F.col("member_no").isNull()).select(
        "path", error.alias("error")
    )


def read_members(files: DataFrame) -> DataFrame:
    return members_of(decode_pages(files))


class _TableParser(HTMLParser):
    """Collects the text of the ``td`` cells, row by row, from the first table whose id is ``TABLE_ID``."""

    def __init__(self):
        super().__init__()
        self.found = False
        self.rows: list[list[list[str]]] = []
        self._depth = 0
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and (
            self._depth or (not self.found and ("id", TABLE_ID) in attrs)
        ):
            self.found = True
            self._depth += 1
        elif self._depth == 1 and tag in ("tr", "td", "th"):
            self._cell = None
            if tag == "tr":
                self.rows.append([])
            elif tag == "td" and self.rows:
                self._cell = []
                self.rows[-1].append(self._cell)

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("table", "tr", "td"):
            self._cell = None
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def parse_marked_section(self, i, report=1):
        """Treat ``<![`` as the start of a comment, as browsers do. The base class fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)


def _decode_page(content: bytes) -> list[pa.RecordBatch]:
    parser = _TableParser()
    parser.feed(content.decode("utf-8", errors="replace"))
    parser.close()
    if not parser.found:
        raise ValueError(f"the page has no table with the id {TABLE_ID}")
    rows, n_members = [], 0
    for cells in parser.rows[1:]:
        is_member = len(cells) >= len(MEMBER_COLUMNS)
        n_members += is_member
        rows.append(
            {
                "member_no": n_members if is_member else None,
                "cells": ["".join(cell).strip() for cell in cells],
            }
        )
    return [pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)]
