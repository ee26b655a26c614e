"""Table rows of landed HTML pages.

Filing and listing pages are HTML whose tables carry the data.  Each
page is decoded and walked with Python's standard ``html.parser`` inside
``mapInPandas``, so pages are spread over the executors and parsed in
Arrow batches; everything after this step is built-in Spark.

Tables are numbered in the order of their start tags; a nested table
gets its own number and its text does not leak into the enclosing cell.
Rows are the ``tr`` elements of each table in document order, whether
inside ``thead``/``tbody`` or not; cells are ``td`` and ``th`` elements
(``colspan`` is not expanded).  Unclosed cells and rows end at the next
cell, row or table boundary, as browsers do.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.sources.documents import decode_bytes

CELL_TAGS = ("td", "th")
SECTION_TAGS = ("thead", "tbody", "tfoot")


class _Table:
    __slots__ = ("index", "rows", "row", "cell")

    def __init__(self, index: int):
        self.index = index
        self.rows: list[list[tuple[str, str]]] = []
        self.row: list[tuple[str, str]] | None = None
        self.cell: list | None = None

    def close_cell(self) -> None:
        if self.cell is not None:
            if self.row is None:
                self.row = []
            self.row.append((self.cell[0], "".join(self.cell[1])))
            self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None


class TableRowParser(HTMLParser):
    """Collects every table of one document as rows of (tag, text) cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.open: list[_Table] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            table = _Table(len(self.tables))
            self.tables.append(table)
            self.open.append(table)
        elif not self.open:
            return
        elif tag == "tr":
            self.open[-1].close_row()
            self.open[-1].row = []
        elif tag in CELL_TAGS:
            top = self.open[-1]
            top.close_cell()
            if top.row is None:
                top.row = []
            top.cell = [tag, []]

    def handle_endtag(self, tag):
        if not self.open:
            return
        top = self.open[-1]
        if tag in CELL_TAGS:
            top.close_cell()
        elif tag == "tr" or tag in SECTION_TAGS:
            top.close_row()
        elif tag == "table":
            top.close_row()
            self.open.pop()

    def handle_data(self, data):
        if self.open and self.open[-1].cell is not None:
            self.open[-1].cell[1].append(data)

    def finish(self) -> list[_Table]:
        self.close()
        while self.open:
            self.open.pop().close_row()
        return self.tables


def table_rows(html: str, strip: bool = True) -> list[dict]:
    """Every table row of one document, with per-table context."""
    parser = TableRowParser()
    parser.feed(html)
    out = []
    for table in parser.finish():
        texts = [[(t.strip() if strip else t) for _, t in row] for row in table.rows]
        header = [all(tag == "th" for tag, _ in row) for row in table.rows]
        lead = 0
        while lead < len(header) and header[lead]:
            lead += 1
        width = max((len(r) for r in table.rows), default=0)
        headers = [texts[i] for i, h in enumerate(header) if h]
        head = texts[0] if texts else []
        body = 0
        for i, row in enumerate(table.rows):
            out.append({"table_idx": table.index, "row_idx": i, "is_header": header[i],
                        "n_cols": len(row), "cells": texts[i], "table_width": width,
                        "table_rows": len(table.rows), "lead_header": lead, "head": head,
                        "header_rows": headers, "body_idx": None if header[i] else body})
            if not header[i]:
                body += 1
    return out


ROW_FIELDS = [
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("is_header", T.BooleanType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("table_width", T.IntegerType()),
    T.StructField("table_rows", T.IntegerType()),
    T.StructField("lead_header", T.IntegerType()),
    T.StructField("head", T.ArrayType(T.StringType())),
    T.StructField("header_rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("body_idx", T.IntegerType()),
]
ROW_NAMES = [f.name for f in ROW_FIELDS]
OUTPUT_CHUNK = 20000  # table rows per output batch


def html_rows(pages: DataFrame, body: str, charset: Column, keep: list[str],
              strip: bool = True) -> DataFrame:
    """One row per table row of every page.

    ``keep`` columns are carried through; ``charset`` names each body's
    encoding.  Added columns: table_idx, row_idx, is_header, n_cols,
    cells, and per-table context (table_width, table_rows, lead_header,
    head, header_rows, body_idx).
    """
    staged = pages.select(*keep, F.col(body).alias("_body"), charset.alias("_charset"))
    kept_fields = [f for f in staged.schema.fields if f.name in keep]
    schema = T.StructType(kept_fields + ROW_FIELDS)

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=keep + ROW_NAMES)
        for name in ("table_idx", "row_idx", "n_cols", "table_width", "table_rows",
                     "lead_header", "body_idx"):
            out[name] = out[name].astype("Int32")
        return out

    def parse(batches):
        # Input batches are bounded by Spark's Arrow batch limits; output is
        # yielded in chunks so a batch of large pages never piles up rows.
        for pdf in batches:
            rows = []
            for data in pdf.to_dict("records"):
                text, _ = decode_bytes(data["_body"], data["_charset"])
                if text is None:
                    continue
                base = {k: data[k] for k in keep}
                for r in table_rows(text, strip):
                    rows.append({**base, **r})
                if len(rows) >= OUTPUT_CHUNK:
                    yield frame(rows)
                    rows = []
            if rows:
                yield frame(rows)

    return staged.mapInPandas(parse, schema)
