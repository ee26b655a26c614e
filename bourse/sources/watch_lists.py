"""Headerless ``code,name`` symbol lists.

A list is UTF-8 text with one ``code,name`` line per symbol, CRLF line
ends, no header and no quoting.  The loaders and the screen take their
symbols from field 0 of each non-empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_watch_lists(watch_lists: DataFrame) -> DataFrame:
    """One row per non-empty line: list_id, line_no, symbol, name.

    line_no is the 0-based position among all lines, empty ones included.
    Fields split at commas with no quoting, so a name that holds a comma
    is cut there; a symbol listed twice gives two rows.
    """
    lines = watch_lists.select(
        "list_id",
        F.posexplode(F.split(F.col("content"), r"\r?\n", -1)).alias("line_no", "line"))
    fields = F.split(F.col("line"), ",", -1)
    return (lines.where(F.col("line") != "")
            .select("list_id",
                    F.col("line_no").cast("int").alias("line_no"),
                    F.get(fields, 0).alias("symbol"),
                    F.get(fields, 1).alias("name")))


def list_symbols(watch_lists: DataFrame, list_id: int) -> DataFrame:
    """The distinct symbols of one list, as a one-column DataFrame."""
    return (read_watch_lists(watch_lists.where(F.col("list_id") == F.lit(list_id)))
            .select("symbol").distinct())


def restrict_to_symbols(df: DataFrame, symbols: DataFrame, column: str = "symbol") -> DataFrame:
    """Keep rows whose symbol is listed (an EXISTS semi-join).

    The list side is small in practice, and adaptive execution turns the
    join into a broadcast when its measured size allows; otherwise it
    stays a shuffled semi-join, so no size is assumed here.
    """
    keys = symbols.select(F.col("symbol").alias(column))
    return df.join(keys, on=column, how="left_semi")


def read_symbol_files(spark, path: str) -> DataFrame:
    """Read headerless ``code,name`` CSV files (symbol lists on storage).

    Symbols are read as text, so leading zeros stay; a name cut by an
    unquoted comma keeps its first part, as with ``read_watch_lists``.
    """
    return (spark.read.schema("symbol string, name string")
            .option("header", "false").option("mode", "PERMISSIVE").csv(path))
