"""Daily bars: typing the stored history, series order and de-duplication.

The bar store holds one row per stored bar, keyed by symbol and load
order (``rowid``).  Analysis reads it as one ordered series per symbol.
The series order is by date, then the four prices and volume, then load
order, so ties (a corrected day stored twice) resolve the same way on
every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import price4
from bourse.sources.watch_lists import list_symbols, restrict_to_symbols

SERIES_ORDER = ["date", "open", "high", "low", "close", "volume", "rowid"]
PRICE_KEY = ["symbol", "open", "high", "low", "close"]


def typed_bars(bar_history: DataFrame) -> DataFrame:
    """The stored rows typed: date as DATE, prices at 4 decimals.

    Columns: symbol, rowid, date, open, high, low, close, volume.
    """
    return bar_history.select(
        "symbol", "rowid",
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        price4("open_price").alias("open"),
        price4("high_price").alias("high"),
        price4("low_price").alias("low"),
        price4("close_price").alias("close"),
        F.col("volume").cast("bigint").alias("volume"))


def series_window(order: list[str] | None = None) -> Window:
    """Each symbol's bars in series order."""
    cols = [F.col(c).asc_nulls_last() for c in (order or SERIES_ORDER)]
    return Window.partitionBy("symbol").orderBy(*cols)


def with_bar_index(bars: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Number each symbol's bars from 0 in series order."""
    return bars.withColumn(
        "bar_index", (F.row_number().over(series_window(order)) - 1).cast("int"))


def read_bars(bar_history: DataFrame) -> DataFrame:
    """Each symbol's stored history as a typed, ordered daily series.

    Every stored row stays, including same-date corrections and all-zero
    bars.  Columns: symbol, bar_index, date, open, high, low, close, volume.
    """
    return (with_bar_index(typed_bars(bar_history))
            .select("symbol", "bar_index", "date", "open", "high", "low", "close", "volume"))


def first_bar_per_prices(bars: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Keep, per symbol and four prices, the one bar that comes first.

    This is an aggregate, not a window: Spark combines map-side before the
    shuffle, so a symbol with very many repeated prices never lands whole
    in one task.  ``order`` ranks the candidates; ``keep`` are the extra
    columns carried from the winner.
    """
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_k_{c}") for c in keep])
    first = bars.groupBy(*PRICE_KEY).agg(F.min(rank).alias("_first"))
    return first.select(*PRICE_KEY, *[F.col(f"_first._k_{c}").alias(c) for c in keep])


def dedupe_stored_bars(bar_history: DataFrame) -> DataFrame:
    """The stored history with only the first bar of each set of four prices.

    "First" is by date, then volume, then rowid; later bars with the same
    prices are dropped whatever their dates.
    Columns: symbol, open, high, low, close, date, volume, rowid.
    """
    kept = first_bar_per_prices(typed_bars(bar_history), ["date", "volume", "rowid"],
                                ["date", "volume", "rowid"])
    return kept.select(*PRICE_KEY, "date", "volume", "rowid")


def watch_list_bars(bar_history: DataFrame, watch_lists: DataFrame, list_id: int) -> DataFrame:
    """The stored rows, unchanged, of only the symbols named in one list."""
    rows = bar_history.select(
        "symbol", "rowid", F.to_date("date", "yyyy-MM-dd").alias("date"),
        "open_price", "high_price", "low_price", "close_price", "volume")
    return restrict_to_symbols(rows, list_symbols(watch_lists, list_id))


def approx_volume_quantiles(bar_history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile daily volume per symbol.

    ``percentile_approx`` is a mergeable sketch, so it combines map-side
    and one symbol's rows never need to meet in one task.  Its rank error
    is at most ``1 / accuracy`` of the row count.
    """
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (bar_history.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
            .select("symbol", "bars",
                    F.col("_q")[0].cast("bigint").alias("p50_volume"),
                    F.col("_q")[1].cast("bigint").alias("p90_volume")))
