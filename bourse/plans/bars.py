"""Jobs over the stored bar history: each takes (spark, folder) and returns
a DataFrame.  ``folder`` holds the landed tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import bars as B
from bourse.operators import dividends as D
from bourse.operators import signals as S
from bourse.sources.tables import read_table
from bourse.sources.watch_lists import read_watch_lists as _read_watch_lists

DEFAULT_LIST_ID = 1


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's stored history as a typed series with its bar_index."""
    return B.read_bars(read_table(spark, folder, "bar_history"))


def dedupe_stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history keeping only the first bar of each set of four prices."""
    return B.dedupe_stored_bars(read_table(spark, folder, "bar_history"))


def read_watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The watch lists, one row per non-empty line."""
    return _read_watch_lists(read_table(spark, folder, "watch_lists"))


def watch_list_bars(spark: SparkSession, folder: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """The stored bars of the symbols of one watch list."""
    return B.watch_list_bars(read_table(spark, folder, "bar_history"),
                             read_table(spark, folder, "watch_lists"), list_id)


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 5-bar and 63-bar mean close for every stored bar."""
    return S.moving_averages(read_table(spark, folder, "bar_history"))


def trend_screen(spark: SparkSession, folder: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """The breakout screen for the symbols of one watch list."""
    return S.trend_screen(read_table(spark, folder, "bar_history"),
                          read_table(spark, folder, "watch_lists"), list_id)


def screen_chart_series(spark: SparkSession, folder: str,
                        list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """Chart series of the listed symbols that pass the screen."""
    return S.screen_chart_series(read_table(spark, folder, "bar_history"),
                                 read_table(spark, folder, "watch_lists"), list_id)


def candle_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series of every stored symbol."""
    return S.candle_series(read_table(spark, folder, "bar_history"))


def screen_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The screen at every bar of every symbol, for back-testing."""
    return S.screen_backfill(read_table(spark, folder, "bar_history"))


def screen_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The bars at which each symbol starts passing the screen."""
    return S.screen_signals(read_table(spark, folder, "bar_history"))


def screen_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Returns after the screen's entry signals against those of all bars, by year and horizon."""
    return S.screen_performance(read_table(spark, folder, "bar_history"))


def dividend_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history without the price drops of cash dividends."""
    return D.dividend_adjusted_bars(read_table(spark, folder, "bar_history"),
                                    D.cash_dividends(read_table(spark, folder, "filing_pages")))


def dividend_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """How long each cash dividend's price drop took to close."""
    return D.dividend_recovery(read_table(spark, folder, "bar_history"),
                               D.cash_dividends(read_table(spark, folder, "filing_pages")))


def screen_pass_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, how many symbols trade and how many pass the screen."""
    return S.screen_pass_counts(read_table(spark, folder, "bar_history"))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile daily volume per symbol."""
    return B.approx_volume_quantiles(read_table(spark, folder, "bar_history"))
