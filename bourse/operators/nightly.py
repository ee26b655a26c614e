"""The nightly run: symbol list, bar load, screen, charts and ratios in one go.

Every step writes its table under one folder and the next ones read it there,
so nothing is worked out twice and a failed run shows how far it came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.bar_store import run_bar_load, write_symbol_buckets
from bourse.operators.bars import typed_bars
from bourse.operators.listings import common_shares, read_symbol_list, write_symbol_list
from bourse.operators.quotes import BAR_COLUMNS
from bourse.operators.ratios import DEFAULT_AS_OF, RATIOS, company_ratios, ratio_inputs
from bourse.operators.signals import chart_series, latest_screen, screen_state
from bourse.sources.watch_lists import restrict_to_symbols

SYMBOLS, SHARE_BARS, SCREEN, CHARTS = "symbols", "share_bars", "screen", "passing_charts"


def as_bar_history(bars: DataFrame) -> DataFrame:
    """The stored ones among typed bars, in the columns the price averages read."""
    return bars.where(F.col("rowid").isNotNull()).select(
        "symbol", "rowid", F.col("date").cast("string").alias("date"), F.col("close").cast("double").alias("close_price"))


def run_nightly_report(spark: SparkSession, listing_pages: DataFrame, snapshot_files: DataFrame,
                       bar_history: DataFrame, filing_pages: DataFrame, root: str, year: int,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per listed common share: its last bar, screen and ratios of ``year``.

    Writes under ``root``: the symbol list as CSV (``symbols``), the bars that
    the quote files add and the quote records they reject (see ``run_bar_load``),
    all bars of the shares bucketed by symbol (``share_bars``), the screen
    (``screen``) and chart series of the passing shares (``passing_charts``).
    Shares without bars do not pass; without filings they have no ratios.
    """
    write_symbol_list(common_shares(listing_pages), f"{root}/{SYMBOLS}")
    shares = read_symbol_list(spark, f"{root}/{SYMBOLS}")
    symbols = shares.select("symbol").distinct()

    added = run_bar_load(spark, bar_history, snapshot_files, root)
    stored = typed_bars(bar_history)
    every = stored.unionByName(added.select(*BAR_COLUMNS, F.lit(None).cast("bigint").alias("rowid")))
    bars = write_symbol_buckets(restrict_to_symbols(every, symbols), f"{root}/{SHARE_BARS}")

    latest_screen(screen_state(bars), with_close=True).write.parquet(f"{root}/{SCREEN}")
    screen = spark.read.parquet(f"{root}/{SCREEN}")
    chart_series(restrict_to_symbols(bars, screen.where("passes").select("symbol"))).write.parquet(f"{root}/{CHARTS}")

    ratios = company_ratios(ratio_inputs(filing_pages.where(F.col("year") == year), as_bar_history(bars), as_of))
    return (shares.join(screen, "symbol", "left").join(ratios.drop("year"), "symbol", "left")
            .select("market", "symbol", "name", "last_date", "last_close", "ma_short", "ma_long",
                    F.coalesce("passes", F.lit(False)).alias("passes"), *RATIOS))
