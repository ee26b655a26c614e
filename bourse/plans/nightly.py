"""The nightly run over the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators.nightly import run_nightly_report
from bourse.session import work_folder
from bourse.sources.tables import read_table

YEAR = 2023


def nightly_market_report(spark: SparkSession, folder: str, year: int = YEAR) -> DataFrame:
    """Every listed common share with its last bar, screen and ratios, after loading all quote files."""
    tables = [read_table(spark, folder, name) for name in ("listing_pages", "snapshot_files", "bar_history", "filing_pages")]
    return run_nightly_report(spark, *tables, work_folder(spark, "nightly"), year)
