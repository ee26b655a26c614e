"""Rebuilding the price history with one bar per symbol and session.

The loader never stores the same four prices of a symbol twice, which drops
real days that repeat earlier prices, and sessions whose files failed to arrive
are missing altogether.  A rebuild puts both back from the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.bar_store import REJECTED_QUOTES
from bourse.operators.bars import typed_bars
from bourse.operators.quotes import BAR_COLUMNS, typed_records
from bourse.sources.snapshots import snapshot_file_dates
from bourse.sources.tables import written_once

PRICE_HISTORY = "price_history"
#: A later file corrects an earlier one, and any file a stored bar.
VERSION_ORDER = ["landed_at", "refetched", "file_id", "pos", "rowid"]


def session_records(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Typed quote records of the files named for a day on which any market
    held a session (``sessions``: session_date), Saturdays included."""
    days = sessions.select(F.col("session_date").alias("trade_date")).distinct()
    return typed_records(snapshot_file_dates(files).join(days, "trade_date", "left_semi"))


def newest_versions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """One bar per symbol and date: symbol, date, prices, volume, source.

    ``records`` are typed quote records with their ``source`` (daily or
    refetched), ``stored`` typed bars.  Versions without a symbol or with a
    close not above 0 do not count.  The winner is an aggregate, so however
    many versions a day has, they are combined where they are read.
    """
    candidates = (records.where(F.size("bad_fields") == 0).withColumnRenamed("trade_date", "date")
                  .select(*BAR_COLUMNS, "source", "landed_at", (F.col("source") == "refetched").alias("refetched"), "file_id", "pos"))
    versions = candidates.unionByName(stored.select(*BAR_COLUMNS, "rowid", F.lit("stored").alias("source")), allowMissingColumns=True)
    bar = F.struct(*BAR_COLUMNS[2:], "source")
    return (versions.where((F.col("symbol") != "") & (F.col("close") > 0))
            .groupBy("symbol", "date").agg(F.max_by(bar, F.struct(*VERSION_ORDER)).alias("bar"))
            .select("symbol", "date", "bar.*"))


def run_history_rebuild(spark: SparkSession, bar_history: DataFrame, snapshot_files: DataFrame,
                        refetched_files: DataFrame, sessions: DataFrame, root: str) -> DataFrame:
    """Write the rebuilt history under ``root``, partitioned by year, and return it.

    Quote records with malformed numbers go to the quarantine table beside it.
    """
    sources = {"daily": snapshot_files, "refetched": refetched_files}
    daily, refetched = (session_records(files, sessions).withColumn("source", F.lit(name)) for name, files in sources.items())
    records = written_once(daily.unionByName(refetched), "quote-records")
    (records.where(F.size("bad_fields") > 0).select("source", "file_id", "pos", "trade_date", "symbol", "bad_fields")
     .write.parquet(f"{root}/{REJECTED_QUOTES}"))
    history = newest_versions(records, typed_bars(bar_history))
    (history.withColumn("year", F.year("date")).repartitionByRange("year", "symbol").sortWithinPartitions("year", "symbol", "date")
     .write.partitionBy("year").parquet(f"{root}/{PRICE_HISTORY}"))
    return spark.read.parquet(f"{root}/{PRICE_HISTORY}").select(*history.columns)
