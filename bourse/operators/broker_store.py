"""The broker trade store and its loader.

Trades are appended to a Parquet table partitioned by trade date; the
rows of one report are written by one task, so a report lands in one
file or not at all.  Reports that are not loaded go to a quarantine
table with their reason.  A (symbol, date) already in the store is never
loaded again, so a rerun adds nothing.

Which keys are loaded is read from a small index of loaded reports (one
row per report) written beside the trades, so a load never rescans the
trade table itself, by far the largest table of the market.  The index
is written last and is the load's commit: readers see only trades whose
load_id is in the index, so the files of a load that failed midway are
ignored and its reports are loaded again by the rerun.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.brokers import TRADE_COLUMNS, loaded_trades, quarantined, report_verdicts
from bourse.sources.broker_reports import parsed_trades, report_headers
from bourse.sources.tables import stored_table

BROKER_TRADES = "broker_trades"
LOADED_REPORTS = "loaded_reports"
REJECTED_REPORTS = "rejected_reports"
REPORTS_SCHEMA = "report_id bigint, symbol string, trade_date date, load_id string"
REJECTED_SCHEMA = "report_id bigint, symbol string, trade_date date, reason string, load_id string"
TRADES_SCHEMA = ("symbol string, broker string, price decimal(18,6), buy bigint, sell bigint, "
                 "report_id bigint, load_id string, trade_date date")


def read_broker_trades(spark: SparkSession, root: str) -> DataFrame:
    """All committed trades in the store at ``root`` (empty before any load)."""
    trades = stored_table(spark, f"{root}/{BROKER_TRADES}", TRADES_SCHEMA)
    committed = read_loaded_reports(spark, root).select("load_id").distinct()
    return trades.join(committed, "load_id", "left_semi")


def read_loaded_reports(spark: SparkSession, root: str) -> DataFrame:
    """The index of loaded reports: report_id, symbol, trade_date, load_id."""
    return stored_table(spark, f"{root}/{LOADED_REPORTS}", REPORTS_SCHEMA)


def read_rejected_reports(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined reports of all loads, each listed once for a reason."""
    return stored_table(spark, f"{root}/{REJECTED_REPORTS}", REJECTED_SCHEMA)


def write_trades(trades: DataFrame, root: str, load_id: str) -> None:
    """Append trades partitioned by trade date.

    Each task writes a run of (trade_date, symbol): few files per date
    folder, a busy date split over several tasks, and every report written
    whole by a single task.  Sorting by symbol within each
    task keeps Parquet row-group statistics tight, so later reads that
    filter on symbols skip most row groups.
    """
    (trades.withColumn("load_id", F.lit(load_id))
     .repartitionByRange("trade_date", "symbol")
     .sortWithinPartitions("trade_date", "symbol")
     .write.mode("append").partitionBy("trade_date").parquet(f"{root}/{BROKER_TRADES}"))


def run_broker_load(spark: SparkSession, broker_reports: DataFrame, root: str,
                    load_id: str | None = None) -> DataFrame:
    """Load reports into the store at ``root``; return the trades added."""
    load_id = load_id or uuid.uuid4().hex
    loaded = read_loaded_reports(spark, root)
    stored = loaded.select("symbol", "trade_date")
    # Reports loaded before need no second verdict.
    broker_reports = broker_reports.join(loaded, "report_id", "left_anti")
    trades = parsed_trades(broker_reports)
    verdicts = report_verdicts(report_headers(broker_reports), trades, stored).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        (quarantined(verdicts).join(read_rejected_reports(spark, root), ["report_id", "reason"], "left_anti")
         .select("report_id", "symbol", "trade_date", "reason").withColumn("load_id", F.lit(load_id))
         .write.mode("append").parquet(f"{root}/{REJECTED_REPORTS}"))
        write_trades(loaded_trades(trades, verdicts), root, load_id)
        (verdicts.where(F.col("reason").isNull()).select("report_id", "symbol", "trade_date")
         .withColumn("load_id", F.lit(load_id))
         .write.mode("append").parquet(f"{root}/{LOADED_REPORTS}"))
    finally:
        verdicts.unpersist()
    return (read_broker_trades(spark, root).where(F.col("load_id") == load_id)
            .select(*TRADE_COLUMNS))
