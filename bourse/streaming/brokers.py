"""Loading broker reports as they land, once per symbol and trading date.

Each micro-batch decides on its reports with the rules of the batch loader,
against the (symbol, trade_date) keys the store already holds, so a
report is loaded only if no report of its key was loaded before.  Trades
go to ``trades`` (partitioned by trade_date), the loaded reports' keys to
``reports`` (the small index each batch checks, instead of the trade
table), rejected reports to ``rejected``; see ``bourse.streaming.common``
for the commit protocol.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.brokers import TRADE_COLUMNS, loaded_trades, quarantined, report_verdicts
from bourse.sources.broker_reports import parsed_trades, report_headers
from bourse.streaming.common import (commit, is_committed, new_attempt, read_batches,
                                     run_file_stream, write_batch)

REPORT_SCHEMA = ("report_id bigint, symbol string, landed_at timestamp, date_page string, "
                 "payload binary")
LOADED_SCHEMA = "report_id bigint, symbol string, trade_date date, batch_id int, attempt string"
TRADES_SCHEMA = ("symbol string, broker string, price decimal(18,6), buy bigint, sell bigint, "
                 "report_id bigint, batch_id int, attempt string, trade_date date")


def stream_trades(spark: SparkSession, root: str, exclude_batch: int | None = None) -> DataFrame:
    """Trades the stream has loaded into the store at ``root``."""
    return read_batches(spark, root, "trades", TRADES_SCHEMA, exclude_batch)


def load_report_batch(spark: SparkSession, reports: DataFrame, root: str, batch_id: int) -> None:
    """Decide on and store one batch of landed reports, once."""
    if is_committed(spark, root, batch_id):
        return
    attempt = new_attempt()
    stored = (read_batches(spark, root, "reports", LOADED_SCHEMA, exclude_batch=batch_id)
              .select("symbol", "trade_date"))
    trades = parsed_trades(reports)
    verdicts = report_verdicts(report_headers(reports), trades, stored).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(quarantined(verdicts), root, "rejected", batch_id, attempt)
        write_batch(loaded_trades(trades, verdicts).repartitionByRange("trade_date", "symbol").sortWithinPartitions("trade_date", "symbol"),
                    root, "trades", batch_id, attempt, partition_by=["trade_date"])
        write_batch(verdicts.where(F.col("reason").isNull()).select("report_id", "symbol", "trade_date"),
                    root, "reports", batch_id, attempt)
        commit(spark, root, batch_id, attempt)
    finally:
        verdicts.unpersist()


def run_broker_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Load every report landed under ``landing`` so far."""
    def handle(reports: DataFrame, batch_id: int) -> None:
        load_report_batch(spark, reports, root, batch_id)

    run_file_stream(spark, landing, REPORT_SCHEMA, checkpoint, handle, max_files)


def stream_result(spark: SparkSession, root: str) -> DataFrame:
    """All trades loaded by the stream."""
    return stream_trades(spark, root).select(*TRADE_COLUMNS)
