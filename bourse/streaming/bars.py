"""Loading quote files into the bar store as they land.

Files are taken in order of landing (landed_at, then file_id); within a
file, candidates go by date, prices and volume.  A bar is added unless
its symbol already stored, or added from an earlier-landed file, the
same four prices, so a late file loses to bars already stored.

The store is the stored history plus the committed ``bars`` folders
(``bars/batch_id=<n>/attempt=<id>/year=<y>``); rejected records go to
``rejected``.  See ``bourse.streaming.common`` for the commit protocol.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.bars import first_bar_per_prices, typed_bars
from bourse.operators.quotes import (BAR_COLUMNS, keys_among, stored_price_keys, weekday_records,
                                     without_stored_keys)
from bourse.streaming.common import (commit, is_committed, new_attempt, read_batches,
                                     run_file_stream, write_batch)

SNAPSHOT_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, content string"
ADDED_SCHEMA = ("symbol string, date date, open decimal(18,4), high decimal(18,4), "
                "low decimal(18,4), close decimal(18,4), volume bigint, landed_at timestamp, "
                "file_id bigint, batch_id int, attempt string, year int")
STREAM_ORDER = ["landed_at", "file_id", "date", "open", "high", "low", "close", "volume"]


def added_bars(spark: SparkSession, root: str, exclude_batch: int | None = None) -> DataFrame:
    """Bars the stream has added to the store at ``root``."""
    return read_batches(spark, root, "bars", ADDED_SCHEMA, exclude_batch)


def new_bars_in_order(candidates: DataFrame, store_keys: DataFrame) -> DataFrame:
    """The first candidate of each never-stored (symbol, four prices), in
    landing order."""
    first = first_bar_per_prices(candidates, STREAM_ORDER,
                                 ["date", "volume", "landed_at", "file_id"])
    return (without_stored_keys(first, store_keys)
            .select(*BAR_COLUMNS, "landed_at", "file_id"))


def load_bar_batch(spark: SparkSession, files: DataFrame, bar_history: DataFrame, root: str,
                   batch_id: int, missing: str = "zero") -> None:
    """Add one batch of landed files to the store, once.

    Blank quote values load as 0, or as null with ``missing="null"``.
    """
    if is_committed(spark, root, batch_id):
        return
    attempt = new_attempt()
    records = weekday_records(files, missing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(records.where(F.size("bad_fields") > 0)
                    .select("file_id", "pos", "trade_date", "symbol", "bad_fields"),
                    root, "rejected", batch_id, attempt)
        store = stored_price_keys(typed_bars(bar_history)).unionByName(
            stored_price_keys(added_bars(spark, root, exclude_batch=batch_id)))
        candidates = (records.where(F.size("bad_fields") == 0)
                      .withColumnRenamed("trade_date", "date"))
        added = new_bars_in_order(candidates, keys_among(store, candidates)).withColumn("year", F.year("date"))
        # A batch adds at most one market's bars per landed day: small.
        write_batch(added, root, "bars", batch_id, attempt, partition_by=["year"])
        commit(spark, root, batch_id, attempt)
    finally:
        records.unpersist()


def run_bar_stream(spark: SparkSession, landing: str, bar_history: DataFrame, root: str,
                   checkpoint: str, max_files: int | None = None, after_batch=None,
                   missing: str = "zero") -> None:
    """Load every quote file landed under ``landing`` so far into the store.

    ``after_batch(batch_id)`` runs after each batch has been stored.
    """
    def handle(files: DataFrame, batch_id: int) -> None:
        load_bar_batch(spark, files, bar_history, root, batch_id, missing)
        if after_batch is not None:
            after_batch(batch_id)

    run_file_stream(spark, landing, SNAPSHOT_SCHEMA, checkpoint, handle, max_files)


def stream_result(spark: SparkSession, root: str) -> DataFrame:
    """All bars added by the stream, in the columns of a bar load."""
    return added_bars(spark, root).select(*BAR_COLUMNS)
