"""Shared pieces of the incremental (streaming) loaders.

Each loader reads a landing folder as a file stream and handles every
micro-batch in ``foreachBatch``.  Its state is the target tables
themselves.  A batch writes into new ``batch_id=<n>/attempt=<id>``
folders and then records the attempt in a commit log; readers see only
committed attempts.  A batch replayed after a failure finds its commit
and does nothing, or, if it never committed, writes a fresh attempt
while the unfinished one stays invisible.  Nothing is overwritten or
removed, and nothing lands twice.  The stream's own checkpoint records
which landed files each batch took, so a restart resumes after the last
finished batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.sources.tables import stored_table

COMMITS = "_commits"
COMMIT_SCHEMA = "attempt string, committed_at timestamp, batch_id int"


def new_attempt() -> str:
    return uuid.uuid4().hex


def committed_attempts(spark: SparkSession, root: str) -> DataFrame:
    """One committed attempt per batch: batch_id, attempt.

    A batch that committed twice (replayed after its commit but before the
    stream recorded it) wrote the same rows twice; the first commit wins.
    """
    log = stored_table(spark, f"{root}/{COMMITS}", COMMIT_SCHEMA)
    return (log.groupBy("batch_id")
            .agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")))


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return committed_attempts(spark, root).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Record that ``attempt`` finished every write of ``batch_id``."""
    row = spark.createDataFrame([(attempt,)], "attempt string").select(
        "attempt", F.current_timestamp().alias("committed_at"))
    row.coalesce(1).write.parquet(f"{root}/{COMMITS}/batch_id={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, root: str, table: str, schema: str,
                 exclude_batch: int | None = None) -> DataFrame:
    """Committed rows of ``table`` under ``root`` (with batch_id and attempt)."""
    rows = stored_table(spark, f"{root}/{table}", schema).join(committed_attempts(spark, root), ["batch_id", "attempt"], "left_semi")
    if exclude_batch is not None:
        rows = rows.where(F.col("batch_id") != exclude_batch)
    return rows


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, attempt: str,
                partition_by: list[str] | None = None) -> None:
    """Write one attempt's rows of ``table`` into a new folder."""
    writer = df.drop("batch_id", "attempt").write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{table}/batch_id={batch_id}/attempt={attempt}")


def run_file_stream(spark: SparkSession, landing: str, schema: str, checkpoint: str,
                    handle: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Process every file landed so far, batch by batch, then stop.

    ``trigger(availableNow=True)`` makes the run bounded and restartable:
    calling it again later picks up only files that landed since.  Within
    a batch, rows are ordered by their landing time, so ``max_files`` only
    bounds the size of a batch, never the result.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
