"""Keeping the trend screen current while quote files land.

Beside the screen itself, each batch keeps the last bars of every listed
symbol, with the running sums that the trend's slope needs.  A later batch
screens a symbol from these and its new bars alone.  Only where a bar arrives
that belongs before the kept ones, or for a symbol seen first, is the whole
history read again.  Symbols without new bars keep their last result.

Each batch writes a new version of both tables under its batch id, committed
with the bars (see ``bourse.streaming.common``); the newest committed version
is the current one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.bars import SERIES_ORDER, typed_bars
from bourse.operators.signals import continued_bars, last_bars, late_symbols, latest_screen, screen_state
from bourse.sources.watch_lists import list_symbols, restrict_to_symbols
from bourse.streaming.bars import added_bars, run_bar_stream
from bourse.streaming.common import commit, committed_attempts, is_committed, new_attempt, read_batches, write_batch

SCREEN_SCHEMA = ("symbol string, last_date date, n_bars int, ma_short double, ma_long double, "
                 "slope double, dipped boolean, passes boolean, batch_id int, attempt string")
TAILS_SCHEMA = ("symbol string, date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
                "close decimal(18,4), volume bigint, rowid bigint, bar_index int, sum_s decimal(38,0), "
                "sum_xs decimal(38,0), batch_id int, attempt string")
SCREEN_COLUMNS = ["symbol", "last_date", "n_bars", "ma_short", "ma_long", "slope", "dipped",
                  "passes"]


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The batch that wrote the current screen (before batch ``before`` if given)."""
    log = committed_attempts(spark, f"{root}/screen_state")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return log.agg(F.max("batch_id")).first()[0]


def _version(spark: SparkSession, root: str, table: str, schema: str, batch_id: int | None) -> DataFrame:
    """One version's rows of a table; none without a version.  Other versions are not read."""
    rows = read_batches(spark, f"{root}/screen_state", table, schema).where(F.col("batch_id") == F.lit(batch_id).cast("int"))
    return rows.drop("batch_id", "attempt")


def current_screen(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed screen."""
    return _version(spark, root, "screen", SCREEN_SCHEMA, newest_version(spark, root)).select(*SCREEN_COLUMNS)


def all_bars(spark: SparkSession, bar_history: DataFrame, root: str) -> DataFrame:
    """Stored history plus every bar the stream added (rowid null)."""
    added = (added_bars(spark, root)
             .select("symbol", F.lit(None).cast("bigint").alias("rowid"), "date", "open", "high",
                     "low", "close", "volume"))
    return typed_bars(bar_history).unionByName(added)


def refresh_screen(spark: SparkSession, bar_history: DataFrame, symbols: DataFrame, root: str,
                   batch_id: int) -> None:
    """Bring the listed symbols that gained bars in ``batch_id`` up to date, once."""
    state = f"{root}/screen_state"
    if is_committed(spark, state, batch_id):
        return
    version = newest_version(spark, root, before=batch_id)
    previous = _version(spark, root, "screen", SCREEN_SCHEMA, version)
    tails = _version(spark, root, "last_bars", TAILS_SCHEMA, version)
    added = restrict_to_symbols(added_bars(spark, root).where(F.col("batch_id") == batch_id), symbols)
    added = (added.where(F.col("close").isNotNull())
             .select("symbol", *SERIES_ORDER[:-1], F.lit(None).cast("bigint").alias("rowid")))
    # Symbols the previous version lacks are all of them before the first.
    whole = (late_symbols(tails, added)
             .unionByName(symbols.join(previous.select("symbol"), "symbol", "left_anti")).distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    attempt = new_attempt()
    try:
        fresh = screen_state(continued_bars(tails, added.join(whole, "symbol", "left_anti")), keep_sums=True)
        if not whole.isEmpty():
            again = screen_state(restrict_to_symbols(all_bars(spark, bar_history, root), whole), keep_sums=True)
            fresh = fresh.drop("earlier_bars", "earlier_sum_s", "earlier_sum_xs").unionByName(again)
        screened = latest_screen(fresh)
        write_batch(screened.unionByName(previous.join(screened, "symbol", "left_anti")), state, "screen", batch_id, attempt)
        kept = last_bars(fresh)
        write_batch(kept.unionByName(tails.join(kept.select("symbol").distinct(), "symbol", "left_anti")), state, "last_bars", batch_id, attempt)
        commit(spark, state, batch_id, attempt)
    finally:
        whole.unpersist()


def run_screen_stream(spark: SparkSession, landing: str, bar_history: DataFrame,
                      watch_lists: DataFrame, list_id: int, root: str, checkpoint: str,
                      max_files: int | None = None, missing: str = "zero") -> None:
    """Load landed quote files and keep the list's screen current."""
    symbols = list_symbols(watch_lists, list_id)

    def after(batch_id: int) -> None:
        refresh_screen(spark, bar_history, symbols, root, batch_id)

    run_bar_stream(spark, landing, bar_history, root, checkpoint, max_files, after_batch=after,
                   missing=missing)


def stream_result(spark: SparkSession, root: str) -> DataFrame:
    """The current screen."""
    return current_screen(spark, root)
