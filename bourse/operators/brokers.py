"""Loading broker reports once per symbol and day, and broker analytics.

A report is loaded only if it has a trading date, at least one trade and
no malformed number; of the valid reports for one symbol and date, the
first landed (then lowest report_id) wins and later ones are skipped.
Anything not loaded is listed with its reason so it can be fixed and
reloaded.

The winner of each (symbol, date) is found with an aggregate over one
narrow row per report, combined map-side, so a symbol landed many times
a day never piles up in one task; the trades themselves are only
filtered by the winners' ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.sources.broker_reports import malformed

REASONS = ("no_date", "bad_number", "no_data", "already_loaded")
TRADE_COLUMNS = ["symbol", "trade_date", "broker", "price", "buy", "sell", "report_id"]


def report_stats(trades: DataFrame) -> DataFrame:
    """Per report: its number of trades and whether any is malformed.

    A report's trades come from one input row, so they sit together in one
    partition and the partial aggregate reduces them to one row per report
    before the shuffle.
    """
    bad = malformed(F.col("price"), F.col("buy"), F.col("sell")).cast("int")
    return (trades.groupBy("report_id")
            .agg(F.count(F.lit(1)).alias("n_trades"), (F.max(bad) > 0).alias("has_bad_number")))


def report_verdicts(headers: DataFrame, trades: DataFrame,
                  stored_keys: DataFrame | None = None) -> DataFrame:
    """One row per report: report_id, symbol, trade_date, landed_at, reason.

    ``headers`` has one row per report (report_id, symbol, landed_at,
    trade_date) and ``trades`` its trades.  reason is null for a report
    that is loaded, else the first of no_date, bad_number, no_data,
    already_loaded that applies.  ``stored_keys`` are (symbol, trade_date)
    pairs already in the store.
    """
    narrow = (headers.join(report_stats(trades), "report_id", "left")
              .fillna({"n_trades": 0, "has_bad_number": False}))
    valid = (F.col("trade_date").isNotNull() & ~F.col("has_bad_number")
             & (F.col("n_trades") > 0))
    candidates = narrow.where(valid)
    if stored_keys is not None:
        candidates = candidates.join(stored_keys.select("symbol", "trade_date").distinct(),
                                     ["symbol", "trade_date"], "left_anti")
    winners = (candidates.groupBy("symbol", "trade_date")
               .agg(F.min(F.struct("landed_at", "report_id"))["report_id"].alias("_winner")))
    verdicts = narrow.join(winners, ["symbol", "trade_date"], "left")
    reason = (F.when(F.col("trade_date").isNull(), "no_date")
              .when(F.col("has_bad_number"), "bad_number")
              .when(F.col("n_trades") == 0, "no_data")
              .when(F.col("_winner").isNull() | (F.col("_winner") != F.col("report_id")),
                    "already_loaded"))
    return verdicts.select("report_id", "symbol", "trade_date", "landed_at", reason.alias("reason"))


def loaded_trades(trades: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The trades of the loaded reports, one row per trade.

    Only report ids travel to this join; adaptive execution broadcasts
    them when their measured size allows and shuffles otherwise.
    """
    winners = verdicts.where(F.col("reason").isNull()).select("report_id")
    return trades.join(winners, "report_id", "left_semi").select(*TRADE_COLUMNS)


def quarantined(verdicts: DataFrame) -> DataFrame:
    """Reports that were not loaded, with the reason."""
    return (verdicts.where(F.col("reason").isNotNull())
            .select("report_id", "symbol", "trade_date", "reason"))


def broker_daily_totals(trades: DataFrame) -> DataFrame:
    """Shares bought and sold per symbol, date and broker."""
    return (trades.groupBy("symbol", "trade_date", "broker")
            .agg(F.sum("buy").alias("buy_shares"), F.sum("sell").alias("sell_shares"),
                 F.count(F.lit(1)).alias("trades"))
            .select("symbol", "trade_date", "broker", "buy_shares", "sell_shares",
                    (F.col("buy_shares") - F.col("sell_shares")).alias("net_shares"), "trades"))


def broker_price_ladder(trades: DataFrame) -> DataFrame:
    """Shares bought and sold at each price, with the brokers active there."""
    return (trades.groupBy("symbol", "trade_date", "price")
            .agg(F.sum("buy").alias("buy_shares"), F.sum("sell").alias("sell_shares"),
                 F.count_distinct("broker").alias("brokers")))


def broker_vwap(trades: DataFrame) -> DataFrame:
    """Traded shares (buy + sell) and their volume-weighted average price."""
    shares = F.col("buy") + F.col("sell")
    agg = (trades.groupBy("symbol", "trade_date")
           .agg(F.sum(shares).alias("shares"), F.sum(F.col("price") * shares).alias("_value")))
    vwap = F.when(F.col("shares") != 0, F.col("_value").cast("double") / F.col("shares").cast("double"))
    return agg.select("symbol", "trade_date", "shares", vwap.alias("vwap"))


def approx_active_brokers(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct brokers per date and the exact count of active symbols.

    Brokers are counted with mergeable HyperLogLog sketches (2^14 buckets,
    relative standard error about 0.8%; small counts are kept exactly):
    one sketch per symbol and date, combined map-side, then unioned per
    date.  The per-(date, symbol) step also yields the exact symbol count,
    so no row is expanded for a distinct count.
    """
    per_symbol = (trades.groupBy("trade_date", "symbol")
                  .agg(F.hll_sketch_agg("broker", lg_config_k).alias("_sketch")))
    return (per_symbol.groupBy("trade_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double")
                 .alias("brokers_estimate"),
                 F.count(F.lit(1)).alias("symbols")))


def top_net_buyers(trades: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` brokers by net shares bought per symbol and date.

    Ties go to the broker name in code-point order.  Spark applies the
    rank limit inside each partition before the window's shuffle, and a
    symbol-day's group is bounded by the number of brokers.
    """
    totals = broker_daily_totals(trades).where(F.col("net_shares") > 0)
    w = Window.partitionBy("symbol", "trade_date").orderBy(F.col("net_shares").desc(),
                                                            F.col("broker").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.where(F.col("rank") <= top)
            .select("symbol", "trade_date", "rank", "broker", "net_shares"))


def broker_quote_volume_check(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Broker buy and sell totals against the quoted daily volume.

    ``quotes`` are typed quote records (symbol, trade_date, volume); a
    symbol-day's quoted volume is its largest.  Both sides are reduced to
    one row per symbol and date before the full outer join.
    """
    sides = (trades.groupBy("symbol", "trade_date")
             .agg(F.sum("buy").alias("buy_shares"), F.sum("sell").alias("sell_shares")))
    quoted = quotes.groupBy("symbol", "trade_date").agg(F.max("volume").alias("quoted_volume"))
    both = sides.join(quoted, ["symbol", "trade_date"], "full_outer")
    matches = F.coalesce((F.col("buy_shares") == F.col("sell_shares"))
                         & (F.col("sell_shares") == F.col("quoted_volume")), F.lit(False))
    return both.select("symbol", "trade_date", "buy_shares", "sell_shares", "quoted_volume",
                       matches.alias("matches"))


def broker_concentration(trades: DataFrame, top: int = 5) -> DataFrame:
    """How much of each symbol-day's traded shares its top brokers did.

    Per symbol and date: shares (buy + sell over all trades), brokers
    (distinct names) and top_share, the fraction of shares traded by the
    ``top`` brokers with the most shares (ties by name).  A day dominated
    by a few brokers has a top_share near 1.  Groups are bounded by the
    number of brokers.
    """
    per_broker = (trades.groupBy("symbol", "trade_date", "broker")
                  .agg(F.sum(F.col("buy") + F.col("sell")).alias("shares")))
    w = Window.partitionBy("symbol", "trade_date").orderBy(F.col("shares").desc(), F.col("broker"))
    leading = F.when(F.col("_rank") <= top, F.col("shares"))
    return (per_broker.withColumn("_rank", F.row_number().over(w))
            .groupBy("symbol", "trade_date")
            .agg(F.sum("shares").alias("shares"), F.count(F.lit(1)).alias("brokers"),
                 F.sum(leading).alias("_top"))
            .select("symbol", "trade_date", "shares", "brokers",
                    F.try_divide(F.col("_top").cast("double"),
                                 F.col("shares").cast("double")).alias("top_share")))
