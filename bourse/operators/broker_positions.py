"""What brokers' clients built up in each symbol, and what it earned them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE = "decimal(38,6)"


def last_closes(records: DataFrame) -> DataFrame:
    """Each symbol's newest close above 0: symbol, last_close.

    ``records`` are typed quote records (see ``weekday_records``); of several
    for one date, the one from the file landed last counts.
    """
    good = records.where((F.size("bad_fields") == 0) & (F.col("close") > 0))
    order = F.struct("trade_date", "landed_at", "file_id", "pos")
    return good.groupBy("symbol").agg(F.max_by("close", order).alias("last_close"))


def broker_gains(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """What each broker's clients gained in each symbol, before fees and taxes.

    Shares still held, or sold without having been bought, are valued at the
    symbol's last close (``closes``: symbol, last_close); without one the gain
    is null.  Amounts are exact.  Where all buys of a symbol equal all sells,
    its gains add up to 0: what some won, others lost.
    """
    totals = (trades.groupBy("symbol", "broker")
              .agg(F.sum("buy").alias("buy_shares"), F.sum("sell").alias("sell_shares"),
                   F.sum(F.col("price") * F.col("buy")).cast(VALUE).alias("buy_value"),
                   F.sum(F.col("price") * F.col("sell")).cast(VALUE).alias("sell_value")))
    held = (F.col("buy_shares") - F.col("sell_shares")) * F.col("last_close")
    gain = F.col("sell_value") - F.col("buy_value") + held
    return totals.join(closes, "symbol", "left").select(
        "symbol", "broker", "buy_shares", "sell_shares", "buy_value", "sell_value", "last_close",
        gain.cast(VALUE).alias("gain"))


def broker_buying_streaks(trades: DataFrame, least_days: int = 2) -> DataFrame:
    """Runs of report days on which a broker bought more of a symbol than it sold.

    A symbol's report days are the dates with trades of it; a day without the
    broker ends its run, a day without a report does not.  buy_price is the mean
    price of the shares bought, ongoing tells that the run reaches the symbol's
    last report day.  Runs shorter than ``least_days`` are left out.
    """
    daily = (trades.groupBy("symbol", "trade_date", "broker")
             .agg(F.sum("buy").alias("buy"), F.sum("sell").alias("sell"), F.sum(F.col("price") * F.col("buy")).alias("value")))
    # One row per symbol and day: bounded by the calendar.
    by_symbol = Window.partitionBy("symbol")
    days = (trades.groupBy("symbol", "trade_date").agg(F.count(F.lit(1)).alias("trades"))
            .select("symbol", "trade_date", F.row_number().over(by_symbol.orderBy("trade_date")).alias("day"),
                    F.count(F.lit(1)).over(by_symbol).alias("last_day")))
    buying = daily.where(F.col("buy") > F.col("sell")).join(days, ["symbol", "trade_date"])
    # Days in a row keep the same distance to their number among the broker's buying days.
    nth = F.row_number().over(Window.partitionBy("symbol", "broker").orderBy("trade_date"))
    return (buying.withColumn("run", F.col("day") - nth).groupBy("symbol", "broker", "run")
            .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days"),
                 F.sum(F.col("buy") - F.col("sell")).alias("net_shares"),
                 (F.sum("value").cast("double") / F.sum("buy").cast("double")).alias("buy_price"),
                 (F.max("day") == F.max("last_day")).alias("ongoing"))
            .where(F.col("days") >= least_days).drop("run"))
