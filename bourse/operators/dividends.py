"""Cash dividends and what they do to a share's price.

On the ex-dividend date a share starts to trade without its dividend and drops
by about that much.  Scaling the older prices down by the same share removes the
drop, so that averages, screens and charts see only what holders gained or lost.

Dividends are placed among the bars of their symbol, so the last price before
each and the product of all later factors come from running windows over one
shuffle.  A symbol's bars and dividends are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import AMOUNT, price4, strict_date, to_amount
from bourse.operators.filings import first_named, report_table_rows

# Header names of the dividend listing: the share, its ex-dividend date, and
# the parts of the cash dividend (from earnings, legal reserve, capital reserve).
SHARE, EX_DATE = "公司代號名稱", "除息交易日"
CASH_PARTS = ["盈餘分配之現金股利(元/股)", "法定盈餘公積", "資本公積"]


def cash_dividends(filing_pages: DataFrame) -> DataFrame:
    """The cash paid per share at each ex-dividend date: symbol, ex_date, cash.

    Rows without a valid date are left out, parts that are no numbers count as
    0, and of repeated rows the one on the page fetched last counts.
    """
    rows = report_table_rows(filing_pages, ["dividend_market"]).where(~F.col("is_header"))

    def cell(name):
        return first_named(F.col("head"), F.col("cells"), [name])

    date = r"^([0-9]{1,3})/([0-9]{1,2})/([0-9]{1,2})$"
    year, month, day = (F.regexp_extract(cell(EX_DATE), date, i) for i in (1, 2, 3))
    ex_date = F.when(cell(EX_DATE).rlike(date), strict_date(
        F.concat_ws("-", (year.try_cast("int") + 1911).cast("string"), month, day), "yyyy-M-d"))
    cash = sum(F.coalesce(to_amount(cell(part)), F.lit(0)) for part in CASH_PARTS)
    listed = rows.select(F.substring_index(cell(SHARE), " - ", 1).alias("symbol"), ex_date.alias("ex_date"),
                         cash.cast(AMOUNT).alias("cash"), "fetched_at", "page_id", "table_idx", "row_idx")
    return (listed.where(F.col("ex_date").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("symbol", "ex_date")
            .agg(F.max_by("cash", F.struct("fetched_at", "page_id", "table_idx", "row_idx")).alias("cash")))


def _among_bars(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Bars (symbol, rowid, date, close, ...) and dividends in one series per
    symbol, each dividend before the bars of its date and with ``price_before``,
    the last close above 0 before it."""
    both = bars.withColumn("is_bar", F.lit(True)).unionByName(
        dividends.select("symbol", F.col("ex_date").alias("date"), "cash", F.lit(False).alias("is_bar")),
        allowMissingColumns=True)
    order = Window.partitionBy("symbol").orderBy("date", "is_bar", "rowid")
    price = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True)
    return both.withColumn("price_before", price.over(order.rowsBetween(Window.unboundedPreceding, -1)))


def dividend_adjusted_bars(bar_history: DataFrame, dividends: DataFrame) -> DataFrame:
    """The stored bars with the drops of later cash dividends taken out.

    A dividend's factor is (price_before - cash) / price_before.  It has none
    without such a price, if cash is negative or not below it, or before any
    bar of its date or later is stored.  A bar's prices are multiplied by the
    factors of all dividends after its date.
    """
    prices = ["open", "high", "low", "close"]
    bars = bar_history.select("symbol", "rowid", F.to_date("date", "yyyy-MM-dd").alias("date"),
                              *[F.col(f"{p}_price").cast("double").alias(p) for p in prices], "volume")
    series = _among_bars(bars, dividends)
    later = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("is_bar"), F.desc("rowid"))
    traded = F.max("is_bar").over(later)
    cash = F.col("cash").cast("double")
    factor = F.when(~F.col("is_bar") & traded & (cash >= 0) & (cash < F.col("price_before")),
                    (F.col("price_before") - cash) / F.col("price_before"))
    adjusted = (series.withColumn("factor", factor)
                .withColumn("scale", F.coalesce(F.product("factor").over(later), F.lit(1.0))))
    return (adjusted.where("is_bar")
            .select("symbol", "rowid", "date", *[(F.col(p) * F.col("scale")).alias(p) for p in prices], "volume"))


def dividend_recovery(bar_history: DataFrame, dividends: DataFrame) -> DataFrame:
    """How many trading days each cash dividend's price drop took to close.

    A symbol's close on a date is the one stored last among those above 0.  One
    row per dividend above 0 with a close before its ex_date and one from it on;
    recovered_on is the first of these dates on which the close is back at
    price_before, days their number until then.  Both are null if it never was.
    """
    daily = (bar_history.where(F.col("close_price") > 0).groupBy("symbol", "date")
             .agg(F.max_by(price4("close_price"), F.col("rowid")).alias("close"), F.max("rowid").alias("rowid"))
             .withColumn("date", F.to_date("date", "yyyy-MM-dd")))
    series = _among_bars(daily, dividends.where("cash > 0"))
    # Dates are numbered, and dividends with them: one has the number of its first date.
    dates = Window.partitionBy("symbol").orderBy("date", "is_bar", "rowid")
    series = series.withColumn("nth", F.count(F.when(F.col("is_bar"), 1)).over(dates) + F.when(F.col("is_bar"), 0).otherwise(1))
    paid = series.where("not is_bar and price_before is not null").select("symbol", F.col("date").alias("ex_date"), "cash", "price_before", F.col("nth").alias("first"))
    closes = series.where("is_bar").select("symbol", "date", "close", "nth")
    back = F.col("close") >= F.col("price_before")
    return (paid.join(closes, "symbol").where("nth >= first")
            .groupBy("symbol", "ex_date", "cash", "price_before", "first")
            .agg(F.min(F.when(back, F.struct("nth", "date"))).alias("back"))
            .select("symbol", "ex_date", "cash", "price_before",
                    (F.col("cash").cast("double") / F.col("price_before").cast("double")).alias("dividend_yield"),
                    F.col("back.date").alias("recovered_on"), (F.col("back.nth") - F.col("first") + 1).cast("int").alias("days")))
