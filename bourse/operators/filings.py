"""Company statements and market-wide reports from landed filing pages.

Company pages hold one statement table (table 1, or table 4 for the
director holdings page): cell 0 is the line label, cell 1 the current
amount and cell 3 the comparison amount.  Market-wide pages hold one
table per industry group, with header names that vary between
alternatives; those are mapped to one column name here.

Pages are filtered (kind, latest fetch) before HTML parsing, because
Catalyst cannot push filters through the Python parsing step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import AMOUNT, period_key, roc_year, to_amount
from bourse.sources.html_tables import html_rows

COMPANY_KINDS = ["BalanceSheet", "ProfitAndLose", "CashFlowStatement", "Dividend", "HoldingShare"]
MARKET_KINDS = ["revenue_market", "balance_market", "income_market", "dividend_market"]
PAGE_KEYS = ["page_id", "kind", "symbol", "year", "period", "fetched_at"]

# Table widths that hold data in each market-wide report: (lowest, highest).
REPORT_WIDTHS = {"revenue_market": (6, 11), "balance_market": (11, None),
                 "income_market": (11, None), "dividend_market": (6, 20)}


def filing_rows(filing_pages: DataFrame) -> DataFrame:
    """Table rows of filing pages, each decoded in its own charset."""
    return html_rows(filing_pages, "body", F.col("charset"), PAGE_KEYS)


def html_table_rows(filing_pages: DataFrame) -> DataFrame:
    """Every table row of every filing page, with positions kept."""
    return filing_rows(filing_pages).select("page_id", "table_idx", "row_idx", "is_header",
                                            "n_cols", "cells")


def _width_ok(kind: Column, width: Column) -> Column:
    cond = F.lit(False)
    for k, (lo, hi) in REPORT_WIDTHS.items():
        ok = width >= lo if hi is None else width.between(lo, hi)
        cond = cond | ((kind == k) & ok)
    return cond


def report_table_rows(filing_pages: DataFrame, kinds: list[str]) -> DataFrame:
    """Rows of the data tables of market-wide reports of the given kinds."""
    pages = filing_pages.where(F.col("kind").isin(kinds))
    rows = filing_rows(pages)
    return rows.where(_width_ok(F.col("kind"), F.col("table_width")))


def select_report_tables(filing_pages: DataFrame) -> DataFrame:
    """The data tables of each market-wide report, chosen by width."""
    rows = report_table_rows(filing_pages, MARKET_KINDS)
    return (rows.where(F.col("row_idx") == 0)
            .select("page_id", "kind", "year", "period", "table_idx",
                    F.col("table_width").alias("n_cols"), F.col("table_rows").alias("n_rows")))


def statement_table(kind: Column) -> Column:
    """Index of the statement table on a company page."""
    return F.when(kind == "HoldingShare", 4).otherwise(1)


def statement_rows(filing_pages: DataFrame) -> DataFrame:
    """Body rows of the statement table of every company page."""
    pages = filing_pages.where(F.col("kind").isin(COMPANY_KINDS))
    rows = filing_rows(pages)
    return rows.where((F.col("table_idx") == statement_table(F.col("kind"))) & ~F.col("is_header"))


def statement_lines(filing_pages: DataFrame) -> DataFrame:
    """Each company statement as labelled lines (body rows from 0)."""
    return statement_rows(filing_pages).select(
        "page_id", "symbol", "kind", "year", "period", F.col("body_idx").alias("row_idx"),
        F.get(F.col("cells"), 0).alias("label"), "cells")


def of_latest_pages(rows: DataFrame, filing_pages: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of, per ``keys``, the page fetched last (then the highest page_id).

    The pages are chosen without their bodies, and ``rows`` are what is left
    of them after parsing, so no body is shuffled.
    """
    latest = (filing_pages.groupBy(*keys)
              .agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")))
    return rows.join(latest.select("page_id"), "page_id", "left_semi")


# Stands for the label of the first body row of a statement without labels.
FIRST_ROW = "first row"
# Line items of the ratio job: (item, statement kind, labels in order of
# preference, which matching row counts, cell positions and divisor).
LINE_ITEMS = [
    ("equity", "BalanceSheet", ["權益總額", "權益總計"], 1, "average_1_3"),
    ("assets", "BalanceSheet", ["資產總額", "資產總計"], 1, "cell_1"),
    ("liabilities", "BalanceSheet", ["負債總額", "負債總計"], 1, "cell_1"),
    ("shares", "BalanceSheet", ["股本合計", "股本"], 1, "cell_1_tenth"),
    ("net_income", "ProfitAndLose", ["本期淨利（淨損）", "本期稅後淨利（淨損）"], 1, "cell_1"),
    ("eps", "ProfitAndLose", ["基本每股盈餘"], 2, "cell_1"),
    ("holdings", "HoldingShare", ["全體董監持股合計"], 1, "cell_1_tenth"),
    ("dividend", "Dividend", [FIRST_ROW], 1, "cell_7"),
]


def _item_value(rule: Column, cells: Column) -> Column:
    c1 = to_amount(F.get(cells, 1))
    c3 = to_amount(F.get(cells, 3))
    return (F.when(rule == "average_1_3", (c1 + c3) / 2)
            .when(rule == "cell_1_tenth", c1 / 10)
            .when(rule == "cell_7", to_amount(F.get(cells, 7)))
            .otherwise(c1)).cast(AMOUNT)


def statement_items(filing_pages: DataFrame) -> DataFrame:
    """The line items the ratio job needs, found by label with fallback.

    Per item the first preferred label that occurs wins; of its rows the
    first counts (the second for EPS, whose first row is a blank heading).
    The dividend is cell 7 of the first body row.  Only the latest fetch
    of each (symbol, kind, year, period) counts.  Pages are parsed once.
    """
    spark = filing_pages.sparkSession
    pages = filing_pages.where(F.col("kind").isin([kind for _, kind, *_ in LINE_ITEMS]))
    spec = spark.createDataFrame(
        [(item, kind, label, priority, nth, rule)
         for item, kind, labels, nth, rule in LINE_ITEMS
         for priority, label in enumerate(labels)],
        "item string, kind string, label string, priority int, nth int, rule string")
    label = (F.when(F.col("kind") != "Dividend", F.get(F.col("cells"), 0))
             .when(F.col("body_idx") == 0, FIRST_ROW))
    labelled = statement_rows(pages).withColumn("label", label)
    # The item table is a fixed handful of rows, so broadcasting it is safe.
    matched = of_latest_pages(labelled.join(F.broadcast(spec), ["kind", "label"]), pages,
                              ["symbol", "kind", "year", "period"])
    per_label = (matched.groupBy("page_id", "symbol", "kind", "year", "period", "item",
                                 "priority", "nth", "rule")
                 .agg(F.array_sort(F.collect_list(F.struct("body_idx", "cells"))).alias("hits")))
    chosen = per_label.where(F.size("hits") >= F.col("nth")).withColumn(
        "row", F.element_at("hits", F.col("nth")))
    best = (chosen.groupBy("page_id", "symbol", "kind", "year", "period", "item")
            .agg(F.min_by(F.struct("rule", "row"), F.col("priority")).alias("b")))
    return best.select("symbol", "kind", "year", "period", "item",
                       _item_value(F.col("b.rule"), F.col("b.row.cells")).alias("value"))


def _named(names: Column, cells: Column, name: str) -> Column:
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))


def first_named(names: Column, cells: Column, aliases: list[str]) -> Column:
    """The cell under the first alias present in ``names``."""
    expr = None
    for alias in reversed(aliases):
        pos = F.array_position(names, F.lit(alias))
        value = F.get(cells, (pos - 1).cast("int"))
        expr = F.when(pos > 0, value) if expr is None else F.when(pos > 0, value).otherwise(expr)
    return expr


# Market-wide balance summary columns and their header names, first found wins.
BALANCE_COLUMNS = [
    ("symbol", ["公司代號"], False),
    ("name", ["公司名稱"], False),
    ("assets", ["資產總計", "資產總額"], True),
    ("liabilities", ["負債總計", "負債總額"], True),
    ("equity", ["權益總計", "權益總額"], True),
    ("capital", ["股本"], True),
    ("book_value_per_share", ["每股參考淨值"], True),
]
# Market-wide income summary columns and their header names (full-width brackets).
INCOME_COLUMNS = [
    ("symbol", ["公司代號"], False),
    ("name", ["公司名稱"], False),
    ("net_income", ["本期淨利（淨損）", "本期稅後淨利（淨損）"], True),
    ("other_comprehensive", ["其他綜合損益", "其他綜合損益（稅後）", "其他綜合損益（淨額）",
                             "其他綜合損益（稅後淨額）", "本期其他綜合損益（稅後淨額）"], True),
    ("total_comprehensive", ["本期綜合損益總額", "本期綜合損益總額（稅後）"], True),
]


def _summary(filing_pages: DataFrame, kind: str, columns, extra: list[str] | None = None) -> DataFrame:
    rows = report_table_rows(filing_pages, [kind]).where(F.col("row_idx") > 0)
    out = []
    for name, aliases, amount in columns:
        value = first_named(F.col("head"), F.col("cells"), aliases)
        out.append((to_amount(value) if amount else value).alias(name))
    return rows.select(*out[:2], "year", F.col("period").alias("season"), *out[2:],
                       *(extra or []))


def balance_summary(filing_pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Market-wide balance-sheet summary per company and season."""
    return _summary(filing_pages, "balance_market", BALANCE_COLUMNS, extra)


def income_summary(filing_pages: DataFrame) -> DataFrame:
    """Market-wide income summary per company and season."""
    return _summary(filing_pages, "income_market", INCOME_COLUMNS)


def market_debt_ratios(filing_pages: DataFrame) -> DataFrame:
    """Debt ratio and book value per share per company and season.

    Of repeated rows, the one from the latest fetched page (then the first
    in that page) is used, chosen with a map-side combined aggregate.
    """
    rows = balance_summary(filing_pages, extra=["fetched_at", "page_id", "table_idx", "row_idx"])
    order = F.struct(-F.unix_micros("fetched_at"), "page_id", "table_idx", "row_idx")
    best = (rows.groupBy("symbol", "year", "season")
            .agg(F.min_by(F.struct("assets", "liabilities", "capital"), order).alias("b")))
    assets = F.col("b.assets").cast("double")
    liabilities = F.col("b.liabilities").cast("double")
    capital = F.col("b.capital").cast("double")
    return best.select(
        "symbol", "year", "season",
        F.try_divide(liabilities, assets).alias("debt_ratio"),
        F.try_divide(assets - liabilities, capital / 10).alias("book_value_per_share"))


def dividend_listing(filing_pages: DataFrame) -> DataFrame:
    """A year's dividend listing tables stacked as raw rows with headers."""
    rows = report_table_rows(filing_pages, ["dividend_market"]).where(~F.col("is_header"))
    return rows.select("page_id", "year", "table_idx", F.col("body_idx").alias("row_idx"),
                       F.col("header_rows").alias("headers"), "cells")


REVENUE_KEY, REVENUE_NAME, REVENUE = "公司代號", "公司名稱", "當月營收"
TOTAL_ROW = "合計"


def monthly_revenue(filing_pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Market-wide monthly revenue per company.

    A table with two header rows names its columns by the second; other
    tables take the names of the first ``公司代號`` row of their page, found
    with a window over the page's rows, and only rows after it count.  Rows whose revenue is not a number, and
    total rows, are dropped.
    """
    rows = report_table_rows(filing_pages, ["revenue_market"])
    two_level = F.col("lead_header") >= 2
    header_row = F.when(~two_level & (F.get(F.col("cells"), 0) == REVENUE_KEY),
                        F.struct("table_idx", "row_idx", "cells"))
    named = rows.withColumn("first", F.min(header_row).over(Window.partitionBy("page_id")))
    after = F.struct("table_idx", "row_idx") > F.struct(F.col("first.table_idx"),
                                                        F.col("first.row_idx"))
    names = F.when(two_level, F.get(F.col("header_rows"), 1)).otherwise(F.col("first.cells"))
    data = (named.where((two_level & ~F.col("is_header")) | (~two_level & after))
            .withColumn("names", names))
    revenue = to_amount(_named(F.col("names"), F.col("cells"), REVENUE))
    symbol = _named(F.col("names"), F.col("cells"), REVENUE_KEY)
    keyed = data.withColumn("revenue", revenue).withColumn("symbol", symbol)
    kept = keyed.where(F.col("revenue").isNotNull() & ~F.col("symbol").eqNullSafe(TOTAL_ROW))
    positions = F.sequence(F.lit(0), F.size("names") - 1)
    entries = F.filter(
        F.transform(positions, lambda i: F.struct(F.get(F.col("names"), i).alias("k"),
                                                  F.get(F.col("cells"), i).alias("v"),
                                                  i.alias("i"))),
        lambda e: (~e["k"].isin(REVENUE_KEY, REVENUE_NAME, REVENUE)) & (e["k"] != "")
        & (F.array_position(F.col("names"), e["k"]) == e["i"] + 1))
    other = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"])))
    return kept.select("symbol", _named(F.col("names"), F.col("cells"), REVENUE_NAME).alias("name"),
                       "year", F.col("period").alias("month"), "revenue", other.alias("other"),
                       *(extra or []))


def revenue_growth(filing_pages: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year revenue change per company.

    A company-month reported on several pages takes the latest fetched
    page (then its first row), chosen with a map-side combined aggregate.
    Each month also counts as the base of the next month and of the same month
    a year later, so one aggregate by month number brings all three together.
    Changes are fractions (0.1 is +10%), null without a base or on a 0 base.
    """
    rows = monthly_revenue(filing_pages, extra=["fetched_at", "page_id", "table_idx", "row_idx"])
    order = F.struct(-F.unix_micros("fetched_at"), "page_id", "table_idx", "row_idx")
    monthly = (rows.groupBy("symbol", "year", "month")
               .agg(F.min_by("revenue", order).alias("revenue"))
               .withColumn("n", F.col("year") * 12 + F.col("month") - 1))
    moved = monthly.select("symbol", F.inline(F.array(*(
        F.struct((F.col("n") + later).alias("n"), F.lit(later).alias("later"), "year", "month", "revenue")
        for later in (0, 1, 12)))))

    def value(column, later):
        return F.max(F.when(F.col("later") == later, F.col(column)))

    joined = (moved.groupBy("symbol", "n")
              .agg(*[value(c, 0).alias(c) for c in ("year", "month", "revenue")],
                   value("revenue", 1).alias("prev"), value("revenue", 12).alias("last_year"))
              .where(F.col("revenue").isNotNull()))

    def change(b):
        return F.try_divide(F.col("revenue").cast("double"), F.col(b).cast("double")) - 1

    return joined.select("symbol", "year", "month", "revenue",
                         change("prev").alias("mom_change"),
                         change("last_year").alias("yoy_change"))


def director_holding_changes(filing_pages: DataFrame) -> DataFrame:
    """Directors' total holdings per company and month, against the month before.

    Only each month's latest page counts.  A month whose page lacks the total,
    or has no number there, gives no row, and the month after it no change.
    """
    pages = filing_pages.where((F.col("kind") == "HoldingShare") & F.col("symbol").isNotNull())
    total = (F.col("table_idx") == statement_table(F.col("kind"))) & (F.get(F.col("cells"), 0) == "全體董監持股合計")
    held = (of_latest_pages(filing_rows(pages).where(total), pages, ["symbol", "year", "period"])
            .groupBy("symbol", "year", "period")
            .agg(F.min_by(F.get(F.col("cells"), 1), F.col("row_idx")).alias("cell"))
            .select("symbol", "year", F.col("period").alias("month"), to_amount("cell").cast(AMOUNT).alias("shares_held"))
            .where(F.col("shares_held").isNotNull()))
    number = F.col("year") * 12 + F.col("month")
    before = Window.partitionBy("symbol").orderBy(number)
    previous = F.when(F.lag(number).over(before) == number - 1, F.lag("shares_held").over(before))
    change = (F.col("shares_held") - F.col("previous_held")).cast(AMOUNT)
    return held.withColumn("previous_held", previous).select(
        "symbol", "year", "month", "shares_held", "previous_held", change.alias("change"),
        F.when(F.col("previous_held") != 0, change.cast("double") / F.col("previous_held").cast("double")).alias("change_rate"),
        (change < 0).alias("reduced"))


def missing_filings(filing_pages: DataFrame, companies: DataFrame) -> DataFrame:
    """The statements that never landed, with the keys under which to request them.

    What landed for one company is expected of all ``companies`` (symbol).  Any
    page counts as landed, whatever it holds.  Requests name the ROC year and the
    month as two digits (holdings) or the season.
    """
    filing = ["kind", "year", "period"]
    landed = (filing_pages.where(F.col("kind").isin(COMPANY_KINDS) & F.col("symbol").isNotNull())
              .select("symbol", *filing).distinct())
    # One value: the kinds and periods filed so far, bounded by the calendar.
    expected = landed.agg(F.collect_set(F.struct(*filing))).scalar()
    due = companies.select("symbol").distinct().select("symbol", F.inline(expected))
    key = F.when(F.col("kind") == "HoldingShare", period_key("period")).otherwise(F.col("period").cast("string"))
    return due.join(landed, ["symbol", *filing], "left_anti").select(
        "symbol", *filing, roc_year("year").cast("int").alias("roc_year"), key.alias("period_key"))
