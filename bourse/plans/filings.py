"""Jobs over landed filing and listing pages.  Each takes (spark, folder)
and returns a DataFrame; the symbol-list job also writes its CSV under a
fresh folder inside the session's checkpoint folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import correlations as CO
from bourse.operators import filings as FI
from bourse.operators import listings as LI
from bourse.operators import ratios as RA
from bourse.session import work_folder
from bourse.sources import snapshots as SN
from bourse.sources.tables import read_table

AS_OF = RA.DEFAULT_AS_OF


def _filings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filing_pages")


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every table row of every filing page."""
    return FI.html_table_rows(_filings(spark, folder))


def select_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The data tables of the market-wide reports, chosen by width."""
    return FI.select_report_tables(_filings(spark, folder))


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each company statement as labelled lines."""
    return FI.statement_lines(_filings(spark, folder))


def statement_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ratio job's line items in every company statement."""
    return FI.statement_items(_filings(spark, folder))


def reporting_periods(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Season and month count reported on per filing year."""
    return RA.reporting_periods(read_table(spark, folder, "filing_pages"), as_of)


def average_price(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean daily close per symbol over each year's reported months."""
    return RA.average_price(read_table(spark, folder, "bar_history"), as_of)


def ratio_inputs(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Statement items and average price per company and year."""
    return RA.ratio_inputs(_filings(spark, folder), read_table(spark, folder, "bar_history"), as_of)


def company_ratios(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The seven ratios per company and year, written keyed by symbol and year."""
    ratios = RA.company_ratios(ratio_inputs(spark, folder, as_of))
    path = work_folder(spark, "company-ratios")
    ratios.repartition("symbol", "year").write.parquet(path)
    return spark.read.parquet(path).select(*ratios.columns)


def season_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The seven ratios per company and calendar quarter with filings."""
    inputs = RA.season_ratio_inputs(_filings(spark, folder), read_table(spark, folder, "bar_history"))
    return RA.company_ratios(inputs, ("symbol", "year", "season"))


def industry_comparison(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each company's ratios beside the median and order of its industry."""
    return RA.industry_comparison(RA.company_ratios(ratio_inputs(spark, folder, as_of)), security_master(spark, folder))


def ratio_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Returns after each quarter's filings, by ratio from the lowest to the highest values."""
    return RA.ratio_performance(season_ratios(spark, folder), read_table(spark, folder, "bar_history"))


def missing_filings(spark: SparkSession, folder: str) -> DataFrame:
    """The company statements that never landed, with the keys to request them."""
    return FI.missing_filings(_filings(spark, folder), LI.common_shares(_listings(spark, folder)))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide monthly revenue per company."""
    return FI.monthly_revenue(_filings(spark, folder))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month and year-over-year revenue change per company."""
    return FI.revenue_growth(_filings(spark, folder))


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide balance-sheet summary per company and season."""
    return FI.balance_summary(_filings(spark, folder))


def income_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide income summary per company and season."""
    return FI.income_summary(_filings(spark, folder))


def dividend_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The dividend listing tables as raw rows with their headers."""
    return FI.dividend_listing(_filings(spark, folder))


def market_debt_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Debt ratio and book value per share from the market-wide summaries."""
    return FI.market_debt_ratios(_filings(spark, folder))


def build_symbol_list(spark: SparkSession, folder: str) -> DataFrame:
    """The common shares of each market's newest listing, written as CSV."""
    symbols = LI.common_shares(_listings(spark, folder))
    path = work_folder(spark, "symbol-list")
    LI.write_symbol_list(symbols, path)
    return LI.read_symbol_list(spark, path)


def security_master(spark: SparkSession, folder: str) -> DataFrame:
    """Every security of each market's newest listing."""
    return LI.security_master(_listings(spark, folder))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Securities added or removed between consecutive listing fetches."""
    return LI.listing_changes(_listings(spark, folder))


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per common share, the session days on which no quote record arrived."""
    arrived = [SN.read_snapshots(read_table(spark, folder, name)).select("code", "trade_date") for name in ("snapshot_files", "refetched_files")]
    return LI.quote_gaps(_listings(spark, folder), read_table(spark, folder, "market_sessions"), arrived[0].union(arrived[1]))


def related_shares(spark: SparkSession, folder: str) -> DataFrame:
    """For each common share, the ten others whose prices move most like its own."""
    return CO.related_shares(read_table(spark, folder, "bar_history"), LI.common_shares(_listings(spark, folder)))


def director_holding_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in directors' total holdings per company."""
    return FI.director_holding_changes(_filings(spark, folder))
