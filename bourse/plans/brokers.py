"""Jobs over landed broker reports.  Each takes (spark, folder) and
returns a DataFrame; loads write under a fresh folder inside the
session's checkpoint folder and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import broker_positions as BP
from bourse.operators import brokers as BR
from bourse.operators.broker_store import run_broker_load
from bourse.operators.quotes import normalize_quotes, weekday_records
from bourse.plans.bars import DEFAULT_LIST_ID
from bourse.session import work_folder
from bourse.sources import broker_reports as SRC
from bourse.sources.tables import read_table
from bourse.sources.watch_lists import list_symbols, restrict_to_symbols


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "broker_reports")


def loaded_trades_of(reports: DataFrame) -> DataFrame:
    """The trades a load of ``reports`` into an empty store keeps."""
    trades = SRC.parsed_trades(reports)
    return BR.loaded_trades(trades, BR.report_verdicts(SRC.report_headers(reports), trades))


def broker_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed report with the trading date of its date page."""
    return SRC.broker_report_dates(_reports(spark, folder))


def read_broker_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV records of every report after its three leading ones."""
    return SRC.read_broker_lines(_reports(spark, folder))


def unfold_broker_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of every report, before de-duplication."""
    return SRC.unfold_broker_rows(_reports(spark, folder))


def load_broker_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load all reports into a new trade store; return the trades added."""
    return run_broker_load(spark, _reports(spark, folder), work_folder(spark, "broker-store"))


def load_watch_list_broker_trades(spark: SparkSession, folder: str,
                                  list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """Load the reports of one watch list's symbols into a new store."""
    symbols = list_symbols(read_table(spark, folder, "watch_lists"), list_id)
    raw = read_table(spark, folder, "broker_reports")
    reports = restrict_to_symbols(raw, symbols)
    return run_broker_load(spark, reports, work_folder(spark, "broker-store"))


def quarantine_broker_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report that a load would not load, with the reason."""
    reports = _reports(spark, folder)
    return BR.quarantined(BR.report_verdicts(SRC.report_headers(reports), SRC.parsed_trades(reports)))


def broker_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shares bought and sold per symbol, date and broker."""
    return BR.broker_daily_totals(loaded_trades_of(_reports(spark, folder)))


def broker_price_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Shares bought and sold per symbol, date and price level."""
    return BR.broker_price_ladder(loaded_trades_of(_reports(spark, folder)))


def broker_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Traded shares and volume-weighted price per symbol and date."""
    return BR.broker_vwap(loaded_trades_of(_reports(spark, folder)))


def approx_active_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active brokers and exact active symbols per date."""
    return BR.approx_active_brokers(loaded_trades_of(_reports(spark, folder)))


def top_net_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest net buyers per symbol and date."""
    return BR.top_net_buyers(loaded_trades_of(_reports(spark, folder)))


def broker_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each symbol-day's traded shares done by its five largest brokers."""
    return BR.broker_concentration(loaded_trades_of(_reports(spark, folder)))


def broker_quote_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broker-reported shares against the quoted volume per symbol and date."""
    quotes = normalize_quotes(read_table(spark, folder, "snapshot_files"))
    return BR.broker_quote_volume_check(loaded_trades_of(_reports(spark, folder)), quotes)


def broker_gains(spark: SparkSession, folder: str) -> DataFrame:
    """What each broker's clients gained or lost in each symbol."""
    closes = BP.last_closes(weekday_records(read_table(spark, folder, "snapshot_files")))
    return BP.broker_gains(loaded_trades_of(_reports(spark, folder)), closes)


def broker_buying_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a broker kept buying a symbol."""
    return BP.broker_buying_streaks(loaded_trades_of(_reports(spark, folder)))
