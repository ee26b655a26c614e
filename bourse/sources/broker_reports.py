"""Broker trading reports: the date page and the two-up CSV payload.

A report is a Big5-HKSCS CSV.  Its first three records are a title, the
symbol and the column headings; every later non-empty line holds two
trades side by side: fields 1-4 and 7-10 are broker, price, buy and
sell (0 and 6 are sequence numbers, 5 is empty).  A broker is a
4-character id followed by its name.

Lines and trades are produced with Spark generators (``posexplode``,
``inline``), which stay in generated code; only the charset decoding
runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import BROKER_PRICE, strict_date, strip_ws
from bourse.sources.documents import decode_payload
from bourse.sources.tables import written_once

HEADER_LINES = 3
# Comma outside double quotes: an even number of quotes follows it.
CSV_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
LABEL_DATE = r"""(?is)<([a-z][a-z0-9]*)(?=[^>]*\sid\s*=\s*["']?(?-i:Label_Date)["'\s>])[^>]*>(.*?)</\1\s*>"""
REPORT_KEYS = ["report_id", "symbol", "trade_date"]


def report_date(date_page: Column) -> Column:
    """Trading date from the element with id Label_Date (year/month/day), null if absent."""
    text = strip_ws(F.regexp_replace(F.regexp_extract(date_page, LABEL_DATE, 2), "<[^>]*>", ""))
    return F.when(text != "", strict_date(text, "yyyy/M/d"))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record (comma separated, double-quote quoting).

    Lines without a quote, nearly all of them, take a plain split.
    """
    quoted = F.transform(F.split(line, CSV_SPLIT, -1), _unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def report_text(broker_reports: DataFrame) -> DataFrame:
    """Reports with their payload decoded from Big5-HKSCS."""
    return broker_reports.withColumn("text", decode_payload(F.col("payload"), F.lit("big5hkscs"))["text"])


def lines_of(reports_with_text: DataFrame, keep: list[str]) -> DataFrame:
    """One row per CSV record after the three leading ones and blank lines:
    the ``keep`` columns, line_no (position among all lines) and fields."""
    lines = reports_with_text.select(
        *keep, F.posexplode(F.split(F.col("text"), r"\r?\n", -1)).alias("line_no", "line"))
    return (lines.where((F.col("line_no") >= HEADER_LINES) & (F.col("line") != ""))
            .select(*keep, F.col("line_no").cast("int").alias("line_no"),
                    csv_fields(F.col("line")).alias("fields")))


def _half(fields: Column, line_no: Column, half: int, first: int) -> Column:
    return F.struct(line_no.alias("line_no"), F.lit(half).alias("half"),
                    F.get(fields, first).alias("raw_broker"),
                    F.get(fields, first + 1).alias("raw_price"),
                    F.get(fields, first + 2).alias("raw_buy"),
                    F.get(fields, first + 3).alias("raw_sell"))


def trades_of(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per trade: two halves per line, halves with an empty broker
    skipped, the 4-character broker id dropped, non-numbers as null."""
    halves = lines.select(*keep, F.inline(F.array(
        _half(F.col("fields"), F.col("line_no"), 0, 1),
        _half(F.col("fields"), F.col("line_no"), 1, 7))))
    present = halves.where(F.col("raw_broker").isNotNull() & (F.col("raw_broker") != ""))
    return present.select(
        *keep, "line_no", "half",
        F.col("raw_broker").substr(F.lit(5), F.length("raw_broker")).alias("broker"),
        F.col("raw_price").try_cast(BROKER_PRICE).alias("price"),
        F.col("raw_buy").try_cast("bigint").alias("buy"),
        F.col("raw_sell").try_cast("bigint").alias("sell"))


def malformed(price: Column, buy: Column, sell: Column) -> Column:
    """A trade whose price is not a number or whose buy or sell is not whole."""
    return price.isNull() | buy.isNull() | sell.isNull()


def report_trades(broker_reports: DataFrame) -> DataFrame:
    """Every trade of every report with the report's keys: report_id,
    symbol, trade_date, line_no, half, broker, price, buy, sell."""
    dated = report_text(broker_reports).withColumn("trade_date", report_date(F.col("date_page")))
    return trades_of(lines_of(dated, REPORT_KEYS), REPORT_KEYS)


def parsed_trades(broker_reports: DataFrame) -> DataFrame:
    """The same, decoded and parsed once and kept for every step that reads them."""
    return written_once(report_trades(broker_reports), "parsed-trades")


def report_headers(broker_reports: DataFrame) -> DataFrame:
    """One narrow row per report: report_id, symbol, landed_at, trade_date."""
    return broker_reports.select("report_id", "symbol", "landed_at",
                                 report_date(F.col("date_page")).alias("trade_date"))


def broker_report_dates(broker_reports: DataFrame) -> DataFrame:
    """Each report with the trading date of its date page."""
    return broker_reports.select("report_id", "symbol",
                                 report_date(F.col("date_page")).alias("trade_date"))


def read_broker_lines(broker_reports: DataFrame) -> DataFrame:
    """One row per CSV record after the three leading ones: report_id,
    line_no (position among all lines) and the parsed fields."""
    return lines_of(report_text(broker_reports), ["report_id"])


def unfold_broker_rows(broker_reports: DataFrame) -> DataFrame:
    """Every trade of every report, before any de-duplication."""
    keep = ["report_id"]
    return trades_of(lines_of(report_text(broker_reports), keep), keep)
