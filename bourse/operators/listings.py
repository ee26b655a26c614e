"""The security master from exchange listing pages.

A listing fetch is every page of one market with one ``fetched_at``.  A
page holds one table: a header row, one-cell section rows (stocks, ETFs,
warrants, ...) and one 7-cell row per security whose first cell is the
code, an ideographic space (U+3000) and the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.columns import strict_date
from bourse.sources.html_tables import html_rows

LISTING_KEYS = ["page_id", "market", "page_no", "fetched_at"]
COMMON_SHARE = "ESVUFR"  # CFI class of a common share
IDEOGRAPHIC_SPACE = "　"


def latest_fetch(listing_pages: DataFrame) -> DataFrame:
    """Only the pages of each market's newest fetch.

    One row per exchange says which that is, so pages are filtered where they are read.
    """
    newest = listing_pages.groupBy("market").agg(F.max("fetched_at").alias("fetched_at"))
    return listing_pages.join(F.broadcast(newest), ["market", "fetched_at"], "left_semi")


def listing_rows(listing_pages: DataFrame, strip: bool) -> DataFrame:
    """Table rows of CP950 listing pages, the header row of each table left out."""
    rows = html_rows(listing_pages, "body", F.lit("cp950"), LISTING_KEYS, strip=strip)
    return rows.where(F.col("row_idx") > 0)


def common_shares(listing_pages: DataFrame) -> DataFrame:
    """The common shares of each market's newest listing: market, symbol, name.

    Cell text is kept exactly as the page has it: the code is the first 4
    characters and the name starts at the 6th, trailing spaces included.
    """
    rows = listing_rows(latest_fetch(listing_pages), strip=False)
    cell0 = F.get(F.col("cells"), 0)
    kept = rows.where((F.col("n_cols") >= 2) & (F.get(F.col("cells"), 5) == COMMON_SHARE))
    return kept.select("market", F.substring(cell0, 1, 4).alias("symbol"),
                       cell0.substr(F.lit(6), F.length(cell0)).alias("name"))


def write_symbol_list(symbols: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``symbol,name`` lines per market: UTF-8, CRLF, no header;
    fields holding a comma or quote are quoted, and names keep their
    spaces.  An existing ``path`` is an error unless ``mode`` says otherwise."""
    (symbols.select("market", "symbol", "name").repartition("market")
     .write.mode(mode).partitionBy("market")
     .option("lineSep", "\r\n").option("header", "false").option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """The symbols of a list that ``write_symbol_list`` wrote: market, symbol, name."""
    back = (spark.read.schema("symbol string, name string, market string")
            .option("lineSep", "\r\n").option("quote", '"').option("escape", '"')
            .option("ignoreTrailingWhiteSpace", "false").option("ignoreLeadingWhiteSpace", "false")
            .csv(path))
    return back.select("market", "symbol", F.coalesce("name", F.lit("")).alias("name"))


def _split_code(cell: F.Column) -> tuple[F.Column, F.Column]:
    pos = F.instr(cell, IDEOGRAPHIC_SPACE)
    symbol = F.when(pos > 0, F.substring_index(cell, IDEOGRAPHIC_SPACE, 1)).otherwise(cell)
    name = F.when(pos > 0, F.regexp_replace(cell.substr(pos + 1, F.length(cell)), r"\s+$", ""))
    return symbol, name


def securities(rows: DataFrame) -> DataFrame:
    """The 7-cell security rows, with symbol and name split apart."""
    symbol, name = _split_code(F.get(F.col("cells"), 0))
    return (rows.where(F.col("n_cols") == 7)
            .withColumn("symbol", symbol).withColumn("name", name))


def security_master(listing_pages: DataFrame) -> DataFrame:
    """Every security of each market's newest listing, with its section.

    A page's section rows label the security rows after them; the window
    runs within one page, which is bounded by the page size.
    """
    rows = listing_rows(latest_fetch(listing_pages), strip=False)
    section = F.when(F.col("n_cols") == 1, F.trim(F.regexp_replace(
        F.get(F.col("cells"), 0), r"^\s+|\s+$", "")))
    w = (Window.partitionBy("page_id").orderBy("table_idx", "row_idx")
         .rowsBetween(Window.unboundedPreceding, 0))
    labelled = rows.withColumn("section", F.last(section, ignorenulls=True).over(w))
    sec = securities(labelled)

    def cell(i):
        return F.regexp_replace(F.get(F.col("cells"), i), r"^\s+|\s+$", "")

    return sec.select("market", "section", "symbol", "name", cell(1).alias("isin"),
                      strict_date(cell(2), "yyyy/MM/dd").alias("listed_on"),
                      F.when(cell(4) != "", cell(4)).alias("industry"), cell(5).alias("cfi"))


def listing_changes(listing_pages: DataFrame) -> DataFrame:
    """Securities added or removed between consecutive fetches of a market."""
    rows = listing_rows(listing_pages, strip=False)
    sec = securities(rows).select("market", "fetched_at", "symbol").distinct()
    fetches = listing_pages.select("market", "fetched_at").distinct()
    numbered = fetches.withColumn(
        "fetch_no", F.row_number().over(Window.partitionBy("market").orderBy("fetched_at")))
    last_no = numbered.groupBy("market").agg(F.max("fetch_no").alias("last_no"))
    sec = sec.join(numbered, ["market", "fetched_at"])
    current = sec.select("market", "symbol", "fetch_no", F.lit(True).alias("in_current"))
    previous = sec.select("market", "symbol", (F.col("fetch_no") + 1).alias("fetch_no"),
                          F.lit(True).alias("in_previous"))
    both = (current.join(previous, ["market", "symbol", "fetch_no"], "full_outer")
            .join(last_no, "market"))
    change = (F.when(F.col("in_current") & F.col("in_previous").isNull() & (F.col("fetch_no") >= 2),
                     "added")
              .when(F.col("in_previous") & F.col("in_current").isNull()
                    & (F.col("fetch_no") <= F.col("last_no")), "removed"))
    changes = both.withColumn("change", change).where(F.col("change").isNotNull())
    to_fetch = numbered.select("market", "fetch_no", F.col("fetched_at").alias("to_fetched"))
    from_fetch = numbered.select("market", (F.col("fetch_no") + 1).alias("fetch_no"),
                                 F.col("fetched_at").alias("from_fetched"))
    return (changes.join(to_fetch, ["market", "fetch_no"]).join(from_fetch, ["market", "fetch_no"])
            .select("market", "symbol", "change", "from_fetched", "to_fetched"))


def quote_gaps(listing_pages: DataFrame, sessions: DataFrame, records: DataFrame) -> DataFrame:
    """Per market and common share, the session days without any quote record.

    ``sessions`` has a row per market and session_date, ``records`` the quote
    records (code, trade_date) of all files that arrived.  Days before a
    share's listing date are left out; if that is no date, every day counts.
    """
    rows = listing_rows(latest_fetch(listing_pages), strip=True)
    cell = lambda i: F.get(F.col("cells"), i)
    shares = (rows.where((F.col("n_cols") >= 2) & (cell(5) == COMMON_SHARE))
              .select("market", F.substring(cell(0), 1, 4).alias("symbol"), strict_date(cell(2), "yyyy/MM/dd").alias("listed_on")))
    # A market holds one session a day, so its calendar stays small however many shares it lists.
    days = F.broadcast(sessions.select("market", F.col("session_date").alias("trade_date")).distinct())
    due = (shares.join(days, "market").where(F.col("listed_on").isNull() | (F.col("trade_date") >= F.col("listed_on")))
           .select("market", "symbol", "trade_date").distinct())
    arrived = records.select(F.col("code").alias("symbol"), "trade_date").distinct()
    return due.join(arrived, ["symbol", "trade_date"], "left_anti").select("market", "symbol", "trade_date")
