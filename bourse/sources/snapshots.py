"""Whole-market daily quote files and quote-API responses.

A quote file is a JSON array of objects with string fields (``Code``,
``OpeningPrice``, ...), landed under the name ``trading_YYYY-MM-DD``.
Responses of the quote API carry the same array in their body and are
dated by their ``Last-Modified`` header.  Both are parsed with Spark's
JSON functions; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.columns import http_date, iso_date_from_name

# The quote fields the jobs read, in the order of the bar columns.
QUOTE_FIELDS = ["Code", "Name", "OpeningPrice", "HighestPrice", "LowestPrice",
                "ClosingPrice", "TradeVolume"]
PRICE_FIELDS = ["OpeningPrice", "HighestPrice", "LowestPrice", "ClosingPrice"]
VOLUME_FIELD = "TradeVolume"
RECORD_SCHEMA = "struct<" + ",".join(f"{f}:string" for f in QUOTE_FIELDS) + ">"
SNAKE = {"Code": "code", "Name": "name", "OpeningPrice": "opening_price",
         "HighestPrice": "highest_price", "LowestPrice": "lowest_price",
         "ClosingPrice": "closing_price", "TradeVolume": "trade_volume"}


# Strict JSON: Spark's reader would otherwise accept single-quoted strings.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_elements(content: Column) -> Column:
    """The elements of a JSON array as JSON text, or null if the text is
    not a JSON array.  Objects stay objects; nothing is coerced yet.

    The parser stops after the first value, so the content is read as the
    only element of an array around it: anything after it then breaks that
    array or adds to its elements.
    """
    around = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<array<string>>", STRICT_JSON)
    return F.when(F.size(around) == 1, F.get(around, 0))


def is_json_object(element: Column) -> Column:
    return F.from_json(element, "map<string,string>", STRICT_JSON).isNotNull()


def record_fields(element: Column) -> Column:
    """The quote fields of one array element, as strings exactly as given."""
    return F.from_json(element, RECORD_SCHEMA, STRICT_JSON)


def snapshot_file_dates(snapshot_files: DataFrame) -> DataFrame:
    """Each landed file with its trade date (null for a bad name) and its
    array elements (null when the content is not a JSON array)."""
    return snapshot_files.select(
        "file_id", "file_name", "landed_at",
        iso_date_from_name("file_name", "trading_").alias("trade_date"),
        json_elements(F.col("content")).alias("elements"))


def read_snapshots(snapshot_files: DataFrame) -> DataFrame:
    """One row per security record of every well-named JSON-array file.

    Weekend files are kept; a file landed twice gives its records twice,
    under each file_id.
    """
    files = snapshot_file_dates(snapshot_files).where(
        F.col("trade_date").isNotNull() & F.col("elements").isNotNull())
    records = files.select("file_id", "trade_date",
                           F.posexplode("elements").alias("pos", "element"))
    rec = record_fields(F.col("element"))
    return records.select(
        "file_id", F.col("pos").cast("int").alias("pos"), "trade_date",
        *[rec[f].alias(SNAKE[f]) for f in QUOTE_FIELDS])


def response_files(snapshot_responses: DataFrame) -> DataFrame:
    """Successful responses with a valid publication date and an array body,
    as dated quote files in the columns of snapshot_files.

    Bodies stay as they came, so every job over quote files takes them.
    """
    dated = snapshot_responses.withColumn("_date", http_date(F.col("last_modified")))
    good = dated.where((F.col("status") == 200) & F.col("_date").isNotNull() & json_elements(F.col("body")).isNotNull())
    return good.select(
        F.col("response_id").alias("file_id"), F.concat(F.lit("trading_"), F.col("_date").cast("string")).alias("file_name"),
        F.col("requested_at").cast("timestamp").alias("landed_at"), F.col("body").alias("content"))


def file_records(files: DataFrame) -> DataFrame:
    """One row per record of dated quote files; elements that are no objects are left out."""
    records = snapshot_file_dates(files).select("trade_date", "file_id", F.posexplode("elements").alias("pos", "element"))
    rec = record_fields(F.col("element"))
    return (records.where(is_json_object(F.col("element")))
            .select("trade_date", F.col("file_id").alias("response_id"), F.col("pos").cast("int").alias("pos"),
                    *[rec[f].alias(SNAKE[f]) for f in QUOTE_FIELDS if f != "Name"]))


QUOTE_FILES = "file_id bigint, file_name string, landed_at timestamp, content string"
#: JSON options under which quote files read back as they were written.
QUOTE_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def by_trade_date(files: DataFrame) -> DataFrame:
    """Quote files with the date of their name, by which landed ones are partitioned."""
    return files.withColumn("trade_date", iso_date_from_name("file_name", "trading_"))


def write_quote_files(files: DataFrame, path: str, mode: str = "append") -> None:
    """Write dated quote files as JSON under ``trade_date=YYYY-MM-DD`` folders."""
    (by_trade_date(files).repartitionByRange("trade_date", "file_id").write.mode(mode)
     .partitionBy("trade_date").options(**QUOTE_JSON).json(path))


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed quote files in the columns of snapshot_files, for ``read_snapshots``
    and every other job over quote files."""
    return spark.read.schema(QUOTE_FILES).options(**QUOTE_JSON).json(path).drop("trade_date")


def read_snapshot_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read quote files landed as files named ``trading_YYYY-MM-DD``.

    Each file is one whole JSON array; its date comes from the file name
    (``_metadata.file_name``), so the result has the columns of the
    ``snapshot_files`` table, with the modification time as landed_at and
    a stable id per file, and feeds every quote job unchanged.
    """
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"))
