"""Decoding every landed payload: filing pages, listing pages and broker
reports.  Takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.sources.documents import decode_documents as _decode_documents
from bourse.sources.tables import read_table


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed payload decoded, with its count of bad byte sequences."""
    return _decode_documents(
        read_table(spark, folder, "filing_pages"),
        read_table(spark, folder, "listing_pages"),
        read_table(spark, folder, "broker_reports"))
