"""Decoding landed payloads from legacy Chinese encodings.

Exchange pages and broker reports arrive as Big5, CP950 or Big5-HKSCS
bytes.  Spark's built-in ``decode`` refuses these charsets unless a
legacy session flag is set, so decoding runs in an Arrow UDF using
Python's codecs; everything after it is built-in Spark.  Payloads can be
large, so a batch is decoded and handed back a hundred rows at a time.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Charset names as they appear in the landed data, to Python codec names.
CODECS = {"utf-8": "utf-8", "utf8": "utf-8", "big5": "big5", "cp950": "cp950",
          "big5-hkscs": "big5hkscs", "big5hkscs": "big5hkscs"}

_replaced = [0]


def _count_and_replace(err: UnicodeDecodeError):
    """Replace an undecodable sequence by U+FFFD and count it."""
    _replaced[0] += 1
    return "�", err.end


codecs.register_error("bourse_count_replace", _count_and_replace)


def decode_bytes(data: bytes | None, charset: str | None) -> tuple[str | None, int | None]:
    """Text of ``data`` in ``charset`` and the number of bad sequences."""
    if data is None:
        return None, None
    codec = CODECS.get((charset or "").strip().lower(), charset)
    _replaced[0] = 0
    text = bytes(data).decode(codec, errors="bourse_count_replace")
    return text, _replaced[0]


DECODED = T.StructType([T.StructField("text", T.StringType()),
                        T.StructField("bad_sequences", T.IntegerType())])


# Payloads decoded at a time.
ROWS = 100


@F.arrow_udf(DECODED)
def _decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for payloads, charsets in batches:
        for start in range(0, len(payloads), ROWS):
            rows = zip(payloads.slice(start, ROWS), charsets.slice(start, ROWS))
            decoded = [decode_bytes(p.as_py(), c.as_py()) for p, c in rows]
            yield pa.StructArray.from_arrays([pa.array([d[0] for d in decoded], pa.string()),
                                              pa.array([d[1] for d in decoded], pa.int32())], DECODED.names)


def decode_payload(payload: Column | str, charset: Column | str) -> Column:
    """A struct of (text, bad_sequences) for a binary payload."""
    p = F.col(payload) if isinstance(payload, str) else payload
    c = F.col(charset) if isinstance(charset, str) else charset
    return _decode(p, c)


def decode_documents(filing_pages: DataFrame, listing_pages: DataFrame,
                     broker_reports: DataFrame) -> DataFrame:
    """Every landed payload decoded: source, doc_id, text, bad_sequences."""
    def one(df: DataFrame, source: str, key: str, body: str, charset: Column) -> DataFrame:
        d = decode_payload(F.col(body), charset)
        return df.select(F.lit(source).alias("source"), F.col(key).alias("doc_id"),
                         d["text"].alias("text"), d["bad_sequences"].alias("bad_sequences"))

    return (one(filing_pages, "filing", "page_id", "body", F.col("charset"))
            .unionByName(one(listing_pages, "listing", "page_id", "body", F.lit("cp950")))
            .unionByName(one(broker_reports, "broker", "report_id", "payload", F.lit("big5hkscs"))))
