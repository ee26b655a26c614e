"""Cleans a corpus for training, stage by stage, and encodes what is left.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written
and read again before the next one.  All but the last keep the columns of
documents.  `folder` holds the tables beside the documents: labels, benchmark.
Rows that share a doc_id are one document: what is found in one of their texts
decides on all.  Rows without a doc_id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.benchmark_hits import benchmark_hits
from bourse.llm.byte_pairs import encode
from bourse.llm.exact_copies import without_copies
from bourse.llm.near_copies import shingle_groups
from bourse.llm.queries import vocabulary
from bourse.llm.tables import documents, saved, unnamed
from bourse.llm.toxicity import toxicity


def _named(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a stage keeps of the documents; while it runs, rows without a doc_id have a number for it."""
    others = unnamed(docs)
    if others is None:
        return stage(docs)
    marked = docs.where("doc_id is not null").withColumn("is unnamed", F.lit(False)).unionByName(others.withColumn("is unnamed", F.lit(True)))
    return stage(marked).withColumn("doc_id", F.when(~F.col("is unnamed"), F.col("doc_id")).cast(docs.schema["doc_id"].dataType)).select(docs.columns)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among the rejected ones."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _named(docs, lambda docs: _without(docs, toxicity(docs, labels).where("predicted = 1")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _named(docs, without_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    return _named(docs, lambda docs: _without(docs, shingle_groups(docs).where("doc_id <> component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _named(docs, lambda docs: _without(docs, benchmark_hits(docs, benchmark).where("n_hit > 0")))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode(docs, vocabulary()).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
