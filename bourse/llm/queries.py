"""The corpus jobs over the tables of a folder, each with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.benchmark_hits import benchmark_hits
from bourse.llm.byte_pairs import PATTERN, encode, read_ranks
from bourse.llm.exact_copies import copy_groups
from bourse.llm.main_text import page_texts
from bourse.llm.near_copies import shingle_groups
from bourse.llm.plane_clusters import plane_clusters
from bourse.llm.pseudonyms import pseudonymised
from bourse.llm.quality import quality
from bourse.llm.sharding import sharded
from bourse.llm.spelling import document_words, spelling_forms, word_counts
from bourse.llm.tables import documents
from bourse.llm.token_lengths import encoded_lengths, length_histogram
from bourse.llm.toxicity import toxicity
from bourse.llm.url_rules import url_verdicts


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and bytes."""
    return encode(documents(spark, folder), vocabulary(), decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for personal numbers and dates; the key may come from PSEUDONYM_KEY."""
    return pseudonymised(documents(spark, folder), key or os.environ.get("PSEUDONYM_KEY", "change this key"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copy_groups(documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return url_verdicts(spark.read.parquet(f"{folder}/pages.parquet"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that every document holds."""
    hits = benchmark_hits(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.sort_array("item_ids"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it is in."""
    return shingle_groups(documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens the corpus has at every context limit."""
    return length_histogram(encoded_lengths(documents(spark, folder), vocabulary(), PATTERN))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's place in a uniform shuffle into shards of equal row counts, with its size and checksum."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    return sharded(documents(spark, folder).select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the cluster's and the whole inertia and a digest of the centroid."""
    found = plane_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    # One row per cluster, so few.
    about = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"),
                                   F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the documents."""
    return spelling_forms(word_counts(document_words(documents(spark, folder))))
