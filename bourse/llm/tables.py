"""Steps kept as tables in the cluster's shared folder, and links between rows joined up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read from there.

    What follows neither repeats the work nor depends on executors staying alive.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def unnamed(docs: DataFrame) -> DataFrame | None:
    """The rows without a doc_id, each with a number of its own for it, from the highest down; None if there are none."""
    rows = docs.where("doc_id is null")
    if rows.isEmpty():
        return None
    # Written once, because numbers given anew could differ.
    return saved(rows.withColumn("doc_id", F.lit(2**63 - 1) - F.monotonically_increasing_id()), "unnamed")


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id of the links (a, b): root is the smallest id reachable.

    Alternates two star steps: neighbours above an id are hung below its
    smallest neighbour, then every id keeps its smallest parent only.  Both are
    minimum aggregates and joins, so an id with very many links is no
    bottleneck, and the rounds grow with the logarithm of the longest chain.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                  .distinct(), "links")
    before = None
    while True:
        both = edges.select("id", "root").union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("least"))
        hung = (both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
                .distinct())
        parent = hung.groupBy("id").agg(F.min("root").alias("parent"))
        edges = saved(hung.join(parent, "id")
                      .select(F.explode(F.array(F.struct("id", F.col("parent").alias("root")),
                                                F.struct(F.col("root").alias("id"), F.col("parent").alias("root")))).alias("x"))
                      .select("x.*").where("id <> root").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root") % 1_000_000_007)).first()
        if state == before:
            return edges
        before = state
