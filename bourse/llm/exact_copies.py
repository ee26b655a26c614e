"""Exact copies, found by radix partitioning over the bytes of the texts.

All documents start in one group.  Each pass splits every open group by its
texts' next bytes.  A document alone in its group is unique; a group whose
texts have ended holds equal texts; the rest go on to the next pass with what
is left of their texts.  Bytes themselves are compared, so no digest decides
equality.  The first bytes settle most documents, and each pass takes more
bytes than the one before, so passes grow with the logarithm of the longest
repeated text.

Groups are counted with partial aggregates, so thousands of copies of one text
reach the counting task as one row per input partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _bare() -> Column:
    """The text as it is compared."""
    return F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")


def copy_groups(docs: DataFrame, first: int = 64, factor: int = 16) -> DataFrame:
    """One row per row of docs (doc_id, text), with the group of equal texts it is in.

    Texts are equal when they are after deleting ASCII white space; null counts
    as empty.  Of a group, the row with the longest original text stays, then
    the one with the smallest doc_id; of rows that repeat a doc_id exactly, one
    stays.  A missing doc_id ranks last.  Other columns are ignored.

    Returns doc_id, keep_id (that of the row that stays), group_size, kept and
    text_sha256 of the text compared.  `first` is the number of bytes the first
    pass takes, `factor` how many times more each later one takes.
    """
    bare = _bare()
    rest = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                       F.unhex(F.sha2(bare, 256)).alias("sha256"), F.lit(0).cast("long").alias("group"), bare.cast("binary").alias("rest"))
    width, passes = first, []
    while True:
        keyed = rest.select("*", F.substring("rest", 1, width).alias("digit"))
        groups = (keyed.groupBy("group", "digit").agg(F.count("*").alias("members"), F.min("row").alias("next"))
                  .where("members > 1").select("group", "digit", "next"))
        open_ = F.col("next").isNotNull() & (F.length("digit") == width)
        done = saved(keyed.join(groups, ["group", "digit"], "left")
                     .select("row", "doc_id", "n_chars", "sha256", F.col("next").alias("group"),
                             F.when(open_, F.substring("rest", width + 1, 2**31 - 1)).alias("rest")), "copies")
        passes.append(done.where("rest is null").drop("rest"))
        rest = done.where("rest is not null")
        if rest.isEmpty():
            break
        width *= factor
    found = reduce(DataFrame.union, passes)
    kept = (found.where("group is not null").groupBy("group")
            .agg(F.count("*").alias("group_size"), F.max_by(F.struct("row", "doc_id"), F.struct("n_chars", -F.col("doc_id"), -F.col("row"))).alias("keep")))
    return found.join(kept, "group", "left").select(
        "doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, with all their columns: one of each text.

    Where rows repeat a doc_id and its text, one of them stays.  Rows without a
    doc_id cannot be told apart by it and all stay.
    """
    keys = ["doc_id", "text_sha256"]
    each = docs.select("doc_id", F.sha2(_bare(), 256).alias("text_sha256"), F.struct("*").alias("row"))
    copies = (copy_groups(docs).where("group_size > 1").groupBy(keys).agg(F.count("*").alias("times"), F.bool_or("kept").alias("kept"))
              .where("times > 1 or not kept"))
    repeated = each.join(copies.where("kept"), keys, "left_semi").groupBy(keys).agg(F.max_by("row", F.length("row.text")).alias("row"))
    return each.join(copies, keys, "left_anti").select("row.*").union(repeated.select("row.*"))
