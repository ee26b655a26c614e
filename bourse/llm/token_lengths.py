"""Token counts of a corpus from an exact histogram of document lengths.

Documents are encoded once and counted by length.  Everything else follows from
the histogram: how many tokens there are, the length below which a share of the
documents lies, and what is left when every document is cut to a context limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.byte_pairs import Vocabulary
from bourse.llm.tables import saved

#: The library that encodes cannot split texts with around a million white-space characters in a row.
LONG_SPACE = regex.compile(r"\s{100000}")
#: Lengths whose sums are taken together before the totals.
SPAN = 1024


def encoded_lengths(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """n_tokens of every row of docs (text); null and empty texts have none.

    Repeated rows count each; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=sent.value, special_tokens={})
        spaced = Vocabulary(sent.value, pattern)

        def length(text: str | None) -> int:
            if text and len(text) >= 100_000 and LONG_SPACE.search(text):
                return len(spaced.encode(text))
            return len(encoding.encode_ordinary(text)) if text else 0

        for frame in frames:
            yield pd.DataFrame({"n_tokens": [length(x) for x in frame["text"]]})

    return docs.select("text").mapInPandas(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for every length that occurs in lengths (n_tokens), with what it says as a limit.

    n_docs have exactly n_tokens; docs_within have at most so many, and
    share_within is their share of all.  tokens_kept is the corpus total when
    every longer document is cut to n_tokens; the last row's is the whole
    total.  An empty table has no lengths.
    """
    counts = saved(lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("span", F.floor(F.col("n_tokens") / SPAN)), "lengths")
    spans = counts.groupBy("span").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    # One row per span: as many as the longest document has thousands of tokens.
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select("span", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")),
                         F.sum("docs").over(whole).alias("all_docs"), F.sum("tokens").over(whole).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    above = lambda x, rest: F.coalesce(F.sum(x).over(longer), F.lit(0)) + F.col(rest)
    return (counts.join(spans, "span")
            .withColumn("docs_above", above(F.col("n_docs"), "docs_after"))
            .withColumn("tokens_above", above(F.col("n_docs") * F.col("n_tokens"), "tokens_after"))
            .select("n_tokens", "n_docs", (F.col("all_docs") - F.col("docs_above")).alias("docs_within"),
                    ((F.col("all_docs") - F.col("docs_above")) / F.col("all_docs")).alias("share_within"),
                    (F.col("all_tokens") - F.col("tokens_above") + F.col("docs_above") * F.col("n_tokens")).alias("tokens_kept")))


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The least length that at least this share of the documents stays within."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """The corpus total when every document is cut to any context limit, occurring or not."""
    row = histogram.agg(
        F.max_by("tokens_kept", F.when(F.col("n_tokens") <= limit, F.col("n_tokens"))).alias("kept"), F.max(F.when(F.col("n_tokens") <= limit, F.col("n_tokens"))).alias("at"),
        F.sum(F.when(F.col("n_tokens") > limit, F.col("n_docs"))).alias("longer")).first()
    return (row["kept"] or 0) + (row["longer"] or 0) * (limit - (row["at"] or 0))
