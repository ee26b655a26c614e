"""Benchmark passages in training documents, found with a distributed positional inverted index.

Every word of the corpus has a place, one number for the whole corpus, and the
index is a table of postings: a word, a segment of the corpus and the word's
places there.  Words that no benchmark item holds are left out of it.  A passage starts from the places of its rarest word.  Those,
shifted to where its next rarest word would stand, are looked up in that word's
postings, and what is left in the postings of all its words.  Postings meet
passages in Spark joins, so neither the corpus nor the benchmark has to fit one
machine.  Words and passages are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.tables import saved
from bourse.llm.words import ALPHANUMERIC, blocks, hashed_words

#: Places of a segment, as a power of two: no list of places is longer.
SEGMENT_BITS = 18
#: Bytes of text indexed together: the more, the fewer postings.
INDEXED_BYTES = 1 << 21
#: Bits, as a power of two, of the table that tells the words of the benchmark.
WORD_BITS = 24
#: Parts in which the postings of one word meet the passages that start from it.
PARTS = 16


def word_table(words: DataFrame) -> np.ndarray:
    """Which values the last bits of words (word) take, as packed bits: 2 MB, however many words there are."""
    value = F.col("word").bitwiseAND((1 << WORD_BITS) - 1) + 1
    parts = words.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    table = np.zeros((1 << WORD_BITS) // 8, dtype=np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def positional_index(docs: DataFrame, gap: int, segment_bits: int = SEGMENT_BITS, asked: np.ndarray | None = None) -> DataFrame:
    """The postings of docs (doc_id, text), and where each document stands.

    With `asked`, a table made by `word_table`, nearly all words beyond those
    of the table have no postings.

    Postings have word, segment, places (counted from the segment's first) and
    n, their number.  Rows of documents have doc_id, first (the place of the
    first word, different for each row) and n_words; those columns are null in
    postings.  Between two documents lie at least `gap` empty places.
    """
    doc_id = docs.schema["doc_id"].dataType
    sent = docs.sparkSession.sparkContext.broadcast(asked)
    schema = f"word long, segment long, n int, places array<int>, doc_id {doc_id.simpleString()}, first long, n_words long"

    def rows(like: pa.DataType, size: int, **columns: pa.Array) -> pa.RecordBatch:
        types = {"word": pa.int64(), "segment": pa.int64(), "n": pa.int32(), "places": pa.list_(pa.int32()), "doc_id": like, "first": pa.int64(), "n_words": pa.int64()}
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(size, t) for c, t in types.items()], names=list(types))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free = TaskContext.get().partitionId() << 40
        member = None if sent.value is None else np.unpackbits(sent.value, bitorder="little").view(bool)
        for batch in batches:
            ids = batch.column("doc_id")
            for at, texts in blocks(batch.column("text").to_pylist(), INDEXED_BYTES):
                words, limits = hashed_words(texts, ALPHANUMERIC)
                sizes = np.diff(limits)
                first = free + limits[:-1] + gap * np.arange(len(texts))
                free = int(first[-1] + sizes[-1]) + gap
                yield rows(ids.type, len(texts), doc_id=ids.slice(at, len(texts)), first=pa.array(first), n_words=pa.array(sizes))
                places = np.repeat(first - limits[:-1], sizes) + np.arange(len(words))
                if member is not None:
                    kept = member[words & np.uint64(len(member) - 1)]
                    words, places = words[kept], places[kept]
                if not len(words):
                    continue
                order = np.argsort(words, kind="stable")
                words, places = words[order].view(np.int64), places[order]
                segments = places >> segment_bits
                starts = np.flatnonzero((np.diff(words, prepend=~words[:1]) != 0) | (np.diff(segments, prepend=-1) != 0))
                ends = np.append(starts, len(words)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((places & ((1 << segment_bits) - 1)).astype(np.int32)))
                yield rows(ids.type, len(starts), word=pa.array(words[starts]), segment=pa.array(segments[starts]), n=pa.array(np.diff(ends)), places=lists)

    return docs.select("doc_id", "text").mapInArrow(index, schema)


def passages(items: DataFrame, window: int) -> DataFrame:
    """(item_id, passage, words) for every run of `window` words of the items, or a shorter item whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words, _ = hashed_words([text.encode("utf-8", "surrogatepass")], ALPHANUMERIC)
                if len(words):
                    runs = np.lib.stride_tricks.sliding_window_view(words.view(np.int64), min(window, len(words)))
                    for k in range(0, len(runs), 10_000):
                        part = runs[k:k + 10_000]
                        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]), pa.array(part.ravel()))
                        yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(part), pa.string()), lists], names=["item_id", "words"])

    found = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    return found.mapInArrow(cut, "item_id string, words array<long>").select("item_id", F.xxhash64("words").alias("passage"), "words")


def _by_rarity(runs: DataFrame, postings: DataFrame) -> DataFrame:
    """The words of each passage (passage, length, word, at), the rarest with nth 1; none of passages with a word that the corpus lacks."""
    words = runs.dropDuplicates(["passage"]).select("passage", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    known = postings.groupBy("word").agg(F.sum("n").alias("frequency"))
    of_passage = Window.partitionBy("passage")
    return (words.join(known, "word")
            .withColumn("nth", F.row_number().over(of_passage.orderBy("frequency", "at")))
            .withColumn("known", F.count("*").over(of_passage)).where("known = length").drop("known", "frequency"))


def _confirmed(found: DataFrame, words: DataFrame, postings: DataFrame, slop: int, segment_bits: int) -> DataFrame:
    """The found (passage, start, anchor) of which every given word stands in its place, or at most `slop` off."""
    target = F.col("start") + F.col("at")
    segments = F.sequence(F.shiftright(target - slop, segment_bits), F.shiftright(target + slop, segment_bits))
    # Written, so that Spark knows its size and sends it to the postings where it is small.
    wanted = saved(found.join(words, "passage").select("passage", "start", "anchor", "nth", "word", F.explode(segments).alias("segment"),
                                                       target.alias("target")), "wanted-places")
    place = F.col("target") - F.shiftleft("segment", segment_bits)
    there = F.array_contains("places", place.cast("int")) if slop == 0 else F.exists("places", lambda x: F.abs(x - place) <= slop)
    standing = (postings.join(wanted, ["word", "segment"]).where(there)
                .groupBy("passage", "start", "anchor").agg(F.size(F.collect_set("nth")).alias("standing")))
    return standing.join(words.groupBy("passage").agg(F.count("*").alias("standing")), ["passage", "standing"]).drop("standing")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, segment_bits: int = SEGMENT_BITS) -> DataFrame:
    """For every row of docs (doc_id, text): its words, how many of them a benchmark passage covers, and the items.

    A word is a run of ASCII letters and digits and of any other characters
    beyond ASCII; A-Z count as a-z.  A passage is `window` consecutive words of
    an item of items (item_id, text), or a shorter item whole.  With `slop` 0
    passages must occur as they are; above, a passage also counts where each of
    its words stands at most so many places off.  Null texts have no words,
    items without an id are left out, and an id that occurs twice is one item.
    Other columns are ignored.

    Returns doc_id, n_words, n_hit and item_ids (array of text).
    """
    runs = saved(passages(items, window), "passages")
    asked = word_table(runs.select(F.explode("words").alias("word")))
    index = saved(positional_index(docs, window + 2 * slop + 1, segment_bits, asked), "postings")
    postings = index.where("n is not null").select("word", "segment", "n", "places")
    rows = index.where("n_words is not null").select("doc_id", "first", "n_words")
    words = saved(_by_rarity(runs, postings), "passage-words")

    # A frequent word's postings meet its passages in several parts.
    rarest = words.where("nth = 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    anchors = (postings.withColumn("part", (F.col("segment") % PARTS).cast("int")).join(rarest, ["word", "part"])
               .select("passage", "at", F.shiftleft("segment", segment_bits).alias("base"), F.explode("places").alias("place"))
               .select("passage", (F.col("base") + F.col("place") - F.col("at")).alias("start"), (F.col("base") + F.col("place")).alias("anchor")))
    likely = _confirmed(anchors, words.where("nth = least(2, length)"), postings, slop, segment_bits)
    found = _confirmed(likely, words, postings, slop, segment_bits)

    spans = rows.where("n_words > 0").select("first", (F.col("first") + F.col("n_words")).alias("last"))
    spans = spans.withColumn("segment", F.explode(F.sequence(F.shiftright("first", segment_bits), F.shiftright(F.col("last") - 1, segment_bits))))
    hits = saved(found.join(words.where("nth = 1").select("passage", "length"), "passage").withColumn("segment", F.shiftright("anchor", segment_bits))
                 .join(spans, "segment").where("anchor >= first and anchor < last")
                 .select("first", "passage", F.greatest("start", "first").alias("start"), F.least(F.col("start") + F.col("length"), "last").alias("end")), "passage-hits")
    before = F.max("end").over(Window.partitionBy("first").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.groupBy("first", "start").agg(F.max("end").alias("end"))
               .select("first", F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, "start")), F.lit(0)).alias("new"))
               .groupBy("first").agg(F.sum("new").alias("n_hit")))
    named = (hits.select("first", "passage").distinct().join(runs.select("passage", "item_id").distinct(), "passage")
             .groupBy("first").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (rows.join(covered.join(named, "first"), "first", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
