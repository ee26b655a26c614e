"""Spelling variants: the words of a corpus that differ by one letter, and the usual form of each.

Two words one edit apart share the first or the last half of the shorter one.  So
words are brought together by their halves, and only the other half is compared.
There a bit-sliced index holds, for each position and letter, one bit per word.
A word is looked up by reading its letters in turn while two sets of bits follow
all others at once: those without an error so far, and those with one.  A
replaced letter keeps positions in step, a left-out one shifts them by one.

A half that very many words share is divided into blocks, and every block of
words is looked up in every other, so no task holds more than two blocks.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import saved

#: A word is the longest possible run of these.
LETTERS = r"A-Za-zÀ-ÿ"
#: More than any letter's code point.
CODES = 1 << 21
#: Words looked up in one another at most.
BLOCK_WORDS = 8192
#: Words indexed together, where few share a half.
INDEXED = 2048
#: Rows dealt to a task at a time, on average.
TASK_ROWS = 100_000


def lowered(text: Column) -> Column:
    """A-Z as a-z; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """(doc_id, word) for every word of docs (doc_id, text) of at least so many letters.

    Null texts have none.  Other columns are ignored.
    """
    found = F.regexp_extract_all(lowered(F.col("text")), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def word_counts(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) for the words of words (word) that are long enough and occur often enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


class SlicedIndex:
    """For each position and letter, a bit for every one of some words of equal length."""

    def __init__(self, letters: np.ndarray):
        n, length = letters.shape
        keys = letters + np.arange(length) * CODES
        self.keys, row = np.unique(keys, return_inverse=True)
        held = np.zeros((len(self.keys) + 1, -(-n // 64) * 64), dtype=bool)
        held[row.reshape(keys.shape), np.arange(n)[:, None]] = True
        self.bits = np.packbits(held, axis=1, bitorder="little").view(np.uint64)

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at a position."""
        key = letters + position * CODES
        row = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return self.bits[np.where(self.keys[row] == key, row, -1)]


def one_replaced(index: SlicedIndex, words: np.ndarray, same: np.ndarray, half: int | None) -> np.ndarray:
    """For each word, the indexed ones that differ in one letter, among those of `same`.

    With `half`, those that agree in so many first letters are left out.
    """
    clean, once, met = same, np.zeros_like(same), None
    for k in range(words.shape[1]):
        if k == half:
            met = clean
        here = index.at(k, words[:, k])
        once = once & here | clean & ~here
        clean = clean & here
    return once if half is None else once & ~(clean if met is None else met)


def one_left_out(index: SlicedIndex, words: np.ndarray, same: np.ndarray, half: int | None) -> np.ndarray:
    """For each word, the indexed ones that lack one of its letters, as `one_replaced`."""
    clean, once, met = same, np.zeros_like(same), None
    last = words.shape[1] - 1
    for k in range(last + 1):
        if k == half:
            met = clean
        once = once & index.at(k - 1, words[:, k]) | clean if k else clean
        if k < last:
            clean = clean & index.at(k, words[:, k])
    return once if half is None else once & ~(clean if met is None else met)


def _pairs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every set bit."""
    row, word = np.nonzero(found)
    bits = np.unpackbits(found[row, word][:, None].view(np.uint8), axis=1, bitorder="little")
    nth, bit = np.nonzero(bits)
    return row[nth], word[nth] * 64 + bit


def _letters(words: pd.Series, length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, length).astype(np.int64)


def _near(rows: pd.DataFrame, end: bool, length: int) -> list[pd.DataFrame]:
    """All pairs of near words among rows that agree in end and length; words of one unit are adjacent."""
    half, out = length // 2, []
    part = (lambda letters: letters[:, :letters.shape[1] - half]) if end else (lambda letters: letters[:, half:])
    unit = rows["unit"].to_numpy()
    indexed = rows["indexed"].to_numpy()
    # Units follow each other until enough words are indexed together.
    new = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1))
    held, starts = 0, []
    for a, size in zip(new, np.add.reduceat(indexed, new)):
        if not starts or held + size > INDEXED:
            starts.append(a)
            held = 0
        held += size
    for a, z in zip(starts, [*starts[1:], len(rows)]):
        some = rows.iloc[a:z]
        known = some[some["indexed"]]
        if known.empty:
            continue
        index = SlicedIndex(part(_letters(known["word"], length)))
        units, number = np.unique(known["unit"].to_numpy(), return_inverse=True)
        own = np.zeros((len(units) + 1, index.bits.shape[1] * 64), dtype=bool)
        own[number, np.arange(len(known))] = True
        own = np.packbits(own, axis=1, bitorder="little").view(np.uint64)
        for size, look in ((length, one_replaced), (length + 1, one_left_out)):
            asked = some[some["asks"] & (some["size"] == size)]
            at = np.minimum(np.searchsorted(units, asked["unit"].to_numpy()), len(units) - 1)
            same = own[np.where(units[at] == asked["unit"].to_numpy(), at, -1)]
            if asked.empty:
                continue
            a_row, b_row = _pairs(look(index, part(_letters(asked["word"], size)), same, half if end else None))
            a, b = asked.iloc[a_row], known.iloc[b_row]
            out.append(pd.DataFrame({"word": a["word"].to_numpy(), "near": b["word"].to_numpy(), "near_n": b["n"].to_numpy()}))
            if size > length:
                out.append(pd.DataFrame({"word": b["word"].to_numpy(), "near": a["word"].to_numpy(), "near_n": a["n"].to_numpy()}))
    return out


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Number and most frequent one of the near words, for each word that has any among these rows."""
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": object, "near": object, "near_n": "int64"})]
    for (end, length), some in rows.groupby(["end", "length"], sort=False):
        some = some.assign(unit=some.groupby(["half", "i", "j"], sort=False).ngroup())
        found += _near(some.sort_values("unit", kind="stable"), bool(end), int(length))
    pairs = pd.concat(found).sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = pairs.drop_duplicates("word")
    return best.assign(n_near=pairs.groupby("word").size().reindex(best["word"]).to_numpy())[["word", "n_near", "near", "near_n"]]


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) for every word of words (word, n) that has near ones.

    Near words differ by exactly one inserted, deleted or replaced letter.
    n_near is their number, near the one of the largest n, near_n; among equals
    it is the first in code-point order.  A word may come in several rows, whose
    numbers add up.
    """
    size = F.length("word")

    def shared(end: bool, length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        return F.struct(F.lit(end).alias("end"), length.alias("length"),
                        (F.right("word", half) if end else F.left("word", half)).alias("half"))

    # Each word is the shorter of a pair, or as long as the other, or the longer one.
    keyed = words.select("word", "n", size.alias("size"), F.inline(F.array(*(shared(end, size - more) for end in (False, True) for more in (0, 1)))))
    key = ["end", "length", "half"]
    crowded = keyed.groupBy(key).agg(F.ceil(F.count("*") / block_words).alias("blocks")).where("blocks > 1")
    own, blocks = F.expr("pmod(xxhash64(word, 1), coalesce(blocks, 1))"), F.coalesce("blocks", F.lit(1))
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    # A word is indexed in the units of one row of blocks and looked up in those of one column.
    units = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))).otherwise(
        F.array_union(F.transform(every, lambda x: F.struct(F.col("own").alias("i"), x.alias("j"))),
                      F.transform(every, lambda x: F.struct(x.alias("i"), F.col("own").alias("j")))))
    placed = (keyed.join(crowded, key, "left").withColumn("own", own).withColumn("at", F.explode(units))
              .withColumn("indexed", (F.col("size") == F.col("length")) & (F.col("at.i") == F.col("own"))).withColumn("asks", F.col("at.j") == F.col("own"))
              .where("indexed or asks"))
    tasks = max(1, words.count() * 4 // TASK_ROWS)
    return (placed.select("word", "n", "size", *key, "at.*", "indexed", "asks", F.pmod(F.xxhash64(*key, "at"), F.lit(tasks)).alias("task"))
            .groupBy("task").applyInPandas(_near_words, "word string, n_near long, near string, near_n long"))


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of words (word, n), whose words are distinct.

    n_near counts the words one edit away.  The most frequent of them is the
    word's form if it is at least `times` as frequent as the word; else form is
    null.  root is where following forms from word to word ends: the word itself
    if it has none.  Null and empty words are left out, other columns ignored.
    """
    words = saved(words.select("word", F.col("n").cast("long")).where("length(word) > 0"), "words")
    found = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))
    itself = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    each = itself.union(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    each = saved(each.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Every step is to a word at least `times` as frequent, so chains are short; each round doubles what is followed.
    roots = saved(each.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = saved(roots.join(on, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return each.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
