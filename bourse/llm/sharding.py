"""A uniform shuffle of a table into shards of exact size.

How many rows each part of the table gives to each block of places is drawn
first, from the distribution that a true random permutation would have.  Every
part then deals its rows out at random by these numbers, the rows travel once,
and every block is put in random order.  So no two shards differ by more than
one row, though no task ever sees more than its part and its blocks.

The numbers form a matrix with one row a part: its sums are the sizes of parts and
blocks.  It is never held whole.  Parts are halved again and again, and how a
half's rows fall on the blocks follows from a generator seeded with the half's
limits; each task walks down to the part it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.tables import saved

#: Rows of a block of places, at most.
BLOCK_ROWS = 10_000
#: Numpy draws without replacement from fewer rows than this.
MANY = 10**9
#: Bits of a row's number within its part.
ROW_BITS = 33


def draw(rng: np.random.Generator, wanted: int, others: int, n: int) -> int:
    """How many of n rows, drawn without replacement, are among the wanted ones."""
    total = wanted + others
    if 2 * n > total:
        return wanted - draw(rng, wanted, others, total - n)
    if total < MANY:
        return int(rng.hypergeometric(wanted, others, n))
    if n < 1000:
        found = 0
        for k in range(n):
            found += rng.integers(total - k) < wanted - found
        return found
    # Tossing a coin for every row gives nearly n of them; the rest is drawn from those, or from what they left.
    a, b = int(rng.binomial(wanted, n / total)), int(rng.binomial(others, n / total))
    if a + b >= n:
        return a - draw(rng, a, b, a + b - n)
    return a + draw(rng, wanted - a, others - b, n - a - b)


def draw_each(rng: np.random.Generator, sizes: np.ndarray, n: int) -> np.ndarray:
    """How many of n rows, drawn without replacement, come from each of several groups."""
    total = int(sizes.sum())
    if total < MANY:
        return rng.multivariate_hypergeometric(sizes, n, method="marginals")
    if len(sizes) == 1:
        return np.array([n])
    half = len(sizes) // 2
    wanted = int(sizes[:half].sum())
    found = draw(rng, wanted, total - wanted, n)
    return np.concatenate([draw_each(rng, sizes[:half], found), draw_each(rng, sizes[half:], n - found)])


def matrix_row(starts: np.ndarray, sizes: np.ndarray, part: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks that get rows of a part, and how many each.

    `starts` says how many rows lie before each part (and in all), `sizes` how
    many places each block has.
    """
    blocks, low, high = np.arange(len(sizes)), 0, len(starts) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_each(np.random.default_rng([seed, low, high]), sizes, int(starts[middle] - starts[low]))
        sizes = left if part < middle else sizes - left
        low, high = (low, middle) if part < middle else (middle, high)
        blocks, sizes = blocks[sizes > 0], sizes[sizes > 0]
    return blocks, sizes


def block_sizes(rows: int, shards: int, block_rows: int = BLOCK_ROWS) -> np.ndarray:
    """The places of every block, one row a shard: shards and blocks differ by one place at most."""
    spread = lambda total, n: total // n + (np.arange(n) < total % n)
    each = max(1, -(-rows // (shards * block_rows)))
    return np.stack([spread(int(size), each) for size in spread(rows, shards)])


def sharded(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with a shard (from 0) and their slot in it (from 0, without gaps), at random.

    All columns stay; columns already called shard or slot are replaced.  Rows
    are dealt by their place alone, so nulls, very long texts and repeated rows
    are spread like any others.  With fewer rows than shards some stay empty.
    The same table read in the same parts gives the same shards for a seed.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # Written first, so that a row keeps its place even if its task has to run again.
    placed = saved(rows.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("place")), "unsharded")
    part = F.shiftright("place", ROW_BITS)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).orderBy("part").toPandas()
    starts = np.append(0, counts["rows"].to_numpy(dtype=np.int64).cumsum())
    sizes = block_sizes(int(starts[-1]), shards, block_rows)
    each = sizes.shape[1]
    sent = rows.sparkSession.sparkContext.broadcast((counts["part"].to_numpy(dtype=np.int64), starts, sizes.ravel()))

    @F.pandas_udf("long")
    def block(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts, starts, sizes = sent.value
        at, dealt = None, None
        for place in places:
            part, row = place.to_numpy() >> ROW_BITS, place.to_numpy() & (1 << ROW_BITS) - 1
            found = np.empty(len(place), dtype=np.int64)
            for p in np.unique(part):
                if p != at:
                    blocks, times = matrix_row(starts, sizes, int(np.searchsorted(parts, p)), seed)
                    at, dealt = p, np.random.default_rng([seed, p]).permutation(np.repeat(blocks, times))
                found[part == p] = dealt[row[part == p]]
            yield pd.Series(found)

    shard, nth = F.floor(F.col("block") / each).cast("int"), F.col("block") % each
    least, rest = divmod(int(starts[-1]), shards)
    places = least + (shard < rest).cast("long")
    before = nth * F.floor(places / each) + F.least(nth, places % each)
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    # As many tasks as blocks, so that none grows with the table.
    return (placed.withColumn("block", block("place")).repartition(sizes.size, "block").withColumn("nth", F.row_number().over(shuffled))
            .select("row.*", shard.alias("shard"), (before + F.col("nth") - 1).cast("long").alias("slot")))
