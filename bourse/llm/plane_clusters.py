"""Centroid clustering in whole numbers, over vectors stored as bit planes.

A vector of 64 whole numbers is kept as one 64-bit word per binary digit: word i
holds digit i of every component, in two's complement.  The dot product of two
vectors is then the sum, over all pairs of words, of the bits both have set,
times the worth of both digits.  Counting bits is exact, so distances, ties and
means are too, and neither the order of rows nor the partitions change a result.

The words are written once.  Every round reads them, adds up each part of the
table where it lies, and brings a few hundred sums to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import saved

#: Components of a vector: the bits of a word.
SIZE = 64
#: Components stay below this after scaling, so that every squared distance fits 64 bits.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """Every vector's cluster, and every cluster's centroid."""

    members: DataFrame  # vec_id, cluster, distance (squared)
    centroids: DataFrame  # cluster, centroid, members, inertia (sum of distances)


def worth(width: int) -> np.ndarray:
    """What a set bit in each of `width` planes counts; the last one is the sign."""
    values = np.int64(1) << np.arange(width, dtype=np.int64)
    values[-1] *= -1
    return values


def planes(numbers: np.ndarray, width: int) -> np.ndarray:
    """The bit planes of rows of 64 whole numbers, one word each, lowest digit first."""
    digits = (numbers[:, None, :] >> np.arange(width)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(digits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def dots(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The dot product of every row of planes with one other vector's planes."""
    value = worth(rows.shape[1])
    total = np.zeros(rows.shape, dtype=np.int64)
    for word, by in zip(other, value):
        if word:
            total += np.bitwise_count(rows & word) * by
    return total @ value


def squares(rows: np.ndarray) -> np.ndarray:
    """The dot product of every row with itself."""
    value = worth(rows.shape[1])
    return sum((np.bitwise_count(rows & rows[:, i:i + 1]) @ value) * by for i, by in enumerate(value))


def component_sums(rows: np.ndarray) -> np.ndarray:
    """The sum of all rows, component by component."""
    digits = np.unpackbits(np.ascontiguousarray(rows).view(np.uint8), axis=1, bitorder="little")
    return worth(rows.shape[1]) @ digits.sum(axis=0, dtype=np.int64).reshape(-1, SIZE)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and its squared distance."""
    packed = planes(centroids, rows.shape[1])
    distances = np.stack([int(c @ c) - 2 * dots(rows, p) for c, p in zip(centroids, packed)])
    best = distances.argmin(axis=0)
    return best, distances[best, np.arange(len(rows))] + squares(rows)


def _rows(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def plane_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, salt: str = "3") -> Clusters:
    """Clusters the rows of vectors (vec_id, embedding).

    A component x counts as floor(scale * x).  The first centroids are the
    vectors whose ids have the smallest hashes, salted with `salt`; each of
    `rounds` rounds moves every centroid to the floor of its members' mean, and
    one without members stays.  Vectors that have not exactly 64 components, or
    one that is null, not finite or 2^27 and more after scaling, are left out.
    Repeated rows count each; a null vec_id is kept but starts a cluster only if
    too few others are there.  With fewer vectors than `clusters` there are as
    many clusters as vectors.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    fits = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == SIZE) & F.coalesce(fits, F.lit(False)))
    most = kept.agg(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double") * scale))))).first()[0]
    width = int(np.ceil(most or 0)).bit_length() + 1
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = np.floor(_rows(batch, "embedding").astype(np.float64) * scale).astype(np.int64)
                words = pa.FixedSizeListArray.from_arrays(pa.array(planes(numbers, width).view(np.int64).ravel()), width)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), words.cast(pa.list_(pa.int64()))], ["vec_id", "planes"])

    packed = saved(kept.mapInArrow(pack, f"vec_id {id_type}, planes array<bigint>"), "planes")
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.array([component_sums(np.array([r.planes], dtype=np.int64).view(np.uint64)) for r in first], dtype=np.int64).reshape(-1, SIZE)

    def totals(centroids: np.ndarray) -> np.ndarray:
        """For each centroid its members' sums, their number and their summed distance."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((len(centroids), SIZE + 2), dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    rows = _rows(batch, "planes").view(np.uint64)
                    cluster, distance = nearest(rows, centroids)
                    for k in np.unique(cluster):
                        mine = cluster == k
                        found[k] += np.concatenate([component_sums(rows[mine]), [mine.sum(), distance[mine].sum()]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["place", "total"])

        summed = packed.select("planes").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        result = np.zeros(len(centroids) * (SIZE + 2), dtype=np.int64)
        for row in summed.collect():
            result[row.place] = row.total
        return result.reshape(len(centroids), -1)

    for _ in range(rounds if len(centroids) else 0):
        found = totals(centroids)
        filled = found[:, SIZE] > 0
        centroids[filled] = found[filled, :SIZE] // found[filled, SIZE:SIZE + 1]
    last = totals(centroids) if len(centroids) else np.zeros((0, SIZE + 2), dtype=np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_rows(batch, "planes").view(np.uint64), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    about = [(k, c.tolist(), int(t[SIZE]), int(t[SIZE + 1])) for k, (c, t) in enumerate(zip(centroids, last))]
    return Clusters(packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"),
                    spark.createDataFrame(about, "cluster int, centroid array<bigint>, members long, inertia long"))
