"""Exact k-means clusters of whole-number vectors, with few-bit cells that spare most distances.

This is the idea of a vector-approximation file. Each component of a vector is also stored as the
number of one of 64 cells. Lookup tables give the middle and half the width of each cell, and so
an interval for how much farther each centroid is than the one nearest to the middles. Full
vectors are compared only with centroids whose interval overlaps, so the result is exact.

Cells and vectors lie in the same rows: a round is one scan without a shuffle, and only sums for
each centroid leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.llm.spans import map_batches
from loadcheck.llm.staging import staged

#: Cells of a dimension, and vectors that their borders are fitted on at most.
CELLS, SAMPLE_VECTORS = 64, 5_000
#: Components reach no farther than this, so that all distances are exact.
LARGEST = 1 << 26


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


@dataclass
class Cells:
    """Borders between the cells of each dimension, in rows; border k is the least value of cell k + 1."""

    borders: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Cells:
        shares = np.linspace(0, 1, CELLS - 1)
        borders = np.quantile(sample, shares, axis=0, method="nearest").T
        borders[:, -1] += 1  # the last cell is beyond the sample, as is the first
        return cls(borders.astype(np.int64))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(b, v, "right") for b, v in zip(self.borders, vectors.T, strict=True)]
        return np.stack(found, axis=1).astype(np.uint8)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The middle and half the width of each cell, by dimension and cell."""
        edge = np.full((len(self.borders), 1), LARGEST)
        first, last = np.hstack((-edge, self.borders)), np.hstack((self.borders - 1, edge))
        return (first + last) / 2, np.maximum(last - first, 0) / 2


def nearest_centroids(cells: np.ndarray, vectors: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of equally near ones.

    Half the difference of two squared distances is linear in the vector, so a cell's half width
    counts as often as the two centroids differ in that dimension.
    """
    dimensions = np.arange(centroids.shape[1])
    middle, width = (table[dimensions, cells] for table in tables)
    rough = (centroids**2).sum(axis=1) / 2 - middle @ centroids.T
    found = rough.argmin(axis=1)
    for k in np.unique(found):
        rows = np.flatnonzero(found == k)
        farther = rough[rows] - rough[rows][:, [k]] - width[rows] @ np.abs(centroids - centroids[k]).T
        near = farther <= 0
        open_rows = near.sum(axis=1) > 1
        rows, near = rows[open_rows], near[open_rows]
        if len(rows):
            exact = (centroids**2).sum(axis=1) - 2 * (vectors[rows].astype(float) @ centroids.T)
            found[rows] = np.where(near, exact, np.inf).argmin(axis=1)
    return found


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Clusters of the rows of `vectors` (vec_id and embedding, an array of numbers).

    A component x counts as the whole number floor(scale * x). The first centroids are the `count`
    vectors with the smallest SHA-256 of "seed:vec_id". Each round gives every vector to its nearest
    centroid by squared distance (of equally near ones to the first) and moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid (an array of long). Rows without a vec_id, of another
    length, with a null or non-finite component or one beyond 2 ** 26 once scaled take no part.
    Repeated rows count as often as they stand there. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.expr(
        f"vec_id is not null and size(embedding) = {length} and "
        f"forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) * {scale} < {LARGEST})"
    )
    kept = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    chosen = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(count)
    centroids = np.array([r.vector for r in chosen.collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    sample = kept.orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLE_VECTORS).toPandas()["vector"]
    borders = Cells.fit(np.stack(sample))
    tables = borders.tables()

    def store(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cells = borders.encode(_matrix(batch.column("vector"), length))
        yield batch.append_column("cells", pa.array([row.tobytes() for row in cells], pa.binary()))

    table = staged(map_batches(kept, store, "vec_id long, vector array<long>, cells binary"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, length)
        values = _matrix(batch.column("vector"), length)
        return values, nearest_centroids(cells, values, tables, centroids)

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            # A row for each centroid and dimension, and one more that counts the vectors.
            total = np.zeros((len(centroids), length + 1), np.int64)
            for batch in batches:
                values, found = assigned(batch, centroids)
                for k in np.unique(found):
                    own = values[found == k]
                    total[k] += np.append(own.sum(axis=0), len(own))
            cluster, place = np.divmod(np.arange(total.size), length + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, total.ravel())], ["cluster", "place", "total"])

        parts = table.mapInArrow(sums, "cluster long, place long, total long")
        total = np.zeros((len(centroids), length + 1), np.int64)
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            total[r.cluster, r.place] = r.total
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, found = assigned(batch, centroids)
        distance = ((values - centroids[found]) ** 2).sum(axis=1)
        columns = [batch.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    measured = staged(map_batches(table, measure, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in measured.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, own, sum(inertia.values()), centroids[k].tolist()) for k, own in inertia.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return measured.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
