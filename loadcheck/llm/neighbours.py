"""Approximate nearest neighbours by inner product, with a tree of k-means clusters.

The tree is fitted on a sample and then holds every vector in its leaves. A search walks the
tree best branch first, through a priority queue, and reads the leaves in that order. How
many leaves it reads is calibrated: the number is widened until the searches of a sample,
compared with all of its vectors, find the wanted share of the true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.llm.spans import map_batches
from loadcheck.llm.staging import staged

#: Vectors that the tree is fitted on at most, and searches that calibrate it.
SAMPLE_VECTORS, SAMPLE_SEARCHES = 20_000, 300
#: Branches of a node, and sampled vectors in a leaf.
BRANCHES, LEAF_VECTORS = 8, 500
#: Vectors and searches that one task compares at once at most, on average.
BLOCK_VECTORS, BLOCK_SEARCHES = 20_000, 2_000


@dataclass
class Tree:
    """Nodes in rows: each has a centre, and its children's numbers or else a leaf's."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    visits: int = 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf in which each vector is stored: the nearest centre, level by level."""
        found = np.zeros(len(vectors), np.int64)
        level = {0: np.arange(len(vectors))}
        while level:
            below: dict[int, np.ndarray] = {}
            for node, rows in level.items():
                if self.leaf[node] >= 0:
                    found[rows] = self.leaf[node]
                    continue
                nearest = _nearest(vectors[rows], self.centres[self.children[node]])
                below |= {int(c): part for k, c in enumerate(self.children[node]) if len(part := rows[nearest == k])}
            level = below
        return found

    def search(self, query: np.ndarray, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The `visits` best leaves, best first, and more until they hold `least` vectors.

        `held` has the number of vectors stored in each leaf."""
        near = self.centres @ query
        queue, found, missing = [(0.0, 0)], [], 0 if held is None else least
        while queue and (len(found) < self.visits or missing > 0):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
                missing -= 0 if held is None else int(held[self.leaf[node]])
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], int(child)))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, k: int, recall: float, seed: int = 5) -> Tree:
    """Cluster a sample, and find how many leaves to read for the wanted recall of k neighbours."""
    rng = np.random.default_rng(seed)
    centres, children, leaf = [sample.mean(axis=0)], [np.zeros(0, np.int64)], [-1]
    open_nodes, leaves = [(0, np.arange(len(sample)))], 0
    while open_nodes:
        node, rows = open_nodes.pop()
        parts = []
        if len(rows) > LEAF_VECTORS:
            own = sample[rows]
            middle = own[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                nearest = _nearest(own, middle)
                parts = [rows[nearest == c] for c in range(len(middle))]
                parts = [p for p in parts if len(p)]
                middle = np.stack([sample[p].mean(axis=0) for p in parts])
        if len(parts) < 2:  # few vectors, or all alike
            leaf[node], leaves = leaves, leaves + 1
            continue
        children[node] = np.arange(len(centres), len(centres) + len(parts))
        for part, centre in zip(parts, middle, strict=True):
            open_nodes.append((len(centres), part))
            centres.append(centre)
            children.append(np.zeros(0, np.int64))
            leaf.append(-1)
    tree = Tree(np.stack(centres), children, np.array(leaf))
    where = tree.leaves_of(sample)
    searches = rng.choice(len(sample), min(SAMPLE_SEARCHES, len(sample)), replace=False)
    scores = sample[searches] @ sample.T
    scores[np.arange(len(searches)), searches] = -np.inf
    true = np.argsort(-scores, axis=1)[:, : min(k, max(len(sample) - 1, 1))]
    tree.visits = leaves
    ranks = np.full((len(searches), leaves), leaves)
    for row, query in enumerate(searches):
        ranks[row, tree.search(sample[query])] = np.arange(leaves)
    needed = np.take_along_axis(ranks, where[true], axis=1)
    visits = 1
    while visits < leaves and (needed < visits).mean() < recall:
        visits = min(leaves, math.ceil(visits * 1.2))
    tree.visits = visits
    return tree


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each row of `queries`.

    Both have vec_id and embedding (an array of numbers). Returns query_id, rank (from 1),
    vec_id and score, in double precision; ties go to the smaller vec_id, and no row finds its
    own vec_id. Fewer rows than k give all of them. Vectors that are null, zero, of another
    length than most, or hold a null, infinite or undefined number take no part on either
    side. `recall` is the share of true neighbours that the calibrating searches find.
    """
    spark = vectors.sparkSession
    sound = F.expr("vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    numbers = F.col("embedding").cast("array<double>").alias("embedding")
    vectors, queries = (df.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), numbers) for df in (vectors, queries))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()["embedding"]
    if rows.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(rows.map(len).mode()[0])
    vectors, queries = (df.where(F.size("embedding") == length) for df in (vectors, queries))
    tree = fit_tree(np.stack(rows[rows.map(len) == length]), k, recall)
    shared, leaves = spark.sparkContext.broadcast(tree), int(tree.leaf.max()) + 1

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)

    def store(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if batch.num_rows:
            yield batch.append_column("leaf", pa.array(shared.value.leaves_of(matrix(batch.column("embedding")))))

    def look_up(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if batch.num_rows:
            found = [shared.value.search(q, held, k + 1) for q in matrix(batch.column("embedding"))]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield batch.take(pa.array(row)).append_column("leaf", pa.array(np.concatenate(found).astype(np.int64)))

    kind = "vec_id long, embedding array<double>, leaf long"
    vectors = staged(map_batches(vectors, store, kind))
    held = np.zeros(leaves, np.int64)
    for leaf, count in vectors.groupBy("leaf").count().collect():
        held[leaf] = count
    queries = staged(map_batches(queries, look_up, kind))
    # A leaf of any size is compared in blocks: each block of its vectors with each of its searches.
    blocks = vectors.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("nv"))
    blocks = blocks.join(queries.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_SEARCHES).alias("nq")), "leaf")
    blocks = staged(blocks)
    vectors, queries = vectors.join(F.broadcast(blocks), "leaf"), queries.join(F.broadcast(blocks), "leaf")
    vectors = vectors.withColumn("v", F.pmod(F.xxhash64("vec_id"), "nv")).withColumn("q", F.explode(F.expr("sequence(0, nq - 1)"))).drop("nv", "nq")
    queries = queries.withColumn("q", F.pmod(F.xxhash64("vec_id"), "nq")).withColumn("v", F.explode(F.expr("sequence(0, nv - 1)"))).drop("nv", "nq")

    def compare(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(near) and len(asked):
            ids, values, wanted = near["vec_id"].to_numpy(), np.stack(near["embedding"]), np.stack(asked["embedding"])
            rough = wanted @ values.T
            rough[asked["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            # The fast product may differ in the last digits between equal vectors.
            slack = 1e-9 * np.linalg.norm(values, axis=1).max() * np.linalg.norm(wanted, axis=1)
            least = np.partition(rough, -k, axis=1)[:, -k] - slack if len(ids) > k else np.full(len(wanted), -np.inf)
            for query, row, own, bound in zip(asked["vec_id"], rough, wanted, least, strict=True):
                at = np.flatnonzero((row >= bound) & (row > -np.inf))
                score = (values[at] * own).sum(axis=1)
                best = np.lexsort((ids[at], -score))[:k]
                parts.append((np.full(len(best), query), ids[at][best], score[best]))
        columns = zip(*parts, strict=True) if parts else ([[]], [[]], [[]])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))

    key = ["leaf", "v", "q"]
    found = vectors.groupBy(key).cogroup(queries.groupBy(key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
