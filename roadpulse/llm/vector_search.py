"""Nearest neighbours by inner product with an inverted multi-index.

Each half of the vectors has its own centroids, and a pair of them names a cell,
so few centroids make many cells.  A query goes through the cells from the
largest summed inner product with the two centroids on, taken from a heap, until
the cells hold the share of all vectors that is searched.  These are compared on
the original vectors.

Vectors lie in blocks of whole cells; queries visit only the blocks of their cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import shared_dir

NEAREST = 20

# Vectors to learn centroids from, about, and centroids of each half at most.
SAMPLE = 20_000
CENTROIDS = 64
ROUNDS = 8

# Share of the true neighbours that the searched cells shall hold; how many cells
# that takes is measured within the sample, with so many queries.
RECALL = 0.95
TRIAL_QUERIES = 500

# Vectors, and queries, compared at once in a task.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` groups of vectors that lie close together."""
    means = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)]
    for _ in range(ROUNDS):
        nearest = closest(vectors, means)
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=count)[:, None]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), means)
    return means


def closest(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    return (vectors @ means.T - (means * means).sum(1) / 2).argmax(1)


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the share of all vectors to search."""

    first: np.ndarray
    second: np.ndarray
    share: float

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.halves(vectors)
        return closest(a, self.first) * len(self.second) + closest(b, self.second)

    def products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each half with its centroids."""
        a, b = self.halves(vectors)
        return a @ self.first.T, b @ self.second.T

    @classmethod
    def learn(cls, sample: np.ndarray, total: int, recall: float = RECALL) -> MultiIndex:
        """An index for ``total`` vectors like those of the sample."""
        count = int(np.clip(np.sqrt(total / 16), 1, min(CENTROIDS, len(sample))))
        cut = (sample.shape[1] + 1) // 2
        index = cls(centroids(sample[:, :cut], count), centroids(sample[:, cut:], count), 1.0)
        trial = sample[:: -(-len(sample) // TRIAL_QUERIES)]
        own, (a, b) = index.cells(sample), index.products(trial)
        shares = []
        for query, x, y in zip(trial, a, b):
            cells = (x[:, None] + y).ravel()[own]
            true = np.argsort(-(sample @ query), kind="stable")[:NEAREST + 1]
            shares.append((cells[:, None] >= cells[true]).mean(0))
        return cls(index.first, index.second, float(np.quantile(np.concatenate(shares), recall)))

    def visits(self, x: np.ndarray, y: np.ndarray, sizes: np.ndarray, wanted: float) -> tuple[list[int], float]:
        """The cells from the largest sum of products on that hold ``wanted``
        vectors together, and the least of these sums."""
        by_x, by_y = np.argsort(-x).tolist(), np.argsort(-y).tolist()
        x, y = x.tolist(), y.tolist()
        heap = [(-x[by_x[0]] - y[by_y[0]], 0, 0)]
        visited, held, least = [], 0, 0.0
        while heap and held < wanted:
            least, i, j = heapq.heappop(heap)
            cell = by_x[i] * len(y) + by_y[j]
            if sizes[cell]:
                visited.append(cell)
                held += sizes[cell]
            if j + 1 < len(y):
                heapq.heappush(heap, (-x[by_x[i]] - y[by_y[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (-x[by_x[i + 1]] - y[by_y[0]], i + 1, 0))
        return visited, -least


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """A column of equally long vectors, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_index(vectors: DataFrame, recall: float = RECALL) -> MultiIndex | None:
    """An index learned from a pseudo-random sample of about ``SAMPLE`` of the
    vectors (vec_id, vector); None if there are none.  Its dimension is the
    commonest one of the sample."""
    total = vectors.count()
    place = F.xxhash64("vec_id", "vector") / F.lit(2.0 ** 64) + 0.5
    sample = [np.array(r.vector) for r in vectors.filter(place * total <= SAMPLE).select("vector").collect()]
    if not sample:
        return None
    length = np.bincount([len(v) for v in sample]).argmax()
    return MultiIndex.learn(np.stack([v for v in sample if len(v) == length]), total, recall)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, seen: np.ndarray,
         nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its nearest vectors among those seen.

    Products are added up in the same order for every vector, so that equal
    vectors tie.
    """
    scores = queries @ vectors.T
    scores[~seen | (query_ids[:, None] == ids)] = -np.inf
    for query, query_id, row in zip(queries, query_ids, scores):
        near = np.flatnonzero(row > -np.inf)
        if len(near) > nearest:
            least = -np.partition(-row, nearest - 1)[nearest - 1]
            near = np.flatnonzero(row >= least - 1e-9 * abs(least))
        exact = (vectors[near] * query).sum(1)
        first = np.lexsort((ids[near], -exact))[:nearest]
        yield np.full(len(first), query_id), ids[near][first], exact[first]


def search_neighbours(table: DataFrame, is_query: Column, vector: str = "embedding", nearest: int = NEAREST,
                      recall: float = RECALL) -> DataFrame:
    """The nearest rows of all others for every row of the table that is a query.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; equal scores rank by vec_id.  About ``recall`` of the true
    neighbours are found; a query gets fewer rows only if there are fewer others.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part.  Repeated rows count once.  Rows of one
    vec_id with different vectors are found each.  Of equal vectors only the first
    ``nearest`` + 1 by vec_id can be among the nearest of anything, so only these
    are indexed.  Without usable vectors there are no rows.  Columns besides vec_id
    and the vector are read only for ``is_query``.
    """
    spark = table.sparkSession
    shared_dir(spark)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(usable(F.col("vector")))
    index = learn_index(rows, recall)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == index.dimension)

    def assign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(index.cells(matrix(column, index.dimension)), pa.int32())

    equal = Window.partitionBy("vector").orderBy("vec_id")
    entries = (rows.select("vec_id", "vector").withColumn("_nth", F.dense_rank().over(equal)).filter(F.col("_nth") <= nearest + 1)
                   .select("vec_id", "vector", F.arrow_udf(assign, "int")(F.col("vector")).alias("cell")).checkpoint())

    # Small cells share a block, a large one has several.
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    parts = np.maximum(-(-sizes // BLOCK_VECTORS), 1)
    block_of, block, held = np.zeros(len(sizes), np.int64), 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > BLOCK_VECTORS:
            block, held = block + 1, 0
        block_of[cell] = block
        block, held = (block + int(parts[cell]), 0) if parts[cell] > 1 else (block, held + size)
    # One row for each cell, CENTROIDS squared at most.
    layout = spark.createDataFrame([(c, int(block_of[c]), int(parts[c])) for c in np.flatnonzero(sizes).tolist()],
                                   "cell int, first int, parts int")
    blocks = (entries.join(F.broadcast(layout), "cell")
                     .groupBy((F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("block"))
                     .agg(F.collect_list("vec_id").alias("ids"), F.collect_list("cell").alias("cells"),
                          F.flatten(F.collect_list("vector")).alias("vectors")))

    wanted, sizes_list = index.share * sizes.sum() + nearest, sizes.tolist()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routes = [index.visits(x, y, sizes_list, wanted)
                      for x, y in zip(*index.products(matrix(batch.column(1), index.dimension)))]
            reached = [sorted({b for c in cells for b in range(block_of[c], block_of[c] + parts[c])}) for cells, _ in routes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(pa.list_(pa.float64())), pa.array([least for _, least in routes], pa.float64()),
                 pa.array(reached, pa.list_(pa.int64()))], ["query_id", "vector", "least", "blocks"])

    queries = rows.filter("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    probes = (queries.mapInArrow(route, "query_id long, vector array<double>, least double, blocks array<long>")
                     .select("query_id", "vector", "least", F.explode("blocks").alias("block"))
                     .groupBy("block", F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("group"))
                     .agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("least").alias("least"),
                          F.flatten(F.collect_list("vector")).alias("queries")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, cells, vectors, query_ids, least, asked = (
                    batch.column(k).slice(row, 1).flatten().to_numpy(zero_copy_only=False) for k in range(6))
                asked = asked.reshape(-1, index.dimension)
                x, y = index.products(asked)
                reach = x[:, cells // len(index.second)] + y[:, cells % len(index.second)]
                seen = reach >= (least - 1e-9 * (1 + np.abs(least)))[:, None]
                found = best(asked, query_ids, vectors.astype(np.float64).reshape(-1, index.dimension), ids, seen, nearest)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    found = (blocks.join(probes, "block").select("ids", "cells", "vectors", "query_ids", "least", "queries")
                   .mapInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
                 .select("query_id", "rank", "vec_id", "score"))
