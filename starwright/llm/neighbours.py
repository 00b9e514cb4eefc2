"""Approximate nearest neighbours with a forest of random-projection trees.

A forest is fitted on a bounded sample; then every vector is filed under one
leaf of each tree.  A query walks all trees through one shared priority queue,
always going on where the passed borders are nearest, until it has seen enough
leaves.  Queries and vectors meet in the leaves, where exact distances give
each leaf's best; the best of all leaves are the answer.

Leaves grow with the number of vectors, and equal vectors always share one.  So
leaves are cut into slices of bounded size, and a query visits every slice.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import stored

#: Vectors that the trees are fitted on, at most, and how many of them share a leaf, about.
#: With 400 of 4096 leaves, over 95% of the neighbours are found among vectors
#: spread evenly over 64 dimensions, the hardest case; clustered ones need fewer.
SAMPLE_ROWS, LEAF_ROWS = 20_000, 40
TREES, LEAVES = 8, 400
#: Vectors of a leaf that are searched in one task.
SLICE_ROWS = 2_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``.

    A vector goes right where its product with ``normal`` exceeds ``border``.
    """

    normal: np.ndarray  # tree, node, dimension
    border: np.ndarray  # tree, node
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        found = np.empty((len(vectors), len(self.normal)), np.int64)
        for tree, (normal, border) in enumerate(zip(self.normal, self.border)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, normal[node]) > border[node]
                node = 2 * node + 1 + right
            found[:, tree] = node + tree * self.nodes
        return found

    @property
    def nodes(self) -> int:
        return 2 ** (self.depth + 1) - 1

    def search(self, vector: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves over all trees with the least sum of squared distances to the borders crossed."""
        margin = (self.normal @ vector - self.border).tolist()
        inner, found = 2 ** self.depth - 1, []
        queue = [(0.0, tree, 0) for tree in range(len(margin))]
        while queue and len(found) < count:
            crossed, tree, node = heapq.heappop(queue)
            while node < inner:
                m = margin[tree][node]
                near = 2 * node + 1 + (m > 0)
                heapq.heappush(queue, (crossed + m * m, tree, 4 * node + 3 - near))
                node = near
            found.append(node + tree * self.nodes)
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5) -> Forest:
    """Split the sample in halves, each time along the line between two of its vectors."""
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf_rows))))
    inner, width = 2 ** depth - 1, sample.shape[1]
    normal, border = np.zeros((trees, inner, width)), np.zeros((trees, inner))
    for tree in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(inner):
            own = rows.pop(node)
            line = rng.normal(size=width)
            if len(own) > 1:
                a, b = sample[rng.choice(own, 2, replace=False)]
                line = a - b if np.any(a != b) else line
            line /= np.linalg.norm(line)
            place = sample[own] @ line
            normal[tree, node], border[tree, node] = line, np.median(place) if len(own) else 0.0
            right = place > border[tree, node]
            rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
    return Forest(normal, border, depth)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, leaves: int = LEAVES,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.

    Vectors that are null, empty, all zero, hold a null or non-finite
    component, or differ in length from most, take no part; nor do rows without
    an id.  Rows that repeat an id count as one neighbour, at the least
    distance.  Other columns are ignored.
    """
    value = F.col(vector_col)
    kind = vectors.select(value).schema[0].dataType.simpleString()
    usable = (F.size(value) > 0) & F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    answer = "query_id long, vec_id long, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == width[0])
    sample = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).select("vector").toArrow()
    forest = vectors.sparkSession.sparkContext.broadcast(
        fit_forest(sample["vector"].combine_chunks().flatten().to_numpy()
                   .astype(np.float64).reshape(-1, width[0])))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.value.leaves(_matrix(batch["vector"]))
            yield _with_leaves(batch, list(found))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_leaves(batch, [forest.value.search(v, leaves) for v in _matrix(batch["vector"])])

    schema = f"vec_id long, vector {kind}, leaves array<long>"
    filed = rows.select("vec_id", "vector").mapInArrow(file, schema) \
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    asked = rows.filter("asks").select("vec_id", "vector").mapInArrow(ask, schema) \
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    # At most one row per leaf of the forest, whose size the sample bounds.
    slices = F.broadcast(stored(filed.groupBy("leaf").agg(
        F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices")), "leaves"))
    filed = filed.join(slices, "leaf").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int"))
    asked = asked.join(slices, "leaf").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    near = filed.drop("slices").groupBy("leaf", "slice").cogroup(asked.drop("slices").groupBy("leaf", "slice")) \
        .applyInArrow(lambda own, queries: _nearest(own, queries, k), answer)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1) if len(vectors) \
        else np.empty((0, 0))


def _with_leaves(batch: pa.RecordBatch, leaves: list) -> pa.RecordBatch:
    return pa.record_batch([batch["vec_id"], batch["vector"],
                            pa.array([list(x) for x in leaves], pa.list_(pa.int64()))],
                           ["vec_id", "vector", "leaves"])


def _nearest(own: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest in one slice of a leaf, itself left out."""
    found = [np.empty((3, 0))]
    own = own.sort_by("vec_id")
    vectors = _matrix(own["vector"])
    # Rows that repeat an id are one neighbour, so that they don't crowd out others.
    ids, begins = np.unique(own["vec_id"].to_numpy(), return_index=True)
    asked, places, scores = [], [], []
    if len(ids):
        for query, vector in zip(queries["vec_id"].to_numpy(), _matrix(queries["vector"])):
            distance = np.minimum.reduceat(np.sqrt(np.square(vectors - vector).sum(axis=1)), begins)
            others = np.flatnonzero(ids != query)
            if len(others) > k:  # keep all that tie with the last
                others = others[distance[others] <= np.partition(distance[others], k - 1)[k - 1]]
            best = others[np.lexsort((ids[others], distance[others]))][:k]
            asked.append(np.full(len(best), query))
            places.append(ids[best])
            scores.append(distance[best])
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    return pa.table({"query_id": join(asked, np.int64), "vec_id": join(places, np.int64),
                     "score": join(scores, np.float64)})
