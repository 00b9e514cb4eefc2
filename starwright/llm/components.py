"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, and joins on the result get shuffles of their own,
    which adaptive execution can split where one key is hot.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex: rows ``vertex``, ``root``.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and
    loops don't matter.  Vertices without an edge to another are not returned.

    Every round links the larger neighbours of each vertex to its smallest
    neighbour, then the smaller ones, until each component is a star around
    its smallest vertex.  The number of rounds grows with the logarithm of the
    number of vertices; only two totals a round reach the driver.
    """
    edges = stored(edges.filter("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while (now := _totals(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_least(both, both.filter("b > a"))
        edges = _to_least(edges, edges)
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))


def _totals(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_least(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each vertex ``a``, and its neighbours ``b`` in ``moved``, to the least neighbour of ``a``."""
    least = stored(neighbours.groupBy("a").agg(F.min("b").alias("least"))
                   .withColumn("least", F.least("a", "least")), "least")
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
        .unionByName(least.select("a", F.col("least").alias("b")))
    return stored(linked.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
