"""A Merkle tree over a dataset, with a proof of membership for every row.

Rows are the leaves.  Those of one group (a language, say) form a tree in the
order of their ids, and the groups' roots form one more tree above them.  The
final root fixes every value of every row; a row's proof, the digests beside
its path to the root, is enough to check that row alone.

A level is built from the one below by joining the first node of every run with
its siblings, whose indexes are its own plus 1, 2, and so on.  The proofs are
handed down from the root again, each level joined with the runs above it.  All
joins are on a node's place in its tree, so no group, however large, is gathered
anywhere, and the levels shrink so fast that all of them together cost little
more than the lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import assign_keys

from .components import stored


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to; it is the manifest's only for an unchanged row."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    group_col: str = "lang", id_col: str = "doc_id", fan: int = 8,
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of the row's group.
    ``proof`` lists, from the leaf upwards, the joined digests to the ``left``
    and ``right`` of the node on the path.  Every ``fan`` consecutive nodes
    have one parent, the last ones of a level fewer.  ``carry`` names further
    columns to compute from ``docs`` and return.

    Groups are ordered by name, null first; a group of one row is its own root.
    Rows without an id come first in their group, and rows that share one
    follow each other by digest.  Empty and null texts are values like others.
    An empty table has no rows and no root.
    """
    carried = {f"carried_{name}": column for name, column in (carry or {}).items()}
    leaves = stored(docs.select(
        F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("doc_id"),
        row_digest(*columns).alias("digest"), F.monotonically_increasing_id().alias("row"),
        *[column.alias(name) for name, column in carried.items()]), "leaves")
    ranked = assign_keys(leaves, ["group", "doc_id", "digest", "row"], "rank", small_rows=0)
    groups = stored(assign_keys(ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("size")),
                                ["group"], "tree").withColumnRenamed("group", "name"), "groups")
    levels = [stored(ranked.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "doc_id", "tree", (F.col("rank") - F.col("first")).alias("at"), "size", "digest", *carried), "level")]
    largest, trees = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    while largest > 1:
        levels.append(stored(_parents(levels[-1], fan), "level"))
        largest = -(-largest // fan)
    # One node is left of each group; together they are the leaves of the tree above.
    levels[-1] = levels[-1].withColumns({"subroot": F.col("digest"), "tree": F.lit(0).cast("long"),
                                         "at": F.col("tree") - 1, "size": F.lit(trees)})
    while trees > 1:
        levels.append(stored(_parents(levels[-1], fan), "level"))
        trees = -(-trees // fan)

    known = levels[-1].withColumns({"proof": F.array().cast("array<struct<left:string,right:string>>"),
                                    "root": F.col("digest")})
    for nodes in reversed(levels[:-1]):
        known = _handed_down(known, nodes, fan)
    return known.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof",
                        *[F.col(name).alias(name.removeprefix("carried_")) for name in carried])


def _parents(nodes: DataFrame, fan: int) -> DataFrame:
    """The next level: the first node of each run, joined with its siblings, makes their parent.

    A tree with a single node left passes it on as it is.  ``run_tree`` and
    ``run_at`` name the run that the parent was made from, ``run`` its digests.
    """
    first = nodes.filter(F.col("at") % fan == 0).select("tree", "at", "size", F.col("digest").alias("digest0"))
    for k in range(1, fan):
        first = first.join(nodes.filter(F.col("at") % fan == k).select(
            "tree", (F.col("at") - k).alias("at"), F.col("digest").alias(f"digest{k}")), ["tree", "at"], "left")
    run = F.array_compact(F.array(*[f"digest{k}" for k in range(fan)]))
    return first.select("tree", _run(fan).alias("at"), F.ceil(F.col("size") / fan).alias("size"),
                        F.when(F.col("size") == 1, F.col("digest0"))
                        .otherwise(F.sha2(F.array_join(run, ""), 256)).alias("digest"),
                        F.col("tree").alias("run_tree"), _run(fan).alias("run_at"), run.alias("run"))


def _handed_down(known: DataFrame, nodes: DataFrame, fan: int) -> DataFrame:
    """``nodes`` with the root and the proof of their parents in ``known``, longer by each node's own siblings."""
    given = ["subroot"] if "subroot" in known.columns and "subroot" not in nodes.columns else []
    parents = known.select(F.col("run_tree").alias("parent_tree"), F.col("run_at").alias("parent_at"),
                           F.col("run").alias("siblings"), F.col("proof").alias("above"), "root", *given)
    slot = (F.col("at") % fan).cast("int")
    step = F.struct(F.array_join(F.slice("siblings", F.lit(1), slot), "").alias("left"),
                    F.array_join(F.slice("siblings", slot + 2, F.lit(fan)), "").alias("right"))
    return nodes.join(parents, (F.col("tree") == F.col("parent_tree")) & (_run(fan) == F.col("parent_at"))).select(
        *nodes.columns, "root", *given,
        F.when(F.col("size") > 1, F.concat(F.array(step), "above")).otherwise(F.col("above")).alias("proof"))


def _run(fan: int) -> Column:
    """The run of siblings that a node belongs to, which is also its parent's index."""
    return F.expr(f"at div {fan}")
