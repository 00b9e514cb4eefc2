"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from starwright.llm.merkle import folded_root, merkle_manifest, row_digest

from .odd_texts import made_up_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size int, proof string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes, fan):
    """The root above ``nodes``, and for each its siblings on the way up."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fan, len(nodes))) for at in range(0, len(nodes), fan)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf] += [nodes[s] for s in run if s != k]
        nodes, members = ([digest(*(nodes[k] for k in run)) for run in runs],
                          [[leaf for k in run for leaf in members[k]] for run in runs])
    return nodes[0], paths


def plain(rows, fan):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(*row[:5])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for *_, leaf in sorted(groups[g])], fan) for g in names}
    root, tops = climb([trees[g][0] for g in names], fan)
    for g, top in zip(names, tops):
        for (known, doc_id, leaf), path in zip(sorted(groups[g]), trees[g][1]):
            yield doc_id if known else None, leaf, trees[g][0], root, "".join(path + top)


def rows_of(n, langs):
    texts = made_up_texts(seed=4, n=n)
    return [(i, t, langs[k % len(langs)], ["web", None, "bücher"][k % 3], k if k % 7 else None, "x", 1, "y")
            for k, (i, t) in enumerate(texts)]


def test_equals_plain_tree(spark):
    big = rows_of(60, ["en", "en", "en", None, "de", "en", "éa", ""])
    big += [big[5], (None, "no id", "en", "web", 5, "x", 1, "y"), (77777, "alone", "zz", "web", 5, "x", 1, "y")]
    many = rows_of(20, [f"l{k}" for k in range(11)])
    for rows, fan in ((big, 8), (big, 2), (many, 3), (big[:1], 8), (big[:8], 8), (big[:9], 8)):
        got = merkle_manifest(spark.createDataFrame(rows, SCHEMA), fan=fan)
        siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
        found = [tuple(r) for r in got.select("doc_id", "leaf", "subroot", "root", siblings).collect()]
        assert sorted(found, key=str) == sorted(plain(rows, fan), key=str)


def test_proofs_hold_for_unchanged_rows_only(spark):
    rows = rows_of(30, ["en", "de"])
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA),
                          carry={"leaf": row_digest("doc_id", "source", "lang", "n_chars", changed)})
    checked = got.toDF("doc_id", "leaf", "subroot", "root", "proof", "copy").select(
        "doc_id", (folded_root("copy", "proof") == F.col("root")).alias("holds")).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(checked) == len(rows)
    assert all(r.holds == (r.doc_id % 2 != 0 or texts[r.doc_id] is None) for r in checked)


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
