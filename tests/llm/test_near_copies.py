"""Near copies against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from starwright.llm import near_copies as module
from starwright.llm.components import connected_components
from starwright.llm.near_copies import near_copies

from .odd_texts import made_up_texts


def sets_of(rows, shingle):
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        yield i, ({tuple(w[p:p + shingle]) for p in range(len(w) - shingle + 1)}
                  if len(w) >= shingle else {tuple(w)} if w else set())


def plain(rows, shingle, percent):
    sets = list(sets_of(rows, shingle))
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for x in range(len(sets)):
        for y in range(x):
            a, b = sets[x][1], sets[y][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(x)] = find(y)
    least = {}
    for x, (i, _) in enumerate(sets):
        least[find(x)] = min(least.get(find(x), i), i)
    return sorted((i, len(s), least[find(x)], least[find(x)] == i) for x, (i, s) in enumerate(sets))


def edited_copies(rng, base, n):
    for _ in range(n):
        words = base.split()
        for _ in range(rng.randrange(0, 9)):
            words[rng.randrange(len(words))] = rng.choice(["new", "Word", "42"])
        yield " ".join(words)


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    rows = made_up_texts(seed=5)
    base = " ".join(f"w{rng.randrange(900)}" for _ in range(150))
    rows += [(2000 + k, t) for k, t in enumerate(edited_copies(rng, base, 120))]
    rows += [(rows[10][0], rows[10][1]), (rows[12][0], "one id, another text")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows],
                                 "doc_id long, text string, root int, set_key string")
    for shingle, percent, slice_texts in ((3, 85, 1500), (5, 80, 40)):
        monkeypatch.setattr(module, "SLICE_TEXTS", slice_texts)
        monkeypatch.setattr(module, "SLICE_SIGNATURES", slice_texts)
        got = near_copies(docs, shingle, percent).collect()
        assert sorted(tuple(r) for r in got) == plain(rows, shingle, percent)


def test_texts_that_only_share_a_key_are_no_candidates(spark):
    """A chain of texts, each similar to the next by half, and one pair of near copies."""
    words = [f"w{k}" for k in range(70 * 60 + 240)]
    rows = [(k, " ".join(words[70 * k:70 * k + 240])) for k in range(60)]
    rows.append((99, rows[7][1] + " more"))
    texts = pa.record_batch({"doc_id": pa.array([i for i, _ in rows]), "text_key": pa.array([i for i, _ in rows]),
                             "text": pa.array([t for _, t in rows])})
    bands = module.band_count(0.8)
    signed = next(module._signatures(iter([texts]), 5, bands))
    keys = signed["bands"].to_pylist()
    assert sum(bool(set(a) & set(b)) for a, b in zip(keys[:59], keys[1:60])) > 10
    vertices = spark.createDataFrame(
        list(zip(signed["doc_id"].to_pylist(), keys, signed["signature"].to_pylist())),
        "set_key long, bands array<long>, signature binary")
    links = {tuple(sorted(r)) for r in module._candidates(vertices, 80, bands).filter("a <> b").collect()}
    assert links == {(7, 99)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 130)] + [(5, k) for k in range(200, 230)] + [(7, 7)]
    got = {r.vertex: r.root for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(101, 131)}, **{k: 5 for k in range(200, 230)}}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unrelated_small_sets_agree_by_chance_only():
    texts = pa.record_batch({"doc_id": pa.array(range(60)), "text_key": pa.array(range(60)),
                             "text": pa.array([f"only{k} shingle{k}" for k in range(60)])})
    bands = 75
    packs = next(module._signatures(iter([texts]), 5, bands))["signature"].to_pylist()
    bits = np.array([np.frombuffer(p, np.uint8) for p in packs]).reshape(60, module.BITS, -1)
    count = bands * module.ROWS
    equal = []
    for k in range(59):
        differ = np.unpackbits(np.bitwise_or.reduce(bits[k] ^ bits[k + 1], axis=0))[:count]
        equal.append(1 - differ.mean())
    assert max(abs(e - 0.5 ** module.BITS) for e in equal) < 0.1
