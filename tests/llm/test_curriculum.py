"""Source mixing: targets by repeated sharing, words taken near them, and the order in time."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from starwright.llm import curriculum as module
from starwright.llm.curriculum import schedule_documents, training_order


def shared(sizes, weights, most=3):
    """Share all words by weight; hand what exceeds a limit to the others, until nothing does."""
    held, total = {}, sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        rest = total - sum(held.values())
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return held | share
        held |= {s: most * sizes[s] for s in over}


def test_targets_and_words_taken(spark, monkeypatch):
    monkeypatch.setattr(module, "SLOT_ROWS", 300)
    rng = random.Random(4)
    names = ["b", "B", "é", "a", None, "", "tiny", "zz"]
    odds = [1, 30, 4, 9, 3, 2, 0.1, 5]
    rows = [(k, " ".join(["w"] * rng.randrange(0, 60)) if k % 50 else None, rng.choices(names, odds)[0], k)
            for k in range(3000)]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    got = schedule_documents(docs, carry=["target"]).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.due)
        targets[r.source] = r.target
        assert len(r.due) <= 3 and all(0 <= t <= 1 for t in r.due) and r.carried.target == r.doc_id
    assert sum(sizes.values()) == sum(len(re.findall(r"\S+", t or "")) for _, t, _, _ in rows)
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = shared(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    for source in sizes:
        assert abs(targets[source] - want[source]) < 1e-6 * max(1, want[source])
        assert abs(taken[source] - want[source]) <= 60
    again = schedule_documents(docs.repartition(7), carry=["target"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_order_follows_the_schedule(spark):
    rows = [(k, "a b c d", "up" if k % 2 else "down", "x") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, due string")
    mixed = training_order(schedule_documents(docs, ((2.0, 0.0), (0.0, 2.0)), carry=["source"])).collect()
    assert [r.due for r in mixed] == sorted(r.due for r in mixed)
    early = [r.source for r in mixed if r.due < 0.5]
    assert abs(early.count("down") / len(early) - 0.75) < 0.02


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert schedule_documents(docs).count() == 0
