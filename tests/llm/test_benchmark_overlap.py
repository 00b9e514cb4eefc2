"""Benchmark windows against a plain search."""

from __future__ import annotations

import random
import re

from starwright.llm import benchmark_overlap as module
from starwright.llm.benchmark_overlap import find_overlap

from .odd_texts import made_up_texts


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(rows, items, window):
    windows = {}
    for item, text in items:
        w = words_of(text)
        size = min(window, len(w))
        for p in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[p:p + size]), set()).add(item)
    for i, text in rows:
        w, hit, met = words_of(text), set(), set()
        for size in {len(k) for k in windows}:
            for p in range(len(w) - size + 1):
                if own := windows.get(tuple(w[p:p + size])):
                    hit |= set(range(p, p + size))
                    met |= own
        yield i, len(w), frozenset(hit), tuple(sorted(x for x in met if x is not None))


def test_equals_plain_search(spark, monkeypatch):
    rows = made_up_texts(seed=11)
    rng = random.Random(1)
    prose = [t for _, t in rows if t and len(t.split()) > 12]
    items = []
    for k in range(12):
        w = rng.choice(prose).split()
        p = rng.randrange(len(w) - 8)
        items.append((k * 7 % 50 - 3, " ".join(w[p:p + rng.randrange(4, 30)]).upper()))
    items += [(90, "sky"), (91, "the -- of"), (92, None), (93, "..."), (94, ""), (None, prose[0][:90]), items[0]]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, items int, hits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes, window in ((4 << 20, 10), (300, 10), (4 << 20, 4)):
        monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
        got = [(r.doc_id, r.n_words, frozenset(w for s in r.hits for w in range(s["first"], s["last"] + 1)),
                tuple(r["items"])) for r in find_overlap(docs, bench, window).collect()]
        assert sorted(got, key=str) == sorted(plain(rows, items, window), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_overlap(docs, none).collect()[0].hits == []
    assert find_overlap(docs.limit(0), none).count() == 0
