"""Importance resampling against a plain version of the same draw."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa

from starwright.llm import resampling as module
from starwright.llm.resampling import resample
from starwright.llm.words import ALNUM_FOLDED, split_words

from .odd_texts import made_up_texts


def features_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[p:p + n]) for n in (1, 2, 3) for p in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def plain(rows, target, percent, min_words, buckets, seed):
    docs = [(i, *features_of(t)) for i, t in rows]
    s, t = (Counter(x % buckets for f in part for x in f) for part in
            ([f for *_, f in docs], [features_of(x)[1] for x in target]))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)]
    scored = []
    for i, n, f in docs:
        weight = sum(gain[x % buckets] for x in f)
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = able[:percent * len(able) // 100]
    for r in scored:
        yield r[0], r[2], r[3], r[4], r in drawn
    yield [r[4] for r in drawn]


def test_equals_plain_draw(spark, monkeypatch):
    rng = random.Random(2)
    rows = made_up_texts(seed=11, n=200) + [(None, "no id but " + "many words " * 20), (5001, "A" * 70 + " b " + "é" * 40)]
    target = [None, "", "the dog of the sky", " ".join(rng.choice(["run", "über", "x1"]) for _ in range(90))]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, weight int, row int, rank int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(module, "PIVOTS", 3)
    for percent, min_words, buckets in ((5, 20, 10_000), (40, 1, 50), (0, 20, 50), (100, 5, 50)):
        *expected, best = plain(rows, target, percent, min_words, buckets, 42)
        got = resample(docs, goal, percent, min_words, buckets).collect()
        assert sorted((*r[:4], r.rank is not None) for r in got if r.doc_id is not None) == \
            sorted(r for r in expected if r[0] is not None)
        ranked = sorted((r for r in got if r.rank), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(best) + 1)) and [r.score for r in ranked] == best


def test_repeated_rows_share_places(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 50 + [(2, "four five six")] * 50, "doc_id long, text string")
    got = resample(docs, docs.limit(0).select("text"), percent=30, min_words=1).collect()
    assert len(got) == 100 and sorted(r.rank for r in got if r.rank) == list(range(1, 31))


def test_checksums_of_runs():
    texts = ["Ab c" + "d" * 300 + " é 9", "", "x", None]
    words = split_words(pa.array(texts), ALNUM_FOLDED)
    text, bucket = module._features(words, 1 << 31)
    for k, t in enumerate(texts):
        assert sorted(bucket[text == k]) == sorted(np.array(features_of(t)[1], np.int64) % (1 << 31))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
