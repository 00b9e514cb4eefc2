"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import re

from starwright.llm import repeats
from starwright.llm.repeats import remove_repeats

from .odd_texts import made_up_texts


def plain(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - window + 1):
            key = tuple(w[p:p + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < i:
                gone |= set(range(p, p + window))
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone), gone))
    return out


def test_equals_plain_search(spark, monkeypatch):
    rows = made_up_texts()
    rows += [(rows[9][0], rows[9][1]), (rows[10][0], "another text under a used id")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows],
                                 "doc_id long, text string, chunk string, part int")
    for chunk_bytes, window, anchor in ((8 << 20, 13, 5), (2000, 13, 5), (2000, 4, 4), (3000, 6, 1)):
        monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
        got = remove_repeats(docs, window, anchor).collect()
        spans = {(r.doc_id, r.n_words, r.n_removed, r.kept_text,
                  frozenset(w for s in r.repeats for w in range(s["first"], s["last"] + 1))) for r in got}
        want = plain(rows, window)
        assert len(got) == len(want)
        assert spans == {(*w[:4], frozenset(w[4])) for w in want}


def test_neighbouring_texts_with_one_anchor(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    docs = spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (2, 13)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
