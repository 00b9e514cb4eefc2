"""Removal of passages that repeat across documents.

Seed and extend: a passage of ``window`` words that two documents share has the
same *anchor* in both: the smallest hash among its runs of ``anchor`` words.
Documents meet on their anchors first; only round anchors that occur more than
once are the passages themselves compared, window by window to the left and
right, and windows that follow each other merge into maximal repeats.

Documents are dealt into chunks, and a chunk sends each distinct anchor or
window once, packed by the part of the hash range it falls in.  So a passage
that a third of all documents hold costs one entry per chunk, not one per
document, and no pair of documents is ever written out.  A chunk gets back
only the hashes that matter to it.  At any size a chunk sends at most one row
per part and never more rows than it has anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACED, Words, mix, packed, split_words, text_slices, unpacked

#: Bytes of text in a chunk; also bounds what one part of the hash range gathers.
CHUNK_BYTES = 8 << 20

_SENT = "part int, chunk int, keys binary, ids binary, again binary"
_RETURNED = "chunk int, keys binary, ids binary"


def remove_repeats(docs: DataFrame, window: int = 13, anchor: int = 5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window whose words also occur in a document with a smaller id.

    Words are runs without white space, compared as written; windows are
    judged on the input, not on what is left.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined
    by one space) and ``repeats``, the removed stretches as word indexes
    ``[first, last]``.

    Null and empty texts have no words.  Texts shorter than a window keep all.
    Rows that share an id are judged alike and don't remove each other.  Rows
    whose id is null are left out, as ids decide what stays.  Other columns
    are ignored.

    Windows are compared by a 64-bit hash: over a million million windows,
    fewer than one in ten million is expected to be taken for another.
    """
    if not 0 < anchor <= window:
        raise ValueError("an anchor has between 1 and `window` words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text")).filter("doc_id IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1
    # Every pass reads this one exchange, so texts are shuffled once.
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")) \
        .repartition("chunk")

    def seeds(table: pa.Table) -> pa.Table:
        found = []
        for _, _, words in _sorted_slices(table):
            at, anchors = _anchored(words, window, anchor)
            if len(anchors):
                # Neighbours with one anchor count once, but never across two texts.
                begins = np.diff(anchors, prepend=~anchors[:1]) != 0
                begins |= np.diff(words.text_of[at], prepend=-1) != 0
                found.append(anchors[begins])
        keys = np.concatenate(found) if found else np.empty(0, np.uint64)
        return _send(table, keys, np.zeros(len(keys), np.int64), chunks, repeats_within=True)

    def extend(table: pa.Table, known: pa.Table) -> pa.Table:
        seeded = np.sort(unpacked(known["keys"], np.uint64)[0])
        keys, ids = [], []
        for own, _, words in _sorted_slices(table):
            at, anchors = _anchored(words, window, anchor)
            hit = _among(anchors, seeded)
            keys.append(words.windows(window)[1][hit])
            ids.append(own[words.text_of[at[hit]]])
        return _send(table, np.concatenate(keys or [np.empty(0, np.uint64)]),
                     np.concatenate(ids or [np.empty(0, np.int64)]), chunks)

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, firsts = unpacked(known["keys"], np.uint64)[0], unpacked(known["ids"], np.int64)[0]
        order = np.argsort(keys)
        return pa.Table.from_batches(
            [_kept(own, words, window, keys[order], firsts[order])
             for own, _, words in _sorted_slices(table)], _KEPT)

    seeded = dealt.groupBy("chunk").applyInArrow(seeds, _SENT) \
        .groupBy("part").applyInArrow(_shared, _RETURNED)
    matched = dealt.groupBy("chunk").cogroup(seeded.groupBy("chunk")).applyInArrow(extend, _SENT) \
        .groupBy("part").applyInArrow(_shared, _RETURNED)
    return dealt.groupBy("chunk").cogroup(matched.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string, "
                "repeats array<struct<first:long,last:long>>")


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("kept_text", pa.string()),
                   ("repeats", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])


def _sorted_slices(table: pa.Table):
    """(ids, index, words) of slices of a chunk's texts, by ascending id."""
    if table.num_rows:
        table = table.select(["doc_id", "text"]).sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        for at, texts in text_slices(table["text"]):
            yield ids[at:at + len(texts)], at, split_words(texts, SPACED)


def _anchored(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window."""
    at, _ = words.windows(window)
    runs = np.zeros(len(words.hash), np.uint64)
    begins, hashed = words.windows(anchor)
    runs[begins] = hashed
    least, width, reach = runs, 1, window - anchor + 1
    while width < reach:  # the least of `reach` neighbours, by doubling
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return at, mix(least[at]) if len(at) else np.empty(0, np.uint64)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _send(table: pa.Table, keys: np.ndarray, ids: np.ndarray, parts: int,
          repeats_within: bool = False) -> pa.Table:
    """One entry per distinct key with its smallest id, packed by part of the hash range.

    ``again`` marks keys that this chunk holds under several ids (or, with
    ``repeats_within``, several times).  ``ids`` ascend.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    ends = np.append(begins[1:], len(keys))[:len(begins)] - 1
    first, last = order[begins], order[ends]
    again = first != last if repeats_within else ids[first] != ids[last]
    # Entries of a part stay in the order of their ids, which then compress well.
    by_text = np.argsort(first)
    first, again = first[by_text], again[by_text]
    part = (keys[first] % np.uint64(parts)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    first, again, part = first[by_part], again[by_part], part[by_part]
    used, cuts = np.unique(part, return_index=True)
    cuts = np.append(cuts, len(part))
    chunk = table["chunk"][0].as_py() if table.num_rows else 0
    return pa.table({"part": pa.array(used, pa.int32()),
                     "chunk": pa.array(np.full(len(used), chunk), pa.int32()),
                     "keys": packed(keys[first], cuts), "ids": packed(ids[first], cuts),
                     "again": packed(again, cuts)})


def _shared(table: pa.Table) -> pa.Table:
    """Give each chunk those of its keys that another text holds too, with the smallest id of all."""
    keys, counts = unpacked(table["keys"], np.uint64)
    ids, again = unpacked(table["ids"], np.int64)[0], unpacked(table["again"], bool)[0]
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]))
    sizes = np.diff(np.append(begins, len(keys)))
    least, several = np.empty_like(ids), np.empty(len(keys), bool)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], begins), sizes)
    several[order] = np.repeat(sizes > 1, sizes)
    # Seeds carry no ids: there all are equal, and every shared key returns.
    useful = again | (several & ((least < ids) | (ids == 0)))
    owner = np.repeat(np.arange(len(counts)), counts)[useful]
    cuts = np.searchsorted(owner, np.arange(len(counts) + 1))
    return pa.table({"chunk": table["chunk"].combine_chunks(), "keys": packed(keys[useful], cuts),
                     "ids": packed(least[useful], cuts)})


def _kept(own: np.ndarray, words: Words, window: int, keys: np.ndarray,
          firsts: np.ndarray) -> pa.RecordBatch:
    """What is left of a slice of texts without the windows that occur under a smaller id."""
    at, hashed = words.windows(window)
    n = len(words.hash)
    change = np.zeros(n + 1, np.int64)
    if len(keys) and len(at):
        place = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
        hit = at[(keys[place] == hashed) & (firsts[place] < own[words.text_of[at]])]
        change[hit] += 1
        change[hit + window] -= 1
    gone = np.cumsum(change)[:n] > 0
    text_of = words.text_of
    removed = np.bincount(text_of[gone], minlength=len(own))

    # Kept words, each with one blank after it but the last of a text.
    start, end, owner = words.start[~gone], words.end[~gone], text_of[~gone]
    lengths = end - start + 1
    cover = np.zeros(len(words.data) + 1, np.int8)
    cover[start] += 1
    cover[end + 1] -= 1
    blanked = words.data.copy()
    blanked[end] = 32
    out = blanked[np.cumsum(cover[:-1], dtype=np.int8) > 0]
    ends = np.cumsum(lengths)
    last = np.flatnonzero(np.diff(owner, append=-1))
    out = np.delete(out, ends[last] - 1) if len(last) else out
    sizes = np.bincount(owner, weights=lengths, minlength=len(own)).astype(np.int64)
    sizes -= sizes > 0
    kept = pa.Array.from_buffers(pa.string(), len(own), [
        None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(out)])

    # Stretches never cross texts, as no window does, but may touch at a border.
    edge = np.zeros(n + 1, bool)
    edge[words.first] = True
    begins = np.flatnonzero(gone & (edge[:n] | ~np.append(False, gone[:-1])[:n]))
    finish = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)[:n]))
    spans = pa.StructArray.from_arrays(
        [pa.array(x - words.first[text_of[x]], pa.int64()) for x in (begins, finish)],
        ["first", "last"])
    repeats = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(begins, words.first), pa.int32()), spans)
    return pa.record_batch([pa.array(own), pa.array(words.counts, pa.int64()),
                            pa.array(removed, pa.int64()), kept, repeats], schema=_KEPT)
