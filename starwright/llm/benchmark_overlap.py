"""Finding benchmark passages inside documents, by a prefix-filtered set join.

Every benchmark item is a set of windows of ``window`` consecutive words (an
item of fewer words is one window).  A window seen as a set of short shingles
can only lie in a text that holds all of them, so its rarest shingle is enough
to look for: the prefix of the join.

1. Count, over all documents, how often each shingle of the benchmark occurs.
2. Per window, keep the rarest shingle and its place in the window.
3. Meet the documents on these shingles alone.  The place says where the
   window must begin, which has to lie inside the text with enough words left;
   what passes is compared over the whole window.

The benchmark is taken in blocks of bounded size, each sent to all executors
in turn, so that its own growth needs more passes instead of more memory.
Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALNUM_FOLDED, Words, split_words, text_slices

#: Bytes of benchmark text that are sent to the executors at once.
BLOCK_BYTES = 4 << 20
#: Words of a shingle; shorter windows are one shingle.
SHINGLE = 3


@dataclass
class Windows:
    """The distinct windows of one length in a block of benchmark items.

    ``items[cuts[w]:cuts[w + 1]]`` are the items (by row) that window ``w``
    belongs to; ``prefix`` and ``offset`` are set once shingles are counted.
    """

    length: int
    hashes: np.ndarray
    items: np.ndarray
    cuts: np.ndarray
    shingles: np.ndarray
    prefix: np.ndarray | None = None
    offset: np.ndarray | None = None

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.length)


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, A-Z read as
    a-z.  Returns one row per input row: ``doc_id``, ``n_words``, ``hits``
    (stretches of marked words as ``[first, last]``) and ``items`` (the items
    with an occurring window, ascending; items without an id mark words but
    are not listed).

    Null texts have no words, on either side; items without words match
    nothing.  Repeated rows are judged alike.  Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"),
                             F.col(item_text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    found = texts.select("*", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<first:long,last:long>>").alias("hits"),
                         F.array().cast("array<long>").alias("items"))
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        names, groups = some["item"].combine_chunks(), _windows(some["text"], window)
        _choose_prefixes(texts, groups)
        sent = docs.sparkSession.sparkContext.broadcast((names, groups))
        found = found.mapInArrow(
            lambda batches, sent=sent: _marked(batches, *sent.value), found.schema)
    return found.drop("text")


def _windows(texts: pa.ChunkedArray, window: int) -> list[Windows]:
    """All windows of the items, grouped by length."""
    found: dict[int, list] = {}
    for row, slice_ in text_slices(texts):
        words = split_words(slice_, ALNUM_FOLDED)
        for length in np.unique(np.minimum(words.counts, window)):
            if length:
                at, hashed = words.windows(int(length))
                own = words.text_of[at]
                right = np.minimum(words.counts, window)[own] == length
                step = min(SHINGLE, int(length))
                _, runs = _aligned(words, step)
                shingles = runs[at[right][:, None] + np.arange(length - step + 1)]
                found.setdefault(int(length), []).append((hashed[right], own[right] + row, shingles))
    groups = []
    for length, parts in found.items():
        hashed, own, shingles = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((own, hashed))
        hashed, own = hashed[order], own[order]
        begins = np.flatnonzero(np.diff(hashed, prepend=~hashed[:1]))
        groups.append(Windows(length, hashed[begins], own, np.append(begins, len(hashed)),
                              shingles[order][begins]))
    return groups


def _aligned(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the runs of ``size`` words, and their hashes by first word."""
    at, hashed = words.windows(size)
    by_word = np.zeros(len(words.hash), np.uint64)
    by_word[at] = hashed
    return at, by_word


def _choose_prefixes(texts: DataFrame, groups: list[Windows]) -> None:
    """Find each window's shingle that is rarest in all documents."""
    wanted = {s: np.unique(np.concatenate([g.shingles.ravel() for g in groups if g.shingle == s]))
              for s in {g.shingle for g in groups}}
    if not wanted:
        return

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {s: np.zeros(len(known), np.int64) for s, known in wanted.items()}
        filters = {s: _Filter(known) for s, known in wanted.items()}
        for batch in batches:
            for _, slice_ in text_slices(batch["text"]):
                words = split_words(slice_, ALNUM_FOLDED)
                for s, known in wanted.items():
                    _, hashed = words.windows(s)
                    _, place = filters[s].find(hashed)
                    totals[s] += np.bincount(place, minlength=len(known))
        for s, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"size": pa.array(np.full(len(seen), s), pa.int32()),
                                   "place": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})

    # At most one row per distinct shingle of the block reaches the driver.
    counted = texts.select("text").mapInArrow(count, "size int, place int, n long") \
        .groupBy("size", "place").agg(F.sum("n").alias("n")).toArrow()
    sizes, places, n = (counted[c].to_numpy() for c in ("size", "place", "n"))
    for group in groups:
        known, own = wanted[group.shingle], sizes == group.shingle
        total = np.zeros(len(known), np.int64)
        total[places[own]] = n[own]
        group.offset = np.argmin(total[np.searchsorted(known, group.shingles)], axis=1)
        group.prefix = group.shingles[np.arange(len(group.offset)), group.offset]


class _Filter:
    """Looks up many hashes in a small sorted set; a bit table settles most of them."""

    def __init__(self, known: np.ndarray):
        self.known = known
        self.table = np.zeros(1 << 20, bool)
        self.table[known >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that are in the set, and their places in it."""
        maybe = np.flatnonzero(self.table[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        right = self.known[place] == hashes[maybe]
        return maybe[right], place[right]


class _Prober:
    """Finds the windows of one length in documents through their prefixes."""

    def __init__(self, group: Windows):
        self.group = group
        pairs = np.unique(np.rec.fromarrays([group.prefix, group.offset]))
        self.offsets = pairs["f1"]
        known, begins = np.unique(pairs["f0"], return_index=True)
        self.filter, self.cuts = _Filter(known), np.append(begins, len(pairs))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word, and number of the window, of every occurrence."""
        at, hashed = words.windows(self.group.shingle)
        met, place = self.filter.find(hashed)
        fan = np.diff(self.cuts)[place]
        index = np.arange(fan.sum()) + np.repeat(self.cuts[place] - np.append(0, np.cumsum(fan))[:-1], fan)
        begin = np.unique(np.repeat(at[met], fan) - self.offsets[index])
        if not len(begin):
            return begin, begin
        starts, whole = words.windows(self.group.length)
        if not len(starts):
            return starts, starts
        spot = np.minimum(np.searchsorted(starts, begin), len(starts) - 1)
        spot = spot[starts[spot] == begin]  # the text has enough words there
        known = self.group.hashes
        number = np.minimum(np.searchsorted(known, whole[spot]), len(known) - 1)
        right = known[number] == whole[spot]
        return starts[spot[right]], number[right]


def _marked(batches: Iterator[pa.RecordBatch], names: pa.Array,
            groups: list[Windows]) -> Iterator[pa.RecordBatch]:
    probers = [_Prober(group) for group in groups]
    for batch in batches:
        for at, texts in text_slices(batch["text"]):
            words = split_words(texts, ALNUM_FOLDED)
            before = batch.slice(at, len(texts))
            spans = pa.array(before["hits"]).flatten()
            earlier = np.repeat(words.first[:-1], before["hits"].value_lengths().to_numpy())
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, earlier + spans.field("first").to_numpy(), 1)
            np.add.at(change, earlier + spans.field("last").to_numpy() + 1, -1)
            owners = [np.repeat(np.arange(len(texts)), before["items"].value_lengths().to_numpy())]
            found = [before["items"].flatten()]
            for prober in probers:
                begin, number = prober.occurrences(words)
                change[begin] += 1
                change[begin + prober.group.length] -= 1
                # A window met again in one text names the same items.
                pairs = np.unique(np.stack([words.text_of[begin], number]), axis=1)
                own, number = pairs[0], pairs[1]
                cuts = prober.group.cuts
                fan = np.diff(cuts)[number]
                index = np.arange(fan.sum()) + np.repeat(cuts[number] - np.append(0, np.cumsum(fan))[:-1], fan)
                owners.append(np.repeat(own, fan))
                found.append(names.take(pa.array(prober.group.items[index])))
            yield pa.record_batch([before["doc_id"], texts, pa.array(words.counts, pa.int64()),
                                   _stretches(words, np.cumsum(change)[:-1] > 0),
                                   _lists(np.concatenate(owners), pa.concat_arrays(found), len(texts))],
                                  ["doc_id", "text", "n_words", "hits", "items"])


def _stretches(words: Words, marked: np.ndarray) -> pa.Array:
    """Runs of marked words in each text, as ``[first, last]``."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[words.first] = True
    left, right = np.append(False, marked)[:-1], np.append(marked, False)[1:]
    begins = np.flatnonzero(marked & (edge[:-1] | ~left))
    ends = np.flatnonzero(marked & (edge[1:] | ~right))
    base = words.first[words.text_of[begins]]
    spans = pa.StructArray.from_arrays([pa.array(begins - base, pa.int64()), pa.array(ends - base, pa.int64())],
                                       ["first", "last"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first), pa.int32()), spans)


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """The distinct non-null values of each owner, ascending."""
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    pairs = np.unique(np.stack([owner[valid], values.drop_null().to_numpy()]).astype(np.int64), axis=1)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(n + 1)), pa.int32()),
                                    pa.array(pairs[1]))
