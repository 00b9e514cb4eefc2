"""Importance resampling: the documents most like a target text collection.

Runs of one to three words are hashed into a fixed number of buckets.  A
bucket's gain is the logarithm of how much more common it is in the target than
in the corpus; a document's weight is the sum of the gains of all its runs.
Gumbel noise, fixed by the document's id, turns "the highest weights" into a
random draw in which likely documents come up more often.

The draw is exact without sorting the corpus: random rows serve as pivots, one
pass counts what comes before, at and after each, and the range that holds the
last winner narrows until a pivot is that row.  Only the winners are then sorted
and ranked, spread over many tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import assign_keys

from .components import stored
from .words import ALNUM_FOLDED, Words, split_words, text_slices

#: Longest run of words that counts as a feature.
RUN_WORDS = 3
#: Longer words get their checksum one by one, shorter ones all at once.
SHORT_WORD = 32
#: Rows tried as pivots in one pass.
PIVOTS = 15


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
             seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features`` (runs of
    words, repeats counted), ``weight``, ``score`` (the weight with its noise,
    in thousandths) and ``rank`` (from 1, null if not drawn).

    Null and empty texts have no features and weigh 0.  Ties go to the smaller
    id, rows without one first; of repeated rows any may come first.  With an
    empty ``target`` rare runs count most.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(_bucket_counts(texts, buckets),
                         _bucket_counts(target.select(F.col(target_text).cast("string").alias("text")), buckets))
    measured = texts.select("doc_id", _weighed(gains)("text").alias("found")).select("doc_id", "found.*")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                     256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = stored(measured.withColumns({"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}),
                    "scores")
    able = scored.filter(F.col("n_words") >= min_words)
    last = _key_at(able, percent * able.count() // 100)
    drawn = F.lit(False) if last is None else (F.col("n_words") >= min_words) & (_order() <= _literal(last))
    ranked = assign_keys(scored.filter(drawn), [F.desc("score"), "doc_id", "row"], "rank", small_rows=0)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(
        scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


# ------------------------------------------------------------ features

def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight, in thousandths, with one more feature in every bucket."""
    s, t, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket: ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in text_slices(batch["text"]):
                total += np.bincount(_features(split_words(part, ALNUM_FOLDED), buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at, pa.int64()), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def _weighed(gains: np.ndarray):
    """A function of texts: their numbers of words and features, and their weight."""
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, 3), np.int64)]
        for _, part in text_slices(texts):
            words = split_words(part, ALNUM_FOLDED)
            text, bucket = _features(words, len(gains))
            total = np.append(0, np.cumsum(gains[bucket]))
            ends = np.searchsorted(text, np.arange(len(words.counts) + 1))
            parts.append(np.column_stack([words.counts, np.diff(ends), np.diff(total[ends])]))
        found = np.concatenate(parts).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], ["n_words", "n_features", "weight"])

    return weigh


def _features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every run of up to three words, in the order of texts."""
    sizes, text_of = words.end - words.start, words.text_of
    single = _checksums(words)
    # Each run's checksum follows from those of its parts, joined by a space.
    spaced = _joined(np.full(len(single), zlib.crc32(b" "), np.uint32), single, sizes)
    runs, texts, sums = single, [text_of], [single]
    for n in range(1, RUN_WORDS):
        runs = _joined(runs[:-1], spaced[n:], sizes[n:] + 1)
        inside = text_of[n:] == text_of[:-n]
        texts.append(text_of[n:][inside])
        sums.append(runs[inside])
    text, found = np.concatenate(texts), np.concatenate(sums) % np.uint32(buckets)
    order = np.argsort(text, kind="stable")
    return text[order], found[order].astype(np.int64)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of single bytes, and what 1, 2, 4, ... further bytes make of each byte of a checksum."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, np.uint32(0xEDB88320) ^ (step >> 1), step >> 1)
    shifts = np.empty((31, 4, 256), np.uint32)
    for k in range(4):
        value = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
        shifts[0, k] = step[value & 255] ^ (value >> 8)
    for power in range(1, 31):
        shifts[power] = _shifted(shifts[power - 1], shifts[power - 1])
    return step, shifts


def _shifted(sums: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return shift[0][sums & 255] ^ shift[1][(sums >> 8) & 255] ^ shift[2][(sums >> 16) & 255] ^ shift[3][sums >> 24]


_STEP, _SHIFTS = _tables()


def _joined(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts put together, from those of both parts and the length of the second."""
    left = left.copy()
    for power in range(int(right_bytes.max(initial=0)).bit_length()):
        at = np.flatnonzero((right_bytes >> power) & 1)
        left[at] = _shifted(left[at], _SHIFTS[power])
    return left ^ right


def _checksums(words: Words) -> np.ndarray:
    """The CRC-32 of every word, A-Z read as a-z."""
    upper = (words.data >= 65) & (words.data <= 90)
    data = np.where(upper, words.data + 32, words.data).astype(np.uint8)
    sizes = words.end - words.start
    sums = np.full(len(sizes), 0xFFFFFFFF, np.uint32)
    at = np.flatnonzero(sizes <= SHORT_WORD)
    for k in range(SHORT_WORD):
        at = at[sizes[at] > k]
        sums[at] = _STEP[(sums[at] ^ data[words.start[at] + k]) & 255] ^ (sums[at] >> 8)
    sums = ~sums
    for k in np.flatnonzero(sizes > SHORT_WORD):
        sums[k] = zlib.crc32(data[words.start[k]:words.end[k]])
    return sums


# ------------------------------------------------------------ selection

def _order() -> Column:
    """The place of a row in the draw: high scores first, then small ids; no two rows share it."""
    return F.struct((-F.col("score")).alias("score"), F.col("doc_id"), F.col("row"))


def _literal(key: tuple) -> Column:
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(("score", "doc_id", "row"), key)])


def _key_at(rows: DataFrame, k: int) -> tuple | None:
    """The ``k``-th key in the order of the draw (None for 0), by quickselect over all rows.

    A round picks random rows between the bounds as pivots and counts exactly
    how many rows come before each; few counts and keys reach the driver.
    """
    if k == 0:
        return None
    low = high = None
    round_no = 0
    while True:
        between = rows
        for bound, inside in ((low, lambda b: _order() > _literal(b)), (high, lambda b: _order() < _literal(b))):
            between = between if bound is None else between.filter(inside(bound))
        chosen = between.orderBy(F.xxhash64(F.lit(round_no), "row")).limit(PIVOTS).select(_order().alias("key")).collect()
        pivots = [tuple(r.key) for r in chosen]
        counts = rows.agg(*[F.count_if(_order() <= _literal(p)) for p in pivots]).first()
        for upto, pivot in sorted(zip(counts, pivots)):
            if upto == k:
                return pivot
            if upto < k:
                low = pivot
            else:
                high = pivot
                break
        round_no += 1
