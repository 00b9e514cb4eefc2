"""Near-duplicate documents by b-bit MinHash.

1. Each document's set of word shingles gets ``bands * rows`` minima.  The rows
   of a band make one key; of every minimum only the low ``BITS`` bits are
   kept, packed into a short signature.
2. Documents with equal sets become one vertex.  The signatures of vertices that
   share a band key are compared by counting equal bits, corrected for the bits
   that agree by chance.  Pairs that come near the threshold are candidates.  So
   texts that only happen to share a band key don't join groups of candidates,
   however large the corpus.
3. Inside each connected group of candidates, pairs are confirmed on their full
   sets, again if their signatures come near the threshold.
4. The confirmed links make the final components.

Neither comparison looks at pairs that are known to be connected already, so a
group of n copies gives about n links, not n * n.  Keys and groups with many
members are cut into slices, and every two slices meet on their own, which bounds
the memory of a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, stored
from .words import SPACED_FOLDED, mix, split_words, text_slices

#: Low bits kept of each minimum; unrelated minima agree in them once in 2**BITS.
BITS = 2
#: Rows of a band: more rows bring fewer unrelated candidates, but need more bands.
ROWS = 8
#: Chance that a pair just at the threshold shares no band key.
MISS = 1e-5
#: Standard errors that an estimate may lie below the threshold and still be confirmed.
SLACK = 5.0
#: A slice of a candidate group has about so many texts and shingles at most.
SLICE_TEXTS, SLICE_SHINGLES = 500, 500_000
#: A slice of a band key has about so many signatures at most.
SLICE_SIGNATURES = 5000


def band_count(similarity: float) -> int:
    """Bands needed so that a pair of this similarity is missed with probability ``MISS``."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity lies in (0, 1]")
    return 1 if similarity == 1 else math.ceil(math.log(MISS) / math.log1p(-similarity ** ROWS))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    The sets hold runs of ``shingle`` words (runs without white space, A-Z read
    as a-z).  Returns one row per input row: ``doc_id``, ``n_shingles`` (size
    of its set), ``component_id`` (the smallest id reachable over links, its
    own included) and ``kept`` (whether that is its own).

    A text of fewer words is one shingle.  Texts without words, and nulls, are
    linked with nothing.  Rows that repeat an id are linked by their texts like
    any others, and all are kept or none.  Rows whose id is null are left out,
    as components are named by ids.  Other columns are ignored.
    """
    bands = band_count(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text")) \
        .filter("doc_id IS NOT NULL").withColumn("text_key", F.xxhash64("text"))
    signed = stored(texts.mapInArrow(
        lambda batches: _signatures(batches, shingle, bands),
        "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, "
        "signature binary"), "signatures")
    vertices = stored(
        signed.filter("n_shingles > 0").groupBy("set_key").agg(
            F.min_by(F.struct("doc_id", "text_key", "n_shingles", "bands", "signature"),
                     F.struct("doc_id", "text_key")).alias("one"))
        .select("set_key", "one.*"), "vertices")

    candidates = connected_components(_candidates(vertices, percent, bands))
    links = _confirmed(texts, vertices, candidates, shingle, percent, bands)
    linked = connected_components(links)

    rooted = signed.join(linked, signed.set_key == linked.vertex, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("root"))
    names = stored(rooted.filter("root IS NOT NULL").groupBy("root")
                   .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "components")
    return rooted.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _candidates(vertices: DataFrame, percent: int, bands: int) -> DataFrame:
    """Links between vertices that share a band key and have similar signatures, enough to connect them."""
    keyed = vertices.select("set_key", F.explode("bands").alias("band"))
    shared = stored(keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select(
        "band", F.ceil(F.col("n") / SLICE_SIGNATURES).cast("int").alias("slices")), "shared")
    # Signatures are sent to shared keys only, each slice of a crowded key on its own.
    met = stored(keyed.join(shared, "band").groupBy("set_key").agg(
        F.collect_list(F.struct("band", "slices")).alias("met")), "met")
    own = F.pmod(F.xxhash64("set_key"), F.col("slices")).cast("int")
    # Two slices that meet are compared within themselves as well.
    others = F.when(F.col("slices") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), F.col("slice")))
    return vertices.select("set_key", "signature").join(met, "set_key") \
        .select("set_key", "signature", F.inline("met")) \
        .withColumn("slice", own).withColumn("other", F.explode(others)) \
        .groupBy("band", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high")) \
        .agg(F.collect_list("set_key").alias("keys"), F.collect_list("signature").alias("signatures")) \
        .select("keys", "signatures") \
        .mapInArrow(lambda batches: _alike(batches, percent, bands * ROWS), "a long, b long")


def _confirmed(texts: DataFrame, vertices: DataFrame, candidates: DataFrame, shingle: int,
               percent: int, bands: int) -> DataFrame:
    """Links between vertices of one candidate group, enough of them to connect what is similar."""
    grouped = candidates.unionByName(
        candidates.select(F.col("root").alias("vertex"), "root").distinct())
    members = stored(vertices.join(grouped, vertices.set_key == grouped.vertex)
                     .select("root", "set_key", "doc_id", "text_key", "n_shingles", "signature"),
                     "members")
    slices = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / SLICE_TEXTS), F.ceil(F.sum("n_shingles") / SLICE_SHINGLES))
        .cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("set_key"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    tiles = members.join(slices, "root").withColumn("slice", own).withColumn("other", other) \
        .withColumn("low", F.least("slice", "other")).withColumn("high", F.greatest("slice", "other"))
    return tiles.join(texts, ["doc_id", "text_key"]) \
        .select("root", "low", "high", "slice", "set_key", "signature", "text") \
        .groupBy("root", "low", "high").applyInArrow(
            lambda table: _links(table, shingle, percent, bands * ROWS), "a long, b long")


def _sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, some in text_slices(texts):
        words = split_words(some, SPACED_FOLDED)
        at, hashed = words.windows(shingle)
        cuts = np.searchsorted(at, words.first)
        for t, n in enumerate(words.counts):
            if n >= shingle:
                yield np.unique(hashed[cuts[t]:cuts[t + 1]])
            elif n:
                whole = words.hash[words.first[t]:words.first[t + 1]]
                weights = np.arange(1, 2 * n, 2, dtype=np.uint64)
                yield mix(np.array([np.sum(mix(whole) * weights) + np.uint64(n)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def _minima(shingles: np.ndarray, factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (factor[:, None] * short[at:at + 4096] + shift[:, None]).min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, bands: int) -> Iterator[pa.RecordBatch]:
    count = bands * ROWS
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    factor, shift = (seeds >> np.uint64(32)).astype(np.uint32).reshape(2, count)
    factor |= np.uint32(1)
    weights = mix(np.arange(1000, 1000 + ROWS, dtype=np.uint64)) | np.uint64(1)
    number = mix(np.arange(5000, 5000 + bands, dtype=np.uint64))
    pad = -count % 64
    for batch in batches:
        sizes, names, keys, packs = [], [], [], []
        for own in _sets(batch["text"], shingle):
            sizes.append(len(own))
            names.append(np.bitwise_xor.reduce(mix(own * np.uint64(3))) if len(own) else np.uint64(0))
            if not len(own):
                keys.append([])
                packs.append(b"")
                continue
            least = _minima(own, factor, shift)
            banded = (least.reshape(bands, ROWS).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
            keys.append(mix(banded ^ number).view(np.int64))
            # The low bits of a minimum follow from those of the shingle; mixed, they follow from all its bits.
            low = np.pad(mix(least.astype(np.uint64)), (0, pad))
            packs.append(b"".join(np.packbits((low >> np.uint64(b)) & np.uint64(1) != 0).tobytes()
                                  for b in range(BITS)))
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "text_key": batch["text_key"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_key": pa.array(np.array(names, np.uint64).view(np.int64)),
            "bands": pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)),
                pa.array(np.concatenate(keys or [[]]).astype(np.int64))),
            "signature": pa.array(packs, pa.binary())})


def _near(one: np.ndarray, others: np.ndarray, percent: int, count: int) -> np.ndarray:
    """Which signatures agree about as often as those of texts at the threshold, or more often."""
    similarity, chance = percent / 100, 0.5 ** BITS
    agreed = similarity + (1 - similarity) * chance
    slack = SLACK * math.sqrt(agreed * (1 - agreed) / count) / (1 - chance)
    differ = np.bitwise_or.reduce(others ^ one, axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / count
    return (equal - chance) / (1 - chance) >= similarity - slack


def _connect(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect similar ones of ``n`` members.

    ``similar`` gets a member and later ones not yet connected with it, and
    returns those of them that are similar.
    """
    component, found = np.arange(n), []
    for row in range(n - 1):
        later = np.flatnonzero(component[row + 1:] != component[row]) + row + 1
        near = similar(row, later) if len(later) else later
        if len(near):
            joined, example = np.unique(component[near], return_index=True)
            found += [(row, near[e]) for e in example]
            component[np.isin(component, joined)] = component[row]
    return found


def _alike(batches: Iterator[pa.RecordBatch], percent: int, count: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar signatures of each row's list."""
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy()
        signatures = np.frombuffer(b"".join(batch["signatures"].flatten().to_pylist()), np.uint64) \
            .reshape(len(keys), BITS, -1)
        sizes = batch["keys"].value_lengths().to_numpy().astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        first = np.repeat(begins, sizes)
        # Mostly all are similar to the first of their list, or there are only two.
        near = _near(signatures[first], signatures, percent, count)
        open_lists = np.flatnonzero((np.add.reduceat(near.astype(np.int64), begins) < sizes) & (sizes > 2)) \
            if len(sizes) else sizes
        near[first == np.arange(len(keys))] = False
        a, b = [keys[first[near]]], [keys[near]]
        for at in open_lists:
            some = slice(begins[at], begins[at] + sizes[at])
            own = signatures[some]
            found = _connect(len(own), lambda row, later: later[_near(own[row], own[later], percent, count)])
            pairs = keys[some][np.array(found, np.int64).reshape(-1, 2)]
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _links(table: pa.Table, shingle: int, percent: int, count: int) -> pa.Table:
    """Confirmed links that connect the similar texts of one slice, or across two."""
    keys = table["set_key"].to_numpy()
    _, once = np.unique(keys, return_index=True)  # a repeated row brings its text twice
    table, keys = table.take(pa.array(once)), keys[once]
    side = table["slice"].to_numpy()
    across = len(np.unique(side)) > 1
    if table["low"][0].as_py() != table["high"][0].as_py() and not across:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64) \
        .reshape(len(keys), BITS, -1)
    sets = list(_sets(table["text"], shingle))
    sizes = np.array([len(s) for s in sets])
    begins = np.append(0, np.cumsum(sizes))
    vocabulary, terms = np.unique(np.concatenate(sets), return_inverse=True)

    def similar(row: int, later: np.ndarray) -> np.ndarray:
        if across:
            later = later[side[later] != side[row]]
        later = later[_near(signatures[row], signatures[later], percent, count)]
        if not len(later):
            return later
        member = np.zeros(len(vocabulary), bool)
        member[terms[begins[row]:begins[row + 1]]] = True
        lengths = sizes[later]
        cuts = np.append(0, np.cumsum(lengths))
        at = np.arange(cuts[-1]) + np.repeat(begins[later] - cuts[:-1], lengths)
        common = np.add.reduceat(member[terms[at]].astype(np.int64), cuts[:-1])
        return later[100 * common >= percent * (lengths + sizes[row] - common)]

    pairs = keys[np.array(_connect(len(keys), similar), np.int64).reshape(-1, 2)]
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
