"""Token ids of a corpus in Parquet files made for selective reading.

Files follow each other in ascending order of document id, or of the columns
that the caller names, such as a place in a training order.  Each holds the
columns ``doc_id``, ``start`` (ids before the document in its file), ``part``
(the file's number) and ``ids`` (a list of 32-bit integers, dictionary or delta
encoded).  Row groups are small and have page indexes, so a reader that wants
some documents, or only the metadata, reads no more than that.

Writing is safe to repeat: every attempt of a task writes a file of its own,
and only files named in the returned manifest count.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .words import BYTE_POWERS, SPACED, mix

#: Bytes of text whose ids go to one file.
FILE_BYTES = 32 << 20
#: Token ids in a row group, about.
GROUP_IDS = 1 << 19
#: Encoded pieces that a worker remembers, at some 50 bytes each.
KNOWN_PIECES = 1_500_000

_FILE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("part", pa.int32()),
                   ("ids", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                      encoding: str = "dictionary", id_col: str = "doc_id",
                      text_col: str = "text", order_by: Sequence[str] = ()) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all in ascending order.

    The order is that of the columns ``order_by``, by default of the id.

    ``tokenizer`` is the JSON text of a tokenizer of the `tokenizers` library.
    ``folder`` is any address that both Spark and pyarrow can open.  Returns
    the manifest: ``part``, ``path``, ``documents``, ``tokens`` and ``start``
    (ids in all files before).

    Null and empty texts have the end id alone.  In the order of ids, rows
    without one come first and rows that share one follow each other.  Other
    columns are ignored.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError("encoding is 'dictionary' or 'delta'")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"),
                        *[F.col(c).alias(f"order{k}") for k, c in enumerate(order_by)])
    order = [f"order{k}" for k in range(len(order_by))] or ["doc_id"]
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(int(size // FILE_BYTES) + 1, *order) \
        .sortWithinPartitions(*dict.fromkeys([*order, "doc_id", "text"])).select("doc_id", "text")
    manifest = stored(ordered.mapInArrow(
        lambda batches: _write(batches, tokenizer, folder.rstrip("/"), end_id, encoding),
        "part int, path string, documents long, tokens long"), "manifest")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents in the files of a manifest: ``doc_id``, ``start`` (ids before it in all files), ``ids``."""
    schema = "doc_id long, start long, part int, ids array<int>"
    paths = [row.path for row in manifest.select("path").toLocalIterator()]
    spark = manifest.sparkSession
    files = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    offsets = manifest.select("part", F.col("start").alias("before"))
    return files.join(offsets, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def token_checksums(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back, one row group at a time.

    Returns ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``
    and ``crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    reader = pq.ParquetFile(file)
                    for group in range(reader.num_row_groups):
                        yield _checked(reader.read_row_group(group, ["doc_id", "start", "ids"]), before)

    files = max(1, manifest.count())
    return manifest.select("path", "start").repartition(files).mapInArrow(
        check, "doc_id long, start long, n_tokens long, crc32 long")


def _checked(table: pa.Table, before: int) -> pa.RecordBatch:
    ids = table["ids"].combine_chunks()
    values, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
    sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.record_batch([table["doc_id"].combine_chunks(), pa.array(table["start"].to_numpy() + before),
                            pa.array(np.diff(cuts), pa.int64()), pa.array(sums, pa.int64())],
                           ["doc_id", "start", "n_tokens", "crc32"])


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, folder: str, end_id: int,
           encoding: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    part = TaskContext.get().partitionId()
    store, base = fs.FileSystem.from_uri(folder if re.match(r"\w+:", folder) else os.path.abspath(folder))
    store.create_dir(base, recursive=True)
    name = f"tokens-{part:06d}-{uuid.uuid4().hex[:12]}.parquet"
    listed = "ids.list.element"
    options = {"use_dictionary": [listed, "part"]} if encoding == "dictionary" else \
        {"use_dictionary": ["part"], "column_encoding": {listed: "DELTA_BINARY_PACKED"}}
    documents = tokens = 0
    with store.open_output_stream(f"{base}/{name}") as out, pq.ParquetWriter(
            out, _FILE, compression="zstd", write_page_index=True, **options) as writer:
        for batch in batches:
            for names, texts in _pieces(batch):
                counts, ids = encoder.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(np.int32)
                cuts = np.append(0, ends + np.arange(1, len(ends) + 1))
                writer.write_table(pa.table([
                    names, pa.array(cuts[:-1] + tokens), pa.array(np.full(len(names), part), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))], schema=_FILE))
                documents, tokens = documents + len(names), tokens + len(ids)
    if documents:
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                               "documents": [documents], "tokens": [tokens]})


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    """One encoder per worker process: what a task has learned serves the next."""
    return PieceEncoder(tokenizer)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Documents for one row group each: about ``GROUP_IDS`` ids, at two to three bytes an id."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
                      .astype(np.int64) + 1)
    cuts = np.unique(np.append(np.flatnonzero(np.diff(sizes // (2 * GROUP_IDS), prepend=0)), [0, len(sizes)]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch["doc_id"].slice(a, b - a), batch["text"].slice(a, b - a)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    Byte-level BPE splits a text before it merges, and never joins a white
    space to the character before it, nor an ASCII letter to a digit, mark or
    white space after it.  So a text can be cut there; equal pieces then have
    equal ids, and each is encoded once.  Many pieces are encoded in one call,
    with a special token between them.  Texts with white space outside ASCII,
    or with the text of a special token, are encoded whole, and so are all
    texts if the tokenizer is of another kind.
    """

    _letters = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
    _breaks = (np.arange(256) < 128) & ~_letters

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before = self.tokenizer.pre_tokenizer
        split = (self.tokenizer.normalizer is None and type(before).__name__ == "ByteLevel"
                 and before.use_regex and not before.add_prefix_space)
        added = self.tokenizer.get_added_tokens_decoder()
        plain = [(i, t.content) for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word)]
        split = split and bool(plain)
        self.border, self.border_text = plain[0] if split else (-1, "")
        special = [re.escape(t.content) for t in added.values()]
        self.whole = "|".join([r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]",
                               *special]) if split else ""
        self._forget()

    def _forget(self) -> None:
        self.known, self.row = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.cuts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all ids in a row."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        counts, ids = self._by_piece(pc.if_else(pa.array(whole), "", texts))
        if whole.any():
            made = self._plain(texts.filter(pa.array(whole)).to_pylist())
            at = np.cumsum(counts)[whole]
            counts[whole] = [len(x) for x in made]
            ids = np.insert(ids, np.repeat(at, counts[whole]), np.concatenate(made).astype(np.int32))
        return counts, ids

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets.astype(np.int64) - offsets[0]
        if not len(data):
            return np.zeros(len(texts), np.int64), np.empty(0, np.int32)
        inside = SPACED.inside[data]
        begins = np.append(True, (inside[:-1] & ~inside[1:]) | (self._letters[data[:-1]] & self._breaks[data[1:]]))
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        cuts = np.append(np.flatnonzero(begins), len(data))
        powers, inverse = BYTE_POWERS.upto(len(data) + 1)
        total = np.append(np.uint64(0), np.cumsum(SPACED.value[data] * powers[:len(data)]))
        hashed = mix((total[cuts[1:]] - total[cuts[:-1]]) * inverse[cuts[:-1]])
        distinct, example, piece = np.unique(hashed, return_index=True, return_inverse=True)
        row = self._rows(distinct, cuts[:-1][example], cuts[1:][example], data)
        lengths, first = np.diff(self.cuts)[row][piece], self.cuts[row][piece]
        done = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.arange(done[-1]) + np.repeat(first - done[:-1], lengths)]
        return np.diff(done[np.searchsorted(cuts, offsets)]), ids

    def _rows(self, distinct: np.ndarray, start: np.ndarray, end: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; unknown pieces are encoded first."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        near = np.minimum(place, max(len(self.known) - 1, 0))
        old = self.known[near] == distinct if len(self.known) else np.zeros(len(distinct), bool)
        row = np.where(old, self.row[near], -1) if len(self.known) else np.full(len(distinct), -1)
        new = np.flatnonzero(~old)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
            joined = [self.border_text.join(pieces[k:k + 2000]) + self.border_text
                      for k in range(0, len(pieces), 2000)]
            made = np.concatenate([np.array(ids, np.int32) for ids in self._plain(joined)])
            ends = np.flatnonzero(made == self.border)
            row[new] = len(self.known) + np.arange(len(new))
            self.known = np.insert(self.known, place[new], distinct[new])
            self.row = np.insert(self.row, place[new], row[new])
            self.cuts = np.append(self.cuts, len(self.ids) + ends - np.arange(len(ends)))
            self.ids = np.append(self.ids, np.delete(made, ends))
        return row
