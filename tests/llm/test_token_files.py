"""Token files against the tokenizer itself, and an exact round trip."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starwright.llm import token_files as module
from starwright.llm.queries import tokenizer_json
from starwright.llm.token_files import read_token_files, token_checksums, write_token_files

from .odd_texts import made_up_texts

#: Made up to hold what splits texts in unusual places.
UNUSUAL = ["a   b", "it's  we'll\t\tgo \n\n now ", "<|endoftext|> x<|endoftext|>", " lead", "tab\tend\t",
           "x　y z", "1234 5,678.90!!  ??", "​ zero\x0b\x1c width", "😀 😀😀 é́"]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_round_trip(spark, tmp_path, monkeypatch, encoding):
    monkeypatch.setattr(module, "FILE_BYTES", 9000)
    rows = made_up_texts(seed=2) + [(3000 + k, t) for k, t in enumerate(UNUSUAL)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    manifest = write_token_files(docs, tokenizer_json(), str(tmp_path), encoding=encoding)
    got = read_token_files(manifest).orderBy("start").collect()
    checked = token_checksums(manifest).orderBy("start").collect()
    plain, start = Tokenizer.from_str(tokenizer_json()), 0
    assert len(got) == len(rows) and manifest.count() > 2
    for row, check, (i, text) in zip(got, checked, sorted(rows)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.ids) == (i, start, ids)
        assert tuple(check) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = pq.ParquetFile(manifest.orderBy("part").first().path).metadata.row_group(0)
    used = {first.column(c).path_in_schema: first.column(c) for c in range(first.num_columns)}
    wanted = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[encoding]
    assert wanted in used["ids.list.element"].encodings and used["doc_id"].has_offset_index


def test_order_of_other_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "FILE_BYTES", 500)
    rows = [(k % 7, f"text {k}", (k * 37) % 100 // 10, (k * 37) % 10) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, day int, place int")
    manifest = write_token_files(docs, tokenizer_json(), str(tmp_path), order_by=["day", "place"])
    assert manifest.count() > 1
    got = [r.doc_id for r in token_checksums(manifest).orderBy("start").collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: r[2:])]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = write_token_files(docs, tokenizer_json(), str(tmp_path))
    assert read_token_files(manifest).count() == token_checksums(manifest).count() == 0
