"""Streams over arriving files end where the batch jobs end, across stops and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from starwright.plans import dimensions as D
from starwright.plans import history as H
from starwright.session import scratch_path
from starwright.sources import read_source
from starwright.sources.reader import table_names
from starwright.streaming import history as SH

from .conftest import ODD

ARRIVING = ("sales_transactions", "sold_lines", "rental_transactions", "rented_lines",
            "member_changes")
CHUNKS = 3


def _split_copy(source_folder: str) -> tuple[str, list[list[str]]]:
    """Copy the tables to a scratch folder, arriving tables cut into ordered chunks.

    Returns the folder and, per chunk number, the files to add at that step.
    """
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    steps: list[list[str]] = [[] for _ in range(CHUNKS)]
    for name in table_names():
        table = pq.read_table(f"{source_folder}/{name}.parquet")
        if name not in ARRIVING:
            pq.write_table(table, f"{folder}/{name}.parquet")
            continue
        size = -(-table.num_rows // CHUNKS)
        for i in range(CHUNKS):
            file_name = f"{name}.parquet" if i == 0 else f"{name}-{i:03d}.parquet"
            pq.write_table(table.slice(i * size, size), f"{staged}/{file_name}")
            steps[i].append(file_name)
    return folder, [[(staged, f) for f in files] for files in steps]


def _arrive(folder: str, files) -> None:
    for staged, name in files:
        os.link(f"{staged}/{name}", f"{folder}/{name}")
        time.sleep(0.01)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split(spark):
    return _split_copy(ODD)


def test_product_history_stream(spark, split):
    folder, steps = split
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in table_names():
        if name not in ARRIVING:
            os.link(f"{folder}/{name}.parquet", f"{target}/{name}.parquet")
    source = read_source(spark, ODD)
    start = D.dim_product(source)
    root = scratch_path(spark, "test_stream_history")
    for step in steps:
        _arrive(target, [f for f in step if f[1].startswith("member_changes")])
        SH.run_product_history_stream(spark, target, source, start, root)
    expected = H.scd2_products_history(source, start)
    assert _rows(SH.current_dimension(spark, root), D.PRODUCT_COLUMNS) == _rows(
        expected, D.PRODUCT_COLUMNS)
