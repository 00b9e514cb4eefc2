"""Loads that stop half-way, tables stored as folders, and malformed prices."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import checks as K
from starwright.plans import history as H
from starwright.plans import incremental as I
from starwright.plans.warehouse import STAGING, WAREHOUSE, Warehouse
from starwright.sources import read_source
from starwright.sources.reader import table_names

from .conftest import TINY


def test_unrecorded_run_never_counts(spark, monkeypatch):
    wh = Warehouse.create(spark)
    stamp = dt.datetime(2025, 1, 1)
    wh.stage("t", spark.range(3), stamp)
    append = Warehouse.append

    def stop_before_record(self, layer, table, df, partition_by=()):
        if table.endswith("__runs"):
            raise KeyboardInterrupt
        append(self, layer, table, df, partition_by)

    monkeypatch.setattr(Warehouse, "append", stop_before_record)
    with pytest.raises(KeyboardInterrupt):
        wh.stage("t", spark.range(10, 15), stamp)
    monkeypatch.undo()
    assert sorted(r.id for r in wh.read(STAGING, "t").collect()) == [0, 1, 2]
    wh.stage("t", spark.range(10, 15), stamp)
    assert wh.read(STAGING, "t").count() == 8


def test_members_of_a_stopped_run_are_published_once(spark, monkeypatch):
    source = read_source(spark, TINY)
    previous, run_at = jobs.default_times(source)
    wh = Warehouse.create(spark)
    I.initial_load(source, wh, previous - dt.timedelta(days=200))
    publish, calls = I.publish_members, []

    def stop_second(w, name):
        calls.append(name)
        if len(calls) == 2:
            raise KeyboardInterrupt
        publish(w, name)

    monkeypatch.setattr(I, "publish_members", stop_second)
    with pytest.raises(KeyboardInterrupt):
        I.new_customers(source, wh, run_at)
    monkeypatch.undo()
    I.new_customers(source, wh, run_at)
    members = wh.read(WAREHOUSE, "dim_customer")
    assert members.count() == members.select("customer_id").distinct().count() == source.customers.count()
    assert wh.staged("dim_customer").filter("NOT loaded").count() == 0


def test_stream_reads_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in table_names():
        spark.read.parquet(f"{TINY}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert os.path.isdir(f"{folder}/sold_lines.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()))
    for job in (jobs.stream_dedup_lines, jobs.stream_product_history):
        got = job(spark, folder)
        assert rows(got) == rows(job(spark, TINY).select(*got.columns)) and got.count() > 0


def test_malformed_prices_are_set_aside(spark):
    source = read_source(spark, TINY)
    product = source.products.first().productid
    # Prices made up for this test.
    bad = spark.createDataFrame(
        [(10**9 + k, "product", product, "productprice", v, dt.datetime(2025, 1, 2))
         for k, v in enumerate(["1" * 22, "n/a", "", "12.5"])], source.member_changes.schema)
    changed = source.with_tables(member_changes=source.member_changes.unionByName(bad))
    aside = H.member_change_quarantine(changed).filter(F.col("change_id") >= 10**9).collect()
    assert sorted(r.new_value for r in aside) == ["", "1" * 22, "n/a"]
    assert H.apply_member_changes(changed).filter(F.col("change_id") == 10**9 + 3).first().value == "12.50"


def test_rows_that_fail_their_check_never_count(spark):
    wh = Warehouse.create(spark)
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    repeated = spark.range(3).unionByName(spark.range(1))
    with pytest.raises(ValueError, match="key failed"):
        wh.stage("t", repeated, stamp, lambda rows: K.require_unique(rows, ["id"], "key"))
    assert wh.read(STAGING, "t").count() == 0 and wh.unacknowledged_runs("t") == []
    with pytest.raises(ValueError, match="key failed"):
        K.require_unique(spark.range(1).selectExpr("id", "CAST(NULL AS int) AS other"), ["id", "other"], "key")
    wh.stage("t", spark.range(3), stamp, lambda rows: K.require_unique(rows, ["id"], "key"))
    assert wh.read(STAGING, "t").count() == 3
