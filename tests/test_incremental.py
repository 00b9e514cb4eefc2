"""Laws of the incremental loads on the smallest tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.functions import columns as C
from starwright.plans import facts as R
from starwright.plans import incremental as I
from starwright.plans.warehouse import STAGING, WAREHOUSE, Warehouse
from starwright.sources import read_source, source_as_of

from .conftest import TINY


def _keys(df):
    return sorted(tuple(r) for r in df.select(*R.FACT_KEY).collect())


def _rows(df, cols=R.FACT_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def source(spark):
    return read_source(spark, TINY)


@pytest.fixture(scope="module")
def times(source):
    return jobs.default_times(source)


def test_initial_load_equals_revenue_fact(spark, source):
    wh = Warehouse.create(spark)
    staged = I.initial_load(source, wh)
    expected = R.revenue_fact(source, R.build_star(source))
    assert _rows(staged) == _rows(expected)
    assert staged.filter(~F.col("loaded")).count() == 0
    assert staged.select("extraction_ts").distinct().count() == 1
    assert _rows(I.warehouse_fact(wh)) == _rows(expected)
    for table in ["dim_customer", "dim_store", "dim_product", "dim_category", "dim_calendar",
                  "category_aggregate", "daily_store_snapshot"]:
        assert wh.has(WAREHOUSE, table)
    assert wh.has(STAGING, "quarantine_lines")


def test_daily_refresh_adds_each_key_once(spark, source, times):
    previous, run_at = times
    wh = Warehouse.create(spark)
    before = _rows(I.initial_load(source, wh, previous), R.FACT_COLUMNS + ["extraction_ts"])
    added = I.daily_refresh(source, wh, run_at)
    assert added.count() > 0
    assert added.filter(C.calendar_date("calendar_key") <= F.lit(previous.date())).count() == 0
    assert I.daily_refresh(source, wh, run_at).count() == 0
    after = I.staged_fact(wh)
    old = [r for r in _rows(after, R.FACT_COLUMNS + ["extraction_ts"]) if r in set(before)]
    assert old == before
    assert len(_keys(I.warehouse_fact(wh))) == len(set(_keys(I.warehouse_fact(wh))))


def test_late_refresh_reaches_full_keys(spark, source, times):
    previous, run_at = times
    wh = Warehouse.create(spark)
    I.initial_load(source, wh, previous)
    I.daily_refresh(source, wh, run_at)
    assert I.late_refresh(source, wh, run_at).count() > 0
    assert I.late_refresh(source, wh, run_at).count() == 0
    star_at_p = I.warehouse_star(wh)
    expected = R.revenue_fact(source_as_of(source, run_at), star_at_p)
    assert _keys(I.warehouse_fact(wh)) == _keys(expected)


def test_rollback_and_rewind(spark, source, times):
    previous, run_at = times
    wh = Warehouse.create(spark)
    staged = I.initial_load(source, wh, previous)
    key = (previous.date() - C.CALENDAR_START).days + 1
    before = staged.filter(F.col("calendar_key") != key)
    assert staged.filter(F.col("calendar_key") == key).count() > 0
    after = I.rollback_day(wh, key)
    assert _rows(after, I.STAGED_FACT_COLUMNS) == _rows(before, I.STAGED_FACT_COLUMNS)
    I.daily_refresh(source, wh, run_at)
    rewound = I.rewind_extraction(wh, key + 1, 2)
    moved = rewound.filter(F.col("calendar_key") == key + 1).select("extraction_ts").distinct()
    assert [r[0] for r in moved.collect()] == [run_at.replace(tzinfo=None) - dt.timedelta(days=2)]
    cutoff = I.extraction_cutoff(wh)
    latest = rewound.agg(F.max(C.utc_date("extraction_ts"))).first()[0]
    assert cutoff == latest


def test_new_members_and_reconciliation(spark, source, times):
    previous, run_at = times
    wh = Warehouse.create(spark)
    I.initial_load(source, wh, previous)
    start_max = wh.read(WAREHOUSE, "dim_customer").agg(F.max("cust_key")).first()[0]
    added = I.new_customers(source, wh, run_at)
    n = added.count()
    assert n > 0
    assert sorted(r[0] for r in added.select("cust_key").collect()) == list(
        range(start_max + 1, start_max + n + 1))
    assert I.new_customers(source, wh, run_at).count() == 0
    staged = I.stage_daily_refresh(source, wh, run_at).count()
    layers = {r.table_name: r.difference for r in I.reconcile_layers(wh).collect()}
    assert layers == {"fact": staged, "product": 0, "customer": 0, "store": 0, "calendar": 0}


def test_retention_from_calendar_start_keeps_everything(spark, source):
    wh = Warehouse.create(spark)
    I.initial_load(source, wh)
    full = _rows(I.warehouse_fact(wh))
    assert _rows(I.retention_reload(wh, C.CALENDAR_START)) == full
    since = dt.date(2024, 1, 1)
    kept = I.retention_reload(wh, since)
    assert kept.filter(C.calendar_date("calendar_key") < F.lit(since)).count() == 0
    assert len(_rows(kept)) == len([r for r in full
                                    if C.CALENDAR_START + dt.timedelta(days=r[5] - 1) >= since])


def test_late_refresh_since_bounds_both_sides(spark, source, times):
    previous, run_at = times
    wh = Warehouse.create(spark)
    I.initial_load(source, wh, previous)
    since = previous.date() - dt.timedelta(days=30)
    added = I.late_refresh(source, wh, run_at, since=since)
    assert added.filter(C.calendar_date("calendar_key") < F.lit(since)).count() == 0
    full = Warehouse.create(spark)
    I.initial_load(source, full, previous)
    everything = I.late_refresh(source, full, run_at)
    recent = everything.filter(C.calendar_date("calendar_key") >= F.lit(since))
    assert _rows(added) == _rows(recent)


def test_nightly_run_leaves_layers_equal(spark):
    layers = {r.table_name: r.difference for r in jobs.nightly_refresh(spark, TINY).collect()}
    assert layers == {"fact": 0, "product": 0, "customer": 0, "store": 0, "calendar": 0}


def test_staged_facts_are_copied_a_few_months_at_a_time(spark, monkeypatch):
    assert I.month_groups({202501: 4, 202412: 3, 202502: 9, 202503: 1}, 7) == [[202412, 202501], [202502], [202503]]
    monkeypatch.setattr(I, "COPIED_PER_TASK", 100)
    copies = []
    append = Warehouse.append

    def counted(self, layer, table, rows, partition_by=()):
        copies.append((layer, table))
        append(self, layer, table, rows, partition_by)

    monkeypatch.setattr(Warehouse, "append", counted)
    wh = Warehouse.create(spark)
    staged = I.initial_load(read_source(spark, TINY), wh).select(*R.FACT_COLUMNS)
    published = I.warehouse_fact(wh)
    assert copies.count((WAREHOUSE, I.FACT)) > 1
    assert published.count() == staged.count() > 0 and published.exceptAll(staged).isEmpty()
