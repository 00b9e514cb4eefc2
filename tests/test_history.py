"""Closed-form Type 2 history against a literal day-by-day replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.plans import dimensions as D
from starwright.plans import history as H
from starwright.sources import read_source

from . import brute_history as B
from .conftest import ODD, TINY


def _rows(pdf, cols):
    out = set()
    for rec in pdf[cols].itertuples(index=False):
        out.add(tuple(None if (isinstance(v, float) and v != v) else
                      (str(v) if v is not None and not isinstance(v, (str, int, dt.date)) else v)
                      for v in rec))
    return out


def _spark_rows(df, cols):
    return _rows(df.select(*cols).toPandas().astype(object), cols)


@pytest.mark.parametrize("folder", [TINY, ODD])
def test_customer_history_matches_daily_replay(spark, folder):
    source = read_source(spark, folder)
    got = H.scd2_customers_history(source, D.dim_customer(source))
    want = B.customers_history(folder)
    cols = D.CUSTOMER_COLUMNS
    assert _spark_rows(got, cols) == _rows(want.astype(object), cols)


@pytest.mark.parametrize("folder", [TINY, ODD])
def test_product_history_matches_daily_replay(spark, folder):
    source = read_source(spark, folder)
    dim = D.dim_product(source)
    got = H.scd2_products_history(source, dim)
    want = B.products_history(folder, dim.toPandas())
    cols = D.PRODUCT_COLUMNS
    assert _spark_rows(got, cols) == _rows(want.astype(object), cols)


@pytest.mark.parametrize("folder", [TINY, ODD])
def test_history_laws(spark, folder):
    source = read_source(spark, folder)
    for hist, ids, key in [
        (H.scd2_customers_history(source, D.dim_customer(source)), ["customer_id"], "cust_key"),
        (H.scd2_products_history(source, D.dim_product(source)),
         ["product_id", "product_type"], "product_key"),
    ]:
        current = hist.groupBy(*ids).agg(F.count_if(F.col("current_status") == "C").alias("c"))
        assert current.filter("c != 1").count() == 0
        assert hist.groupBy(key).count().filter("count > 1").count() == 0
        from pyspark.sql import Window
        w = Window.partitionBy(*ids).orderBy("dv_from")
        gaps = hist.withColumn("nxt", F.lead("dv_from").over(w)).filter(
            F.col("nxt").isNotNull() & (F.date_add("dv_until", 1) != F.col("nxt")))
        assert gaps.count() == 0


def test_second_single_run_changes_nothing(spark):
    source = read_source(spark, TINY)
    run_at = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    once = H.scd2_customers(source, D.dim_customer(source), run_at)
    twice = H.scd2_customers(source, once, run_at)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("folder", [TINY, ODD])
def test_single_runs_match_one_replayed_day(spark, folder):
    source = read_source(spark, folder)
    latest = source.member_changes.agg(F.max("changed_at")).first()[0].date()
    run_at = dt.datetime.combine(latest, dt.time(23, 59, 59, 999999), tzinfo=dt.timezone.utc)
    got = H.scd2_customers(source, D.dim_customer(source), run_at)
    want = B.customers_history(folder, days=[latest])
    assert _spark_rows(got, D.CUSTOMER_COLUMNS) == _rows(want.astype(object), D.CUSTOMER_COLUMNS)
    dim = D.dim_product(source)
    got = H.scd2_products(source, dim, run_at)
    want = B.products_history(folder, dim.toPandas(), days=[latest])
    assert _spark_rows(got, D.PRODUCT_COLUMNS) == _rows(want.astype(object), D.PRODUCT_COLUMNS)


def test_any_column_of_the_table_may_change(spark):
    source = read_source(spark, TINY)
    store = source.stores.first().storeid
    # Made-up changes: a column that no history follows, and one of another table.
    feed = spark.createDataFrame([(1, "store", store, "created_at", " 2020-05-01"), (2, "store", store, "customerzip", "1")],
                                 "change_id long, entity string, member_id string, attribute string, new_value string") \
        .selectExpr("*", "TIMESTAMP '2021-01-01' AS changed_at")
    source = source.with_tables(member_changes=feed)
    assert [(r.attribute, r.value) for r in H.apply_member_changes(source).collect()] == [("created_at", " 2020-05-01")]
    assert [r.reason for r in H.member_change_quarantine(source).collect()] == ["unknown_attribute"]
