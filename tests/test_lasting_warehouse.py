"""A warehouse that lasts: corrections, retention and changed members, each followed by more loads.

All rows are made up for this test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from starwright.plans import facts as R
from starwright.plans import incremental as I
from starwright.plans import marts as M
from starwright.plans.warehouse import STAGING, WAREHOUSE, Warehouse

from .test_known_answers import DAY1, LOADED_AT, NEXT_NIGHT, ROWS, amounts, arrivals, shop

LAST_WEEK = dt.date(2025, 3, 24)
RECENT = {"sales_transactions": [*ROWS["sales_transactions"][1:], ("111", "1-2-333", "S1", LAST_WEEK)],
          "sold_lines": [*ROWS["sold_lines"][1:], ("1X3", "111", 1), ("2X4", "111", 1)]}


def files_of(wh, layer, month):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(wh.root.removeprefix("file:")) for name in names
                  if f"/{layer}/fact/" in folder and f"month={month}" in folder and name.endswith(".parquet"))


def rows(df):
    return sorted(map(str, df.collect()))


def assert_marts_are_current(wh):
    fact, star = I.warehouse_fact(wh), I.warehouse_star(wh)
    assert rows(wh.read(WAREHOUSE, "daily_store_snapshot")) == rows(M.daily_store_snapshot(fact, star))
    assert rows(wh.read(WAREHOUSE, "category_aggregate").select(*M.CATEGORY_AGGREGATE_KEY, "total_amount")) == \
        rows(M.category_aggregate(fact, star))


@pytest.fixture
def wh(spark):
    made = Warehouse.create(spark)
    I.initial_load(shop(spark, **RECENT), made, LOADED_AT)
    return made


def later(spark, **more):
    """The shop a few days on: a new sale, and a late line of an old and a recent transaction."""
    new = arrivals(spark, sales_transactions=[("321", "1-2-333", "S1", dt.date(2025, 3, 29))],
                   sold_lines=[("1X3", "321", 1), ("3X1", "101", 1), ("3X1", "111", 2)])
    first = shop(spark, **RECENT, **more)
    return first.with_tables(**{t: first.table(t).unionByName(new.table(t)).distinct()
                                for t in ("sales_transactions", "sold_lines")})


def test_loads_after_a_retention_keep_what_it_kept(spark, wh):
    assert amounts(I.retention_reload(wh, LAST_WEEK)) == ["10.00", "150.00"]
    assert wh.read(WAREHOUSE, "daily_store_snapshot").count() == 1
    wh = Warehouse.open(spark, wh.root)
    for _ in range(2):
        I.load_night(later(spark), wh, NEXT_NIGHT)
        assert amounts(I.warehouse_fact(wh)) == amounts(I.staged_fact(wh)) == ["10.00", "150.00", "150.00", "40.00"]
    assert_marts_are_current(wh)


def test_undoing_a_day_leaves_other_months_alone(spark, wh):
    old = files_of(wh, STAGING, 201901)
    assert old and I.rollback_day(wh, I._day_key(LAST_WEEK, 0)).count() == 6
    assert files_of(wh, STAGING, 201901) == old
    recent = files_of(wh, STAGING, 202503)
    I.rewind_extraction(wh, I._day_key(DAY1, 0), 2)
    assert files_of(wh, STAGING, 202503) == recent and len(files_of(wh, STAGING, 201901)) > len(old)
    again = I.late_refresh(shop(spark, **RECENT), wh, NEXT_NIGHT)
    assert amounts(again) == ["10.00", "150.00"]
    assert I.warehouse_fact(wh).count() == 8


def test_marts_follow_touched_months_only(spark, wh):
    def parts():
        return {p for p in wh.tables["warehouse.daily_store_snapshot"].parts if p.startswith("201901")}

    before = parts()
    I.daily_refresh(later(spark), wh, NEXT_NIGHT)
    assert wh.outdated_months("daily_store_snapshot", "fact") == [202503]
    I.publish_marts(wh)
    assert parts() == before
    assert_marts_are_current(wh)
    I.late_refresh(later(spark), wh, NEXT_NIGHT)
    I.publish_marts(wh)
    assert parts() != before
    assert_marts_are_current(wh)


def test_a_changed_price_reaches_the_next_sale(spark, wh):
    noon = dt.datetime(2025, 3, 28, 12, tzinfo=dt.timezone.utc)
    source = later(spark, member_changes=[(1, "product", "1X3", "productprice", "200.00", noon),
                                          (2, "customer", "1-2-333", "customername", "Benno", noon)])
    I.load_night(source, wh, dt.datetime(2025, 3, 28, 23, 59, 59, tzinfo=dt.timezone.utc), changes=True)
    versions = wh.read(WAREHOUSE, "dim_product").filter("product_id = '1X3'").orderBy("product_key").collect()
    assert [(v.sales_product_price, v.current_status) for v in versions] == [(Decimal("150.00"), "N"), (Decimal("200.00"), "C")]
    where = wh.tables["warehouse.dim_product"].path
    for _ in range(2):
        fact = I.load_night(source, wh, NEXT_NIGHT, changes=True)
        sale = fact.filter("transaction_id = '321'").collect()
        assert [(r.rev_amount, r.product_key) for r in sale] == [(Decimal("200.00"), versions[1].product_key)]
        assert fact.count() == 6 + 2 + 3
    assert wh.tables["warehouse.dim_product"].path == where
    assert_marts_are_current(wh)


def test_repair_reloads_months_that_differ(spark, wh):
    # One amount is wrong, one row is missing, and the number of rows is right in the other month.
    fact = I.warehouse_fact(wh, [201901])
    wrong = fact.withColumn("rev_amount", fact.rev_amount + (fact.transaction_id == "201").cast("int").cast("decimal(9,2)"))
    wh.replace_months(WAREHOUSE, "fact", I.by_month(wrong), [201901])
    recent = files_of(wh, WAREHOUSE, 202503)
    source = shop(spark, **RECENT)
    found = I.repair_months(source, wh, NEXT_NIGHT).orderBy("calendar_year").collect()
    assert [(r.loaded_rows, r.changed_rows, str(r.amount_difference), r.reloaded) for r in found] == [
        (6, 2, "-2.00", True), (2, 0, "0.00", False)]
    assert files_of(wh, WAREHOUSE, 202503) == recent
    assert rows(I.warehouse_fact(wh)) == rows(R.revenue_fact(source, I.warehouse_star(wh)))
    assert_marts_are_current(wh)
    assert I.load_night(source, wh, NEXT_NIGHT).count() == 8


def test_erased_customers_stay_erased(spark, wh):
    gone = spark.createDataFrame([("1-2-333",)], "customer_id string")
    reported = rows(wh.read(WAREHOUSE, "daily_store_snapshot"))
    I.erase_customers(wh, gone, LOADED_AT)
    where = wh.tables["warehouse.dim_customer"].path
    I.erase_customers(wh, gone, LOADED_AT)
    assert wh.tables["warehouse.dim_customer"].path == where
    noon = dt.datetime(2025, 3, 30, 12, tzinfo=dt.timezone.utc)
    source = shop(spark, **RECENT, member_changes=[
        (1, "customer", "1-2-333", "customername", "Benno", noon), (2, "customer", "3-4-555", "customername", "Cyd", noon)])
    I.load_night(source, Warehouse.open(spark, wh.root), NEXT_NIGHT, changes=True)
    wh = Warehouse.open(spark, wh.root)
    for members in (wh.read(WAREHOUSE, "dim_customer"), wh.read(STAGING, "dim_customer")):
        assert sorted((r.customer_id, r.customer_name or "", r.customer_zip) for r in members.collect()) == [
            ("0-1-222", "Ana", "55499"), ("1-2-333", "", "60"), ("3-4-555", "Cy", "60611"), ("3-4-555", "Cyd", "60611")]
    assert_marts_are_current(wh)
    assert rows(wh.read(WAREHOUSE, "daily_store_snapshot")) == reported
