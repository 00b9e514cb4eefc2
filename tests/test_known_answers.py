"""A shop small enough to work out by hand: the fact, the snapshot and later loads.

All rows are made up for this test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.plans import facts as R
from starwright.plans import history as H
from starwright.plans import incremental as I
from starwright.plans.warehouse import WAREHOUSE, Warehouse
from starwright.sources import SOURCE_SCHEMAS, Source

ENTERED = dt.datetime(2019, 1, 18, 12)
LOADED_AT = dt.datetime(2025, 3, 28, 23, 59, 59, tzinfo=dt.timezone.utc)
NEXT_NIGHT = dt.datetime(2025, 3, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
DAY1, DAY2 = dt.date(2019, 1, 16), dt.date(2019, 1, 17)

ROWS = {
    "regions": ["regionid regionname", ("N", "North"), ("C", "Central")],
    "stores": ["storeid storezip regionid", ("S1", "55401", "N"), ("S3", "60605", "C")],
    "customers": ["customerid customername customerzip", ("0-1-222", "Ana", "55499"),
                  ("1-2-333", "Ben", "60137"), ("3-4-555", "Cy", "60611")],
    "product_vendors": ["vendorid vendorname", ("PG", "Pine Goods"), ("MK", "Mesa Kit"), ("WL", "Wild Lake")],
    "product_categories": ["categoryid categoryname", ("FW", "Footwear"), ("CP", "Camping"),
                           ("CY", "Cycling"), ("ZZ", "Unused")],
    "products": ["productid productname productprice vendorid categoryid",
                 ("1X3", "Tent", Decimal("150.00"), "MK", "CP"), ("2X2", "Boot", Decimal("70.25"), "MK", "FW"),
                 ("2X4", "Sock", Decimal("10.00"), "PG", "FW"), ("3X1", "Lamp", Decimal("20.00"), "WL", "CP"),
                 ("3X3", "Pump", Decimal("15.00"), "PG", "CY")],
    "rental_products": ["productid productname vendorid categoryid productpricedaily productpriceweekly",
                        ("3X3", "Bike", "PG", "CY", Decimal("20.00"), Decimal("100.00")),
                        ("4X4", "Kayak", "MK", "CP", Decimal("30.00"), Decimal("150.00"))],
    "sales_transactions": ["tid customerid storeid tdate", ("101", "0-1-222", "S1", DAY1),
                           ("102", "1-2-333", "S1", DAY1)],
    "sold_lines": ["productid tid noofitems", ("1X3", "101", 1), ("2X2", "101", 2), ("2X4", "102", 10),
                   ("3X3", "102", 2)],
    "rental_transactions": ["tid customerid storeid tdate", ("201", "3-4-555", "S3", DAY2)],
    "rented_lines": ["productid tid rentaltype duration", ("3X3", "201", "D", 2), ("4X4", "201", "W", 1)],
    "member_changes": ["change_id entity member_id attribute new_value changed_at"],
}


def shop(spark, entered=ENTERED, **tables) -> Source:
    """The shop's tables; those named in ``tables`` hold the given rows instead."""
    made = {}
    for name, (columns, *rows) in ROWS.items():
        schema = SOURCE_SCHEMAS[name]
        values = [dict(zip(columns.split(), row)) for row in tables.get(name, rows)]
        stamps = {c: entered for c in ("entered_at", "created_at")}
        made[name] = spark.createDataFrame([tuple({**stamps, **v}[f] for f in schema.names) for v in values], schema)
    return Source(**made)


@pytest.fixture
def loaded(spark):
    wh = Warehouse.create(spark)
    I.initial_load(shop(spark), wh, LOADED_AT)
    return wh


def amounts(df) -> list[str]:
    return sorted(str(r.rev_amount) for r in df.collect())


def arrivals(spark, **rows) -> Source:
    """The shop with more header and line rows."""
    late = shop(spark, dt.datetime(2025, 3, 30), **{t: rows.get(t, []) for t in ROWS})
    old = shop(spark)
    return old.with_tables(**{t: old.table(t).unionByName(late.table(t)) for t in rows})


def test_fact_and_snapshot(loaded):
    fact = I.warehouse_fact(loaded)
    assert (fact.count(), fact.agg(F.sum("rev_amount")).first()[0]) == (6, Decimal("610.50"))
    assert loaded.read(WAREHOUSE, "dim_product").count() == 7
    assert loaded.read(WAREHOUSE, "dim_category").count() == 3
    snapshot = loaded.read(WAREHOUSE, "daily_store_snapshot").orderBy("calendar_key").collect()
    assert [[str(v) for v in row] for row in snapshot] == [
        ["1", "2207", "420.50", "2", "105.13", "240.50", "1", "290.50"],
        ["2", "2208", "190.00", "1", "95.00", "0.00", "1", "190.00"]]


def test_next_night_prices_sales_and_rentals(spark, loaded):
    day = dt.date(2025, 3, 29)
    source = arrivals(spark, sales_transactions=[("321", "1-2-333", "S1", day)],
                      sold_lines=[("2X4", "321", 3), ("3X1", "321", 6)],
                      rental_transactions=[("543", "3-4-555", "S3", day)],
                      rented_lines=[("3X3", "543", "D", 5), ("4X4", "543", "W", 7)])
    added = I.daily_refresh(source, loaded, NEXT_NIGHT)
    assert amounts(added) == ["100.00", "1050.00", "120.00", "30.00"]
    assert added.select("calendar_key").distinct().first()[0] == 4471


def test_late_line_waits_for_the_late_load(spark, loaded):
    source = arrivals(spark, sold_lines=[("3X1", "101", 1)])
    assert I.daily_refresh(source, loaded, NEXT_NIGHT).count() == 0
    assert amounts(I.late_refresh(source, loaded, NEXT_NIGHT)) == ["20.00"]
    assert I.late_refresh(source, loaded, NEXT_NIGHT).count() == 0
    assert I.warehouse_fact(loaded).select(*R.FACT_KEY).distinct().count() == 7


def change_product(spark, wh, product: str, attribute: str, value: str) -> Source:
    """Change a sales product on 30 March and run the Type 2 load that evening."""
    noon = dt.datetime(2025, 3, 30, 12, tzinfo=dt.timezone.utc)
    source = shop(spark, member_changes=[(1, "product", product, attribute, value, noon)])
    dim = H.scd2_products(source, wh.read(WAREHOUSE, "dim_product"), NEXT_NIGHT)
    I.upsert_dimension(wh, "dim_product", dim, NEXT_NIGHT, member=["product_id", "product_type"])
    return source


def test_new_price_opens_a_version_and_adds_no_fact(spark, loaded):
    source = change_product(spark, loaded, "1X3", "productprice", "200.00")
    versions = loaded.read(WAREHOUSE, "dim_product").filter("product_id = '1X3'").orderBy("product_key")
    assert [tuple(r) for r in versions.select("product_key", "sales_product_price", "dv_until").collect()] == [
        (1, Decimal("150.00"), dt.date(2025, 3, 29)), (8, Decimal("200.00"), dt.date(2040, 1, 1))]
    assert I.late_refresh(source, loaded, NEXT_NIGHT).count() == 0
    assert I.warehouse_fact(loaded).count() == 6


def test_renamed_sales_product_leaves_the_rental_of_the_same_id(spark, loaded):
    change_product(spark, loaded, "3X3", "productname", "Floor pump")
    names = loaded.read(WAREHOUSE, "dim_product").filter("product_id = '3X3'").orderBy("product_key")
    assert [r[0] for r in names.select("product_name").collect()] == ["Pump", "Bike", "Floor pump"]
