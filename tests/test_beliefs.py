"""Prices on two time axes against a plain look-up for every pair of moments."""

from __future__ import annotations

import datetime as dt
import os
import random

from starwright.plans import beliefs as B
from starwright.sources import read_source

TINY = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
CHANGE = "entity string, member_id string, attribute string, value string, changed_at timestamp, change_id long, " \
         "recorded_at timestamp"


def day(n):
    return dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def shop(spark, prices):
    products = spark.createDataFrame([(p, v) for p, v in prices.items()], "productid string, price string") \
        .selectExpr("productid", "CAST(price AS decimal(7,2)) AS productprice")
    return read_source(spark, TINY).with_tables(products=products)


def changes(spark, rows):
    return spark.createDataFrame([("product", p, "productprice", v, day(t), i, day(r)) for p, v, t, i, r in rows], CHANGE)


def test_every_pair_of_moments(spark):
    rng = random.Random(4)
    stored = {"a": "1.00", "b": None, "c": "3.00"}
    rows = []
    for i in range(60):  # many changes of one day, recorded in any order
        start = rng.randrange(12)
        rows.append((rng.choice("aab"), rng.choice([f"{i}.50", None]), start, i, start + rng.randrange(9)))
    spans = [tuple(r) for r in B.price_beliefs(shop(spark, stored), changes(spark, rows)).collect()]
    at = lambda moment: moment.astimezone(dt.timezone.utc) if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    spans = [(p, v, *map(at, times)) for p, v, *times in spans]
    assert len(spans) == len(set(spans)) > 30
    for product, first in stored.items():
        for known in range(-1, 24):
            for about in range(-1, 14):
                told = [(t, i, v) for p, v, t, i, r in rows if p == product and r <= known and t <= about]
                want = max(told, key=lambda c: c[:2])[2] if told else first
                got = [v for p, v, a, b, c, d in spans
                       if p == product and a <= day(about) < b and c <= day(known) < d]
                assert [None if v is None else f"{v:.2f}" for v in got] == [want and f"{float(want):.2f}"]


def test_a_change_that_arrives_late(spark):
    beliefs = B.price_beliefs(shop(spark, {"a": "1.00"}), changes(spark, [("a", "2.00", 10, 1, 20)]))
    price = lambda known, about: [float(r.price) for r in B.believed_at(beliefs, day(known), day(about)).collect()]
    assert (price(15, 12), price(20, 12), price(20, 9)) == ([1.0], [2.0], [1.0])


def test_no_products(spark):
    source = shop(spark, {"a": "1.00"})
    empty = source.with_tables(products=source.products.limit(0))
    assert B.price_beliefs(empty, changes(spark, []).limit(0)).count() == 0
