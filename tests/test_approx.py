"""Approximate answers against exact ones, within the promised error."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import approx as A
from starwright.plans import facts as R
from starwright.plans import marts as M
from starwright.plans.warehouse import WAREHOUSE, Warehouse
from starwright.sources import read_source

from .conftest import ODD, SMALL


def test_distinct_transactions_within_error(spark):
    fact = jobs.revenue_fact(spark, SMALL)
    approx = A.approx_store_day_transactions(fact)
    exact = M.snapshot_base(fact).select("store_key", "calendar_key", "total_transactions")
    both = approx.join(exact, ["store_key", "calendar_key"], "full_outer")
    assert both.filter(F.col("approx_transactions").isNull()
                       | F.col("total_transactions").isNull()).count() == 0
    err = F.abs(F.col("approx_transactions") - F.col("total_transactions")) / F.col(
        "total_transactions")
    n = both.count()
    assert both.filter(err > 0.15).count() == 0
    assert both.filter(err <= 0.05).count() >= 0.95 * n


def test_quantiles_are_group_values_near_rank(spark):
    star_fact = jobs._star_and_fact(spark, SMALL)
    star, fact = star_fact
    q = A.approx_line_revenue_quantiles(fact, star).collect()
    rows = (jobs.P.with_month(jobs.P.with_product(fact, star, "category_id"))
            .select("category_id", "calendar_year", "rev_amount").collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.category_id, r.calendar_year), []).append(r.rev_amount)
    for r in q:
        values = sorted(groups[(r.category_id, r.calendar_year)])
        n = len(values)
        assert r.fact_rows == n
        for p, v in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be a value of the group"
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_heavy_hitters_bounds(spark):
    for folder in (SMALL, ODD):
        lines = spark.read.parquet(f"{folder}/sold_lines.parquet").repartition(7)
        exact = Counter(r[0] for r in lines.select("productid").collect())
        n = sum(exact.values())
        got = {r.product_id: r.est_rows for r in A.approx_top_products(lines).collect()}
        for pid, f in exact.items():
            if f >= 0.01 * n:
                assert pid in got
        for pid, est in got.items():
            assert exact[pid] >= 0.005 * n
            assert est <= exact[pid] and exact[pid] - est <= 0.005 * n


def test_distinct_customers_within_error(spark):
    star, fact = jobs._star_and_fact(spark, SMALL)
    approx = A.approx_distinct_customers_monthly(fact, star)
    exact = (jobs.P.with_month(jobs.P.with_store(fact, star, "store_id"))
             .groupBy("store_id", "calendar_year", "calendar_month")
             .agg(F.count_distinct("cust_key").alias("exact")))
    both = approx.join(exact, ["store_id", "calendar_year", "calendar_month"], "full_outer")
    assert both.filter(F.col("approx_customers").isNull() | F.col("exact").isNull()).count() == 0
    err = F.abs(F.col("approx_customers") - F.col("exact")) / F.col("exact")
    assert both.filter(err > 0.15).count() == 0
    assert both.filter(err <= 0.05).count() >= 0.95 * both.count()


def test_any_period_from_stored_days(spark):
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    fact = R.revenue_fact(source, star).persist()
    last = fact.agg(F.max("calendar_key")).first()[0]
    wh = Warehouse.create(spark)
    A.add_store_days(wh, fact.filter(F.col("calendar_key") < last - 30))
    first_files = set(wh.read(WAREHOUSE, A.STORE_DAYS).inputFiles())
    days = A.add_store_days(wh, fact)
    assert first_files < set(days.inputFiles())
    assert days.count() == fact.select("store_key", "calendar_key").distinct().count()
    for start, end in ((1, last), (last - 60, last - 20), (last - 400, last)):
        rows = defaultdict(list)
        for store, customer, amount in fact.filter(F.col("calendar_key").between(start, end)) \
                .join(star.store, "store_key").select("store_id", "cust_key", "rev_amount").collect():
            rows[store].append((customer, amount))
        got = A.approx_store_period(days, star.store, start, end).collect()
        assert sorted(r.store_id for r in got) == sorted(rows)
        for r in got:
            amounts, n = sorted(a for _, a in rows[r.store_id]), len(rows[r.store_id])
            customers = len({c for c, _ in rows[r.store_id]})
            assert (r.fact_rows, r.revenue) == (n, sum(amounts))
            assert abs(r.approx_customers - customers) <= 0.05 * customers
            for value, rank in ((r.p50, 0.5), (r.p90, 0.9)):
                low, high = bisect_left(amounts, value) + 1, bisect_right(amounts, value)
                assert low <= high and low - 1 - 0.01 * n <= rank * n <= high + 1 + 0.01 * n
