"""Plan shape: no Cartesian products or row-at-a-time Python, filters and projections reach scans."""

from __future__ import annotations

import datetime as dt

from starwright import jobs
from starwright.plans import checks as K
from starwright.plans import facts as R
from starwright.plans import history as H
from starwright.plans import incremental as I
from starwright.plans import marts as M
from starwright.plans import reports as P
from starwright.sources import read_source

from .conftest import SMALL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_marts_plans(spark):
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    fact = R.revenue_fact(source, star)
    for df in (fact, M.daily_store_snapshot(fact, star), M.category_aggregate(fact, star),
               P.revenue_rollup(fact, star), P.top_products_by_category(fact, star)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_line_scan_reads_only_needed_columns(spark):
    source = read_source(spark, SMALL)
    plan = _plan(R.revenue_lines(source))
    assert "PushedFilters: [In(rentaltype, [D,W])" in plan or "In(rentaltype" in plan
    assert "ReadSchema: struct<productid:string,tid:string,noofitems:int>" in plan


def test_extraction_cutoff_reaches_header_scans(spark):
    source = read_source(spark, SMALL)
    plan = _plan(I.incremental_extract(source, dt.date(2025, 3, 1)))
    assert plan.count("GreaterThan(tdate,2025-03-01)") >= 2


def test_night_deals_only_its_own_lines(spark):
    source = read_source(spark, SMALL)
    plan = _plan(I.fact_rows_of(source, R.build_star(source), after=dt.date(2025, 3, 1)))
    # Lines are picked by their headers below the shuffle, once for sales and once for rentals.
    assert plan.count("LeftSemi, BuildRight") == 2 and plan.index("REPARTITION_BY_COL") < plan.index("LeftSemi"), plan


def test_lines_shuffle_once(spark):
    # Results that are still cached would show their own plans.
    spark.catalog.clearCache()
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(R.revenue_fact(source, star))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_transaction = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tid#" in line]
    # One for the lines, one for the headers; repeats, join and grouping need no other.
    assert len(by_transaction) == 2, plan


def test_many_lines_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "LINES_PER_TASK", 1000)
    source = read_source(spark, SMALL)
    lines = source.sold_lines.count() + source.rented_lines.filter("rentaltype IN ('D', 'W')").count()
    spark.catalog.clearCache()
    plan = _plan(R.revenue_fact(source, R.build_star(source)))
    by_transaction = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tid#" in line]
    # The headers follow the lines.
    assert len(by_transaction) <= 2 and any(f", {lines // 1000 + 1})" in line for line in by_transaction), plan


def test_many_fact_rows_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "LINES_PER_TASK", 1000)
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    fact = spark.createDataFrame([], R.revenue_fact(source, star).schema)
    for mart, key in ((I.monthly_category_aggregate, "month"), (M.daily_store_snapshot, "store_key")):
        plan = _plan(mart(fact, star, count=77_000))
        assert [x for x in plan.splitlines() if f"hashpartitioning({key}#" in x and ", 78), REPARTITION_BY_NUM" in x], plan
    lines = source.sold_lines.count() + source.rented_lines.count()
    plan = _plan(jobs.category_aggregate(spark, SMALL))
    dealt = [x for x in plan.splitlines() if "hashpartitioning(cust_key#" in x]
    assert len(dealt) == 1 and f", {lines // 1000 + 1}), REPARTITION_BY_NUM" in dealt[0], plan


def test_snapshot_shuffles_once(spark):
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    plan = _plan(M.daily_store_snapshot(spark.createDataFrame([], R.revenue_fact(source, star).schema), star))
    assert plan.count("Exchange hashpartitioning(store_key#") == 1, plan


def test_quarantine_shuffles_lines_once(spark):
    source = read_source(spark, SMALL)
    plan = _plan(K.quarantine_lines(source, R.build_star(source)))
    by_transaction = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tid#" in line]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "noofitems#" in line]
    # One for the lines, one for the headers at most.
    assert len(by_transaction) <= 2 and len(scans) == 1, plan


def test_monthly_aggregate_shuffles_once(spark):
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    plan = _plan(I.monthly_category_aggregate(R.revenue_fact(source, star), star))
    assert plan.count("Exchange hashpartitioning(month#") == 1 and "Exchange hashpartitioning(cust_key#" not in plan, plan


def test_members_of_changes_are_not_broadcast(spark):
    plan = _plan(H.customer_states(read_source(spark, SMALL)))
    joins = [line for line in plan.splitlines() if "Join [" in line and "member_id#" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins), plan


def test_replay_broadcasts_no_members(spark):
    source = read_source(spark, SMALL)
    plan = _plan(H.scd2_customers(source, R.build_star(source).customer, dt.datetime(2025, 3, 1)))
    assert "SortMergeJoin [customer_id#" in plan and "__base_customer_name" in plan, plan
    assert not [x for x in plan.splitlines() if "BroadcastHashJoin [customer_id#" in x and "Inner" in x], plan


def test_versioned_star_leaves_its_lineage_behind(spark):
    source = read_source(spark, SMALL)
    plan = _plan(R.revenue_fact(source, jobs.history_star(source), point_in_time=True))
    assert "member_changes" not in plan and "changed_at" not in plan, plan


def test_replay_checks_the_feed_once(spark):
    source = read_source(spark, SMALL)
    star = R.build_star(source)
    for history in (H.scd2_products_history(source, star.product), H.scd2_customers_history(source, star.customer)):
        plan = _plan(history)
        assert "change_id" not in plan, plan
