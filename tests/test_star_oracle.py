"""Star-schema jobs against the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import pytest

from starwright import jobs
from starwright.plans import duckdb_sql as Q

from .compare import assert_same_rows
from .conftest import SMALL

CASES = {
    "dim_customer": Q.DIM_CUSTOMER_SQL,
    "dim_store": Q.DIM_STORE_SQL,
    "dim_product_sales": Q.DIM_PRODUCT_SALES_SQL,
    "dim_product_rental": Q.DIM_PRODUCT_RENTAL_SQL,
    "dim_product": Q.DIM_PRODUCT_SQL,
    "dim_category": Q.DIM_CATEGORY_SQL,
    "dim_calendar": Q.DIM_CALENDAR_SQL,
    "customer_cohorts": Q.CUSTOMER_COHORTS_SQL,
    "store_feed_gaps": Q.STORE_FEED_GAPS_SQL,
    "lines_sales": Q.LINES_SALES_SQL,
    "lines_rental_daily": Q.LINES_RENTAL_DAILY_SQL,
    "lines_rental_weekly": Q.LINES_RENTAL_WEEKLY_SQL,
    "revenue_lines": Q.REVENUE_LINES_SQL,
    "revenue_fact": Q.REVENUE_FACT_SQL,
    "fact_sales": Q.FACT_SALES_SQL,
    "fact_rental": Q.FACT_RENTAL_SQL,
    "category_aggregate": Q.CATEGORY_AGGREGATE_SQL,
    "snapshot_base": Q.SNAPSHOT_BASE_SQL,
    "category_revenue": Q.CATEGORY_REVENUE_SQL,
    "high_value_transactions": Q.HIGH_VALUE_TRANSACTIONS_SQL,
    "local_revenue": Q.LOCAL_REVENUE_SQL,
    "daily_store_snapshot": Q.DAILY_STORE_SNAPSHOT_SQL,
    "monthly_region_revenue": Q.MONTHLY_REGION_REVENUE_SQL,
    "monthly_category_revenue": Q.MONTHLY_CATEGORY_REVENUE_SQL,
    "store_revenue_rank": Q.STORE_REVENUE_RANK_SQL,
    "top_products_by_category": Q.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "customer_value": Q.CUSTOMER_VALUE_SQL,
    "rental_mix": Q.RENTAL_MIX_SQL,
    "local_share_monthly": Q.LOCAL_SHARE_MONTHLY_SQL,
    "transaction_totals": Q.TRANSACTION_TOTALS_SQL,
    "revenue_rollup": Q.REVENUE_ROLLUP_SQL,
    "vendor_revenue": Q.VENDOR_REVENUE_SQL,
    "products_bought_together": Q.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "price_version_revenue": Q.PRICE_VERSION_REVENUE_SQL,
    "store_history": Q.STORE_HISTORY_SQL,
    "rental_product_history": Q.RENTAL_PRODUCT_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, duck_small, name):
    df = getattr(jobs, name)(spark, SMALL)
    assert_same_rows(df, duck_small, CASES[name])


CHECK_CASES = {
    "check_line_keys": Q.CHECK_LINE_KEYS_SQL,
    "orphan_references": Q.ORPHAN_REFERENCES_SQL,
    "column_rule_violations": Q.COLUMN_RULE_VIOLATIONS_SQL,
    "check_headers_lines": Q.CHECK_HEADERS_LINES_SQL,
    "late_line_profile": Q.LATE_LINE_PROFILE_SQL,
    "customer_name_collisions": Q.CUSTOMER_NAME_COLLISIONS_SQL,
    "missing_transactions": Q.MISSING_TRANSACTIONS_SQL,
    "quarantine_lines": Q.QUARANTINE_LINES_SQL,
    "revenue_balance": Q.REVENUE_BALANCE_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECK_CASES))
def test_checks_match_duckdb(spark, duck_small, name):
    df = getattr(jobs, name)(spark, SMALL)
    assert_same_rows(df, duck_small, CHECK_CASES[name])


MORE_CASES = {
    "stream_dedup_lines": Q.STREAM_DEDUP_LINES_SQL,
    "stream_late_lines": Q.STREAM_LATE_LINES_SQL,
    "apply_member_changes": Q.APPLY_MEMBER_CHANGES_SQL,
    "member_change_quarantine": Q.MEMBER_CHANGE_QUARANTINE_SQL,
    "scd2_detect": Q.SCD2_DETECT_SQL,
    "reconcile_current": Q.RECONCILE_CURRENT_SQL,
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_match_duckdb(spark, duck_small, name):
    df = getattr(jobs, name)(spark, SMALL)
    assert_same_rows(df, duck_small, MORE_CASES[name])


@pytest.mark.parametrize("name", ["scd2_customers", "scd2_products"])
def test_single_type2_runs_match_duckdb(spark, duck_small, name):
    sql = {"scd2_customers": Q.SCD2_CUSTOMERS_SQL, "scd2_products": Q.SCD2_PRODUCTS_SQL}[name]
    assert_same_rows(getattr(jobs, name)(spark, SMALL), duck_small, sql)


@pytest.mark.parametrize("name", ["scd2_customers_history", "scd2_products_history",
                                  "products_as_of"])
def test_history_matches_duckdb(spark, duck_small, name):
    sql = {"scd2_customers_history": Q.SCD2_CUSTOMERS_HISTORY_SQL,
           "scd2_products_history": Q.SCD2_PRODUCTS_HISTORY_SQL,
           "products_as_of": Q.PRODUCTS_AS_OF_SQL}[name]
    assert_same_rows(getattr(jobs, name)(spark, SMALL), duck_small, sql)


@pytest.mark.parametrize("name", ["fact_point_in_time", "check_fact_amounts",
                                  "check_join_cardinality"])
def test_point_in_time_matches_duckdb(spark, duck_small, name):
    sql = {"fact_point_in_time": Q.FACT_POINT_IN_TIME_SQL,
           "check_fact_amounts": Q.CHECK_FACT_AMOUNTS_SQL,
           "check_join_cardinality": Q.CHECK_JOIN_CARDINALITY_SQL}[name]
    assert_same_rows(getattr(jobs, name)(spark, SMALL), duck_small, sql)
