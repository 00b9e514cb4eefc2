"""Load jobs at their default schedule against the same results stated in DuckDB SQL."""

from __future__ import annotations

import pytest

from starwright import jobs
from starwright.plans import duckdb_loads as L
from starwright.plans import duckdb_sql as Q

from .compare import assert_same_rows
from .conftest import SMALL

CASES = {
    "initial_load": L.INITIAL_LOAD_SQL,
    "daily_refresh": L.DAILY_REFRESH_SQL,
    "late_refresh": L.LATE_REFRESH_SQL,
    "late_refresh_since": L.LATE_REFRESH_SINCE_SQL,
    "rollback_day": L.ROLLBACK_DAY_SQL,
    "rewind_extraction": L.REWIND_EXTRACTION_SQL,
    "retention_reload": L.RETENTION_RELOAD_SQL,
    "retention_nightly": L.RETENTION_NIGHTLY_SQL,
    "month_repair": L.MONTH_REPAIR_SQL,
    "erase_inactive_customers": Q.ERASE_INACTIVE_CUSTOMERS_SQL,
    "new_customers": L.NEW_CUSTOMERS_SQL,
    "new_stores": L.NEW_STORES_SQL,
    "new_products": L.NEW_PRODUCTS_SQL,
    "reconcile_layers": L.RECONCILE_LAYERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_duckdb(spark, duck_small, name):
    df = getattr(jobs, name)(spark, SMALL)
    assert_same_rows(df, duck_small, CASES[name])


@pytest.mark.parametrize("name", ["incremental_extract", "refresh_marts"])
def test_extract_and_marts_match_duckdb(spark, duck_small, name):
    sql = {"incremental_extract": L.INCREMENTAL_EXTRACT_SQL,
           "refresh_marts": L.REFRESH_MARTS_SQL}[name]
    assert_same_rows(getattr(jobs, name)(spark, SMALL), duck_small, sql)


def test_refresh_series_matches_closed_form(spark, duck_small):
    assert_same_rows(jobs.daily_refresh_series(spark, SMALL), duck_small,
                     L.DAILY_REFRESH_SERIES_SQL)
