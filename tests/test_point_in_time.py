"""The month-bucketed point-in-time join equals a plain interval join."""

from __future__ import annotations

import datetime as dt

from starwright.operators.joins import join_point_in_time


def test_matches_interval_join(spark):
    d = dt.date
    # Made-up versions: a member changed several times in one month, an open
    # version, a version entirely before the lines, and a member with none.
    versions = spark.createDataFrame([
        ("a", 1, d(2013, 1, 1), d(2020, 1, 14)), ("a", 2, d(2020, 1, 15), d(2020, 1, 15)),
        ("a", 3, d(2020, 1, 16), d(2020, 3, 31)), ("a", 4, d(2020, 4, 1), d(2040, 1, 1)),
        ("b", 5, d(2013, 1, 1), d(2014, 1, 1)), ("b", 6, d(2014, 1, 2), d(2040, 1, 1)),
        ("c", 7, d(2013, 1, 1), d(2015, 6, 30)),
    ], "member string, version int, dv_from date, dv_until date")
    lines = spark.createDataFrame([
        (1, "a", d(2020, 1, 14)), (2, "a", d(2020, 1, 15)), (3, "a", d(2020, 1, 16)),
        (4, "a", d(2020, 3, 31)), (5, "a", d(2020, 4, 1)), (6, "b", d(2019, 7, 4)),
        (7, "c", d(2019, 7, 4)), (8, "z", d(2020, 1, 1)), (9, "a", None),
    ], "line int, member string, day date")
    got = sorted((r.line, r.version) for r in
                 join_point_in_time(lines, versions, ["member"], "day").collect())
    plain = lines.join(versions, (lines.member == versions.member)
                       & lines.day.between(versions.dv_from, versions.dv_until))
    want = sorted((r.line, r.version) for r in plain.collect())
    assert got == want == [(1, 1), (2, 2), (3, 3), (4, 3), (5, 4), (6, 6)]
    empty = lines.filter("line < 0")
    assert join_point_in_time(empty, versions, ["member"], "day").count() == 0


def test_many_version_months_are_not_broadcast(spark):
    # Made-up members with two versions each, which together take more months than a broadcast may have rows.
    versions = spark.range(2000).selectExpr("id AS member", "explode(array(1, 2)) AS version").selectExpr(
        "member", "version", "IF(version = 1, DATE'2013-01-01', DATE'2016-01-01') AS dv_from",
        "IF(version = 1, DATE'2015-12-31', DATE'2040-01-01') AS dv_until")
    lines = spark.range(2000).selectExpr("id AS member", "date_add(DATE'2014-01-01', CAST(id AS int)) AS day")
    joined = join_point_in_time(lines, versions, ["member"], "day", broadcast=True)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [__line_bucket#" in plan and "BroadcastHashJoin [__line_bucket#" not in plan
    assert joined.count() == 2000
