"""Join helpers: size-checked broadcast, anti-join appends, point-in-time lookups."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is shipped whole to every executor.  The
#: broadcast side is always projected to a key and a few columns (tens of
#: bytes a row), so the bound keeps a broadcast in the tens of megabytes.
#: Beyond it the join falls back to a shuffle join that adaptive execution
#: can still turn into a broadcast from runtime sizes.
BROADCAST_ROW_LIMIT = 1_000_000
#: The same for versions spread over months: one member takes a row for every
#: month, with dates and prices, and a plan holds several such tables at once.
VERSION_ROW_LIMIT = 100_000


_BOUNDED: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows and is remembered for the
    frame, so a dimension used by many joins is counted once.
    """
    known = _BOUNDED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def broadcast_if_bounded(df: DataFrame, *columns: str | Column,
                         max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` (projected to ``columns``), marked for broadcast only if its size is proven small.

    The bound is checked on ``df`` itself, before projection or filtering;
    above it the frame is returned unmarked and joins shuffle instead.
    """
    out = df.select(*columns) if columns else df
    return F.broadcast(out) if is_bounded(df, max_rows) else out


def date_span(df: DataFrame, date_col: str) -> tuple:
    """(earliest, latest) value of a date column: two scalars reach the driver."""
    row = df.agg(F.min(date_col), F.max(date_col)).first()
    return row[0], row[1]


def join_point_in_time(lines: DataFrame, versions: DataFrame, keys: list[str],
                       date_col: str, span: tuple | None = None, broadcast: bool = False,
                       valid_from: str = "dv_from", valid_until: str = "dv_until") -> DataFrame:
    """Join each line to the version of its member that was valid on the line's date.

    Members with one version join on their natural key alone.  The versions of
    members with several are spread over the calendar months they cover
    within ``span`` (the lines' earliest and latest date), and their lines
    join on key and month; the inclusive interval is the residual condition
    either way.  A line therefore meets at most its own month's versions, so a
    member with hundreds of versions never pairs each of its lines with all of
    them, while the many unchanged members cost one row each.  ``broadcast``
    ships the spread versions, and the set of changed members, to every
    executor where a count of their own rows proves them small.
    """
    low, high = span if span is not None else date_span(lines, date_col)
    if low is None:
        return lines.join(versions, keys, "inner").limit(0)
    low_lit, high_lit = F.lit(low).cast("date"), F.lit(high).cast("date")
    # Bucket of members with a single version; no month bucket can equal it.
    unchanged = F.lit("0001-01-01").cast("date")
    changed = (versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("__versions"))
               .filter(F.col("__versions") > 1).select(*keys, F.lit(True).alias("__changed")))
    first_month = F.trunc(F.greatest(F.col(valid_from), low_lit), "month")
    last_month = F.trunc(F.least(F.col(valid_until), high_lit), "month")
    months = F.when(F.col(valid_from) > high_lit, F.array().cast("array<date>")).when(
        F.col(valid_until) < low_lit, F.array().cast("array<date>")).otherwise(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    spread = (versions.join(changed, keys, "left")
              .withColumn("__version_bucket", F.explode(
                  F.when(F.col("__changed"), months).otherwise(F.array(unchanged))))
              .drop("__changed")
              .withColumnsRenamed({k: f"__version_{k}" for k in keys}))
    # Spark's size estimate does not count the months, so it is not left to choose a broadcast.
    small = broadcast and is_bounded(spread, VERSION_ROW_LIMIT)
    spread = F.broadcast(spread) if small else spread.hint("merge")
    flags = changed.withColumnsRenamed({k: f"__flag_{k}" for k in keys})
    if broadcast:
        flags = broadcast_if_bounded(flags)
    flag_cond: Column = F.lit(True)
    for key in keys:
        flag_cond = flag_cond & (F.col(key) == F.col(f"__flag_{key}"))
    dated = (lines.join(flags, flag_cond, "left")
             .withColumn("__line_bucket",
                         F.when(F.col("__changed"), F.trunc(F.col(date_col), "month"))
                         .otherwise(unchanged))
             .drop("__changed", *[f"__flag_{k}" for k in keys]))
    cond: Column = F.col("__line_bucket") == F.col("__version_bucket")
    for key in keys:
        cond = cond & (F.col(key) == F.col(f"__version_{key}"))
    cond = cond & F.col(date_col).between(F.col(valid_from), F.col(valid_until))
    joined = dated.join(spread, cond, "inner")
    return joined.drop(*[f"__version_{k}" for k in keys], "__line_bucket", "__version_bucket")
