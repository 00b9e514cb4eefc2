"""Loads that keep the warehouse current: initial, daily, late, new members, corrections.

Every load stages its rows first (stamped with the extraction time, not yet
loaded), checks them, publishes only rows whose key the warehouse lacks and
then acknowledges the run.  A retry at any point adds nothing twice.

The staged and the published fact and both marts are divided by month of the
business date.  A night's rows cover a handful of months, so publishing them,
bringing the marts up to date and correcting a day read and write only those
months, not all of history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded, is_bounded
from ..operators.keys import assign_keys, highest_key
from ..sources import Source, source_as_of, ts_literal
from . import checks as K
from . import dimensions as D
from . import facts as R
from . import history as H
from . import marts as M
from .warehouse import STAGING, WAREHOUSE, Warehouse

FACT = "fact"
SNAPSHOT = "daily_store_snapshot"
ERASED = "erased_customers"
AUDIT_COLUMNS = ["extraction_ts", "loaded"]
STAGED_FACT_COLUMNS = R.FACT_COLUMNS + AUDIT_COLUMNS
DIMENSIONS = {"dim_customer": ("cust_key", D.CUSTOMER_COLUMNS),
              "dim_store": ("store_key", D.STORE_COLUMNS),
              "dim_product": ("product_key", D.PRODUCT_COLUMNS),
              "dim_category": ("category_key", D.CATEGORY_COLUMNS),
              "dim_calendar": ("calendar_key", D.CALENDAR_COLUMNS)}

#: Tasks, and so files, that one month of a large mart is divided into at most.
MONTH_SLICES = 16
#: Rows that one task sorts by month when it copies staged facts.
COPIED_PER_TASK = 1_000_000

#: What identifies a member over all its versions.
MEMBERS = {"dim_product": ["product_id", "product_type"], "dim_customer": ["customer_id"]}


def fact_month(calendar_key: str = "calendar_key") -> F.Column:
    """Partition value of a fact row: year * 100 + month of its business date."""
    day = C.calendar_date(calendar_key)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def month_of(day: dt.date) -> int:
    """:func:`fact_month` of a date."""
    return day.year * 100 + day.month


# ------------------------------------------------------------ times

def latest_row_time(source: Source) -> dt.datetime:
    """End of the UTC day of the latest recorded row: later than every row of the source."""
    stamps = [source.table(t).select(F.col(c).alias("t"))
              for t, c in [("sales_transactions", "entered_at"), ("sold_lines", "entered_at"),
                           ("rental_transactions", "entered_at"), ("rented_lines", "entered_at"),
                           ("customers", "created_at"), ("stores", "created_at"),
                           ("products", "created_at"), ("rental_products", "created_at")]]
    latest = reduce(DataFrame.unionByName, stamps).agg(F.max(C.utc_date("t"))).first()[0]
    return C.day_end_of(latest)


# ------------------------------------------------------------ warehouse star

def warehouse_star(wh: Warehouse) -> R.Star:
    """The published dimensions as a star."""
    return R.Star(customer=wh.read(WAREHOUSE, "dim_customer"),
                  store=wh.read(WAREHOUSE, "dim_store"),
                  product=wh.read(WAREHOUSE, "dim_product"),
                  category=wh.read(WAREHOUSE, "dim_category"),
                  calendar=wh.read(WAREHOUSE, "dim_calendar"))


def warehouse_fact(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    return wh.read(WAREHOUSE, FACT, months).select(*R.FACT_COLUMNS)


def by_month(rows: DataFrame) -> DataFrame:
    """Rows with their month, whole months per task where they are small, several tasks where not."""
    return rows.withColumn("month", fact_month()).hint("rebalance", F.col("month"))


def staged_fact(wh: Warehouse) -> DataFrame:
    return wh.staged(FACT).select(*STAGED_FACT_COLUMNS)


# ------------------------------------------------------------ checks before publishing

def check_fact_keys(rows: DataFrame, star: R.Star) -> None:
    """Primary key unique and every foreign key present in its dimension, or raise."""
    K.require_unique(rows, R.FACT_KEY, "fact primary key")
    orphans = K.check_foreign_keys(rows, {
        "product_key": (star.product, "product_key"), "cust_key": (star.customer, "cust_key"),
        "store_key": (star.store, "store_key"), "calendar_key": (star.calendar, "calendar_key")})
    K.require_empty(orphans, "fact foreign keys")


def publish_mart(wh: Warehouse, name: str, rows: DataFrame, key: list[str],
                 parents: dict[str, tuple[DataFrame, str]], months: list[int] | None = None) -> DataFrame:
    """Replace a warehouse mart, or some months of it, once its written rows pass the key checks."""
    def check(written: DataFrame) -> None:
        K.require_unique(written, key, f"{name} primary key")
        K.require_empty(K.check_foreign_keys(written, parents), f"{name} foreign keys")

    if months is None:
        return wh.replace(WAREHOUSE, name, rows, check)
    return wh.replace_months(WAREHOUSE, name, rows if "month" in rows.columns else by_month(rows), months, check)


def monthly_category_aggregate(fact: DataFrame, star: R.Star, count: int = 0) -> DataFrame:
    """The category aggregate with its month.

    It has almost as many rows as the fact, so both the grouping and the
    division by month use one shuffle, into :data:`MONTH_SLICES` sets of days a month.
    ``count`` is as for :func:`marts.daily_store_snapshot`.
    """
    placed = fact.withColumns({"month": fact_month(), "slice": F.col("calendar_key") % MONTH_SLICES})
    return (M.category_aggregate(R.dealt(placed, count, "month", "slice"), star, ("month", "slice"))
            .select(*M.CATEGORY_AGGREGATE_KEY, "total_amount", "month"))


def publish_marts(wh: Warehouse) -> DataFrame:
    """Bring the category aggregate and the daily snapshot up to date; return the snapshot.

    Only months whose facts were added to, corrected or dropped since are read
    and computed again.  Other months would come out the same: a fact row's
    member versions keep the values that marts use.
    """
    star = warehouse_star(wh)
    parents = {"store_key": (star.store, "store_key"), "calendar_key": (star.calendar, "calendar_key")}
    marts = [("category_aggregate", monthly_category_aggregate, M.CATEGORY_AGGREGATE_KEY,
              parents | {"cust_key": (star.customer, "cust_key"), "category_key": (star.category, "category_key")}),
             (SNAPSHOT, M.daily_store_snapshot, M.SNAPSHOT_KEY, parents)]

    def refresh(name: str, compute: Callable, key: list[str], needed: dict) -> None:
        months = wh.outdated_months(name, FACT)
        if months or not wh.has(WAREHOUSE, name):
            fact = warehouse_fact(wh, months)
            publish_mart(wh, name, compute(fact, star, count=fact.count()), key, needed, months)

    in_parallel(*[lambda mart=mart: refresh(*mart) for mart in marts])
    return wh.read(WAREHOUSE, SNAPSHOT)


# ------------------------------------------------------------ fact publishing

def publish_unloaded(wh: Warehouse, run_at: dt.datetime | None = None) -> DataFrame:
    """Copy staged fact rows of unacknowledged runs into the warehouse fact, then acknowledge.

    Only rows whose key the warehouse lacks are appended, so a retry after a
    stop between copying and acknowledging adds no duplicate.  ``run_at`` is
    recorded as the time of publishing, by default the latest staged run's own.
    """
    runs = wh.unacknowledged_runs(FACT)
    if runs:
        # One value per month.
        rows = dict(wh.runs(FACT).filter(F.col("run_id").isin(runs)).groupBy("month").agg(F.sum("row_count")).collect())

        def unloaded(months: list[int]) -> DataFrame:
            return wh.read(STAGING, FACT, months).filter(F.col("run_id").isin(runs)).select(*R.FACT_COLUMNS)

        if rows.keys() & set(wh.months(WAREHOUSE, FACT)):
            known = warehouse_fact(wh, list(rows)).select(*R.FACT_KEY)
            wh.append(WAREHOUSE, FACT, by_month(unloaded(list(rows)).join(known, R.FACT_KEY, "left_anti")),
                      partition_by=("month",))
        else:
            # Staged files hold a month each already.  Tasks still sort what they copy, so they get a few months at a time.
            for months in month_groups(rows, COPIED_PER_TASK * wh.spark.sparkContext.defaultParallelism):
                wh.append(WAREHOUSE, FACT, unloaded(months).withColumn("month", fact_month()), partition_by=("month",))
        wh.acknowledge(FACT, runs, run_at)
    return warehouse_fact(wh)


def month_groups(rows: dict[int, int], most: int) -> list[list[int]]:
    """Months in groups that hold at most ``most`` rows, or one month each."""
    groups: list[list[int]] = []
    held = 0
    for month in sorted(rows):
        if not groups or held + rows[month] > most:
            groups.append([])
            held = 0
        groups[-1].append(month)
        held += rows[month]
    return groups


def fact_as_of_run(wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """The warehouse fact as the load run at ``run_at`` left it, with each row's extraction time.

    A row counts from the run that published it, not from the one that staged it.
    """
    return wh.published_by(FACT, run_at).select(*R.FACT_COLUMNS, "extraction_ts")


def missing_rows(wh: Warehouse, rows: DataFrame, absent_on: list[str] | None = None,
                 known_from_key: int | None = None) -> DataFrame:
    """The rows that the staged fact lacks (by key, or by ``absent_on`` natural columns).

    ``known_from_key`` limits the comparison to staged rows with a calendar
    key at least that high: a transaction has one date, so rows dated
    earlier than every candidate cannot share a key with one.
    """
    rows = rows.select(*R.FACT_COLUMNS)
    if wh.has(STAGING, FACT):
        known = wh.read(STAGING, FACT).select(*R.FACT_COLUMNS)
        if known_from_key is not None:
            known = known.filter(F.col("calendar_key") >= known_from_key)
        if absent_on is None:
            rows = rows.join(known.select(*R.FACT_KEY), R.FACT_KEY, "left_anti")
        else:
            products = broadcast_if_bounded(wh.read(WAREHOUSE, "dim_product"), "product_key",
                                            "product_id", "product_type")
            known_nat = known.join(products, "product_key").select(*absent_on).distinct()
            rows = (rows.join(products, "product_key")
                    .join(known_nat, absent_on, "left_anti").select(*R.FACT_COLUMNS))
    return rows


def stage_fact_rows(wh: Warehouse, rows: DataFrame, extraction_ts: dt.datetime) -> DataFrame:
    """Stage fact rows as one run, which counts once its written rows pass the key checks; return them as staged."""
    # Sorted by date inside each file, so later date-bounded comparisons skip
    # most row groups of the staged fact by their min/max statistics.
    rows = by_month(rows).sortWithinPartitions("month", "calendar_key")
    run_id = wh.stage(FACT, rows, extraction_ts, lambda written: check_fact_keys(written, warehouse_star(wh)))
    return wh.read(STAGING, FACT).filter(F.col("run_id") == run_id)


# ------------------------------------------------------------ initial load

def initial_load(source: Source, wh: Warehouse, extraction_ts: dt.datetime | None = None
                 ) -> DataFrame:
    """Build and publish every dimension, the fact and both marts from the source as of a time.

    Returns the staged fact: every fact row stamped ``extraction_ts`` and loaded.
    """
    extraction_ts = extraction_ts or latest_row_time(source)
    src = source_as_of(source, extraction_ts)
    load_dimensions(src, wh, extraction_ts)
    stage_fact_rows(wh, missing_rows(wh, R.revenue_fact(src, warehouse_star(wh))), extraction_ts)
    publish_unloaded(wh)
    in_parallel(lambda: publish_marts(wh),
                lambda: wh.replace(STAGING, "quarantine_lines",
                                   K.quarantine_lines(src, warehouse_star(wh))))
    return staged_fact(wh)


def load_dimensions(src: Source, wh: Warehouse, extraction_ts: dt.datetime) -> None:
    """Build, stage and publish every dimension; the line tables are not read."""
    star = R.build_star(src)

    def publish_dimension(name: str, df: DataFrame) -> None:
        key, columns = DIMENSIONS[name]
        K.require_empty(K.check_primary_key(df, [key]), f"{name} primary key")
        run = wh.stage(name, df.select(*columns), extraction_ts)
        wh.replace(WAREHOUSE, name, wh.read(STAGING, name).filter(F.col("run_id") == run)
                   .select(*columns))
        wh.acknowledge(name, [run])

    in_parallel(*[lambda n=name, d=df: publish_dimension(n, d)
                  for name, df in [("dim_customer", star.customer), ("dim_store", star.store),
                                   ("dim_product", star.product),
                                   ("dim_category", star.category),
                                   ("dim_calendar", star.calendar)]])


def in_parallel(*steps: Callable[[], object]) -> None:
    """Run independent steps as concurrent Spark jobs; the first failure is raised.

    Each step is its own set of small jobs; submitting them together lets the
    scheduler fill the cluster instead of idling between them.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


# ------------------------------------------------------------ daily and late loads

def extraction_cutoff(wh: Warehouse) -> dt.date | None:
    """The latest date among staged extraction stamps; None for an empty fact."""
    if not wh.has(STAGING, f"{FACT}__runs"):
        return None
    # One row per load run: the staged rows themselves are not read.
    return wh.runs(FACT).agg(F.max(C.utc_date("latest_stamp"))).first()[0]


def fact_rows_of(source: Source, star: R.Star, after: dt.date | None = None,
                 since: dt.date | None = None, point_in_time: bool = False) -> DataFrame:
    """Fact rows of the source resolved against ``star``, limited by business date.

    ``after`` keeps headers dated strictly later; ``since`` keeps headers dated
    on or after it.  Both filters sit on the header scans.
    """
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("tdate") > F.lit(after))
    if since is not None:
        cond = cond & (F.col("tdate") >= F.lit(since))
    limited = source.with_tables(sales_transactions=source.sales_transactions.filter(cond),
                                 rental_transactions=source.rental_transactions.filter(cond))
    if after is not None:
        limited = limited.with_tables(sold_lines=_lines_of(limited.sold_lines, limited.sales_transactions),
                                      rented_lines=_lines_of(limited.rented_lines, limited.rental_transactions))
    return R.revenue_fact(limited, star, point_in_time)


def _lines_of(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """The lines of a few nights' transactions, so that no others are dealt; all lines if there are many headers."""
    tids = heads.select("tid")
    return lines.join(F.broadcast(tids), "tid", "left_semi") if is_bounded(tids) else lines


def stage_daily_refresh(source: Source, wh: Warehouse, run_at: dt.datetime,
                        point_in_time: bool = False) -> DataFrame:
    """Stage, unloaded, the fact rows of transactions dated after the extraction cutoff.

    The cutoff is the latest date among staged extraction stamps; lines dated
    on or before it are left to the late load.  Rows whose key is already
    staged are skipped, so a second run stages nothing.
    """
    cutoff = extraction_cutoff(wh)
    rows = fact_rows_of(source_as_of(source, run_at), warehouse_star(wh), after=cutoff,
                        since=retained_since(wh), point_in_time=point_in_time)
    return stage_fact_rows(wh, missing_rows(wh, rows, known_from_key=_day_key(cutoff, 1)), run_at)


def daily_refresh(source: Source, wh: Warehouse, run_at: dt.datetime,
                  point_in_time: bool = False) -> DataFrame:
    """Stage, publish and acknowledge the night's new fact rows; return the rows added."""
    staged = stage_daily_refresh(source, wh, run_at, point_in_time)
    publish_unloaded(wh, run_at)
    return _staged_run(wh, staged)


def late_refresh(source: Source, wh: Warehouse, run_at: dt.datetime,
                 since: dt.date | None = None, point_in_time: bool = False) -> DataFrame:
    """Load lines of any date that the fact lacks, comparing on natural product identity.

    ``since`` bounds both sides: only transactions dated on or after it are
    extracted, and only those are compared.
    """
    staged = stage_fact_rows(wh, late_rows(source, wh, run_at, since, point_in_time), run_at)
    publish_unloaded(wh, run_at)
    return _staged_run(wh, staged)


def late_rows(source: Source, wh: Warehouse, run_at: dt.datetime, since: dt.date | None = None,
              point_in_time: bool = False, star: R.Star | None = None) -> DataFrame:
    """The rows that :func:`late_refresh` would load, resolved against ``star`` or the published dimensions."""
    since = retained_since(wh, since)
    rows = fact_rows_of(source_as_of(source, run_at), star or warehouse_star(wh), since=since,
                        point_in_time=point_in_time)
    return missing_rows(wh, rows, known_from_key=_day_key(since, 0),
                        absent_on=["transaction_id", "revenue_type", "product_id", "product_type"])


def late_load_bounds(late: DataFrame, fact: DataFrame) -> DataFrame:
    """For every date that a late load could start from: rows to compare, rows it adds and misses.

    ``late`` holds the rows of an unbounded late load, ``fact`` those it is
    compared with.
    """
    held = fact.groupBy("calendar_key").agg(F.count(F.lit(1)).alias("held"))
    found = late.groupBy("calendar_key").agg(F.count(F.lit(1)).alias("found"),
                                             F.sum("rev_amount").alias("amount"))
    # At most one row per day of the calendar.
    days = held.join(found, "calendar_key", "full")
    since = Window.orderBy(F.desc("calendar_key")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("calendar_key").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    return days.select(
        C.calendar_date("calendar_key").alias("since_date"),
        F.coalesce(F.sum("held").over(since), none).alias("compared_rows"),
        F.sum("found").over(since).alias("added_rows"),
        F.coalesce(F.sum("found").over(before), none).alias("missed_rows"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).cast(C.TOTAL_AMOUNT).alias("missed_amount"),
        "found").filter(F.col("found").isNotNull()).drop("found")


def load_night(source: Source, wh: Warehouse, run_at: dt.datetime, changes: bool = False,
               since: dt.date | None = None) -> DataFrame:
    """One night on an existing warehouse: finish what an earlier run left, then load what is new.

    Staged members and fact rows that a stopped run never published come
    first, then new members, the night's and late facts, and the marts.
    ``since`` keeps the late load from comparing transactions dated before it.
    Repeating a night adds nothing.  Returns the whole staged fact.

    With ``changes``, the changes of the master tables open new versions of
    products and customers before any fact is loaded.  Fact rows then take the
    versions valid on their date, and the prices and rates known by ``run_at``.
    """
    for name in DIMENSIONS:
        publish_members(wh, name)
    publish_unloaded(wh, run_at)
    new_products(source, wh, run_at)
    new_stores(source, wh, run_at)
    new_customers(source, wh, run_at)
    if changes:
        in_parallel(lambda: open_versions(source, wh, "dim_product", H.scd2_products, run_at),
                    lambda: open_versions(source, wh, "dim_customer", H.scd2_customers, run_at))
        star = H.repriced(warehouse_star(wh), H.source_as_changed(source, run_at))
        stage_fact_rows(wh, late_rows(source, wh, run_at, since, point_in_time=True, star=star), run_at)
        publish_unloaded(wh, run_at)
    else:
        daily_refresh(source, wh, run_at)
        late_refresh(source, wh, run_at, since)
    publish_marts(wh)
    return staged_fact(wh)


def open_versions(source: Source, wh: Warehouse, name: str, apply: Callable, run_at: dt.datetime) -> DataFrame:
    """Give a dimension the versions that the changes up to ``run_at`` open, each member keeping one current.

    Customers whose data was erased get no new version.
    """
    if wh.has(WAREHOUSE, ERASED):
        source = source.with_tables(customers=source.customers.join(
            wh.read(WAREHOUSE, ERASED), F.col("customerid") == F.col("customer_id"), "left_anti"))
    return upsert_dimension(wh, name, apply(source, wh.read(WAREHOUSE, name), run_at), run_at, member=MEMBERS[name])


def _day_key(day: dt.date | None, offset: int) -> int | None:
    """Calendar key of ``day`` plus ``offset`` days (None stays None)."""
    return None if day is None else (day - C.CALENDAR_START).days + 1 + offset


def _date_of(calendar_key: int) -> dt.date:
    return C.CALENDAR_START + dt.timedelta(days=calendar_key - 1)


def _staged_run(wh: Warehouse, run_rows: DataFrame) -> DataFrame:
    """The staged rows of the run behind ``run_rows``, with their flag."""
    return (wh.staged(FACT).join(run_rows.select("run_id").distinct(), "run_id", "left_semi")
            .select(*STAGED_FACT_COLUMNS))


# ------------------------------------------------------------ corrections

def rollback_day(wh: Warehouse, calendar_key: int) -> DataFrame:
    """Remove one day's staged fact rows so the day can be loaded again; only its month is rewritten."""
    month = month_of(_date_of(calendar_key))
    rows = wh.read(STAGING, FACT, [month]).filter(F.col("calendar_key") != calendar_key)
    wh.restage_months(FACT, by_month(rows), [month])
    return staged_fact(wh)


def rewind_extraction(wh: Warehouse, calendar_key: int, days: int = 2) -> DataFrame:
    """Move the extraction stamps of one day's staged rows back by ``days`` days; only its month is rewritten."""
    month = month_of(_date_of(calendar_key))
    shifted = F.when(F.col("calendar_key") == calendar_key,
                     F.timestamp_add("DAY", F.lit(-days), F.col("extraction_ts"))
                     ).otherwise(F.col("extraction_ts"))
    rows = wh.read(STAGING, FACT, [month]).withColumn("extraction_ts", shifted)
    wh.restage_months(FACT, by_month(rows), [month])
    return staged_fact(wh)


def retention_reload(wh: Warehouse, since: dt.date) -> DataFrame:
    """Drop all facts dated before ``since``, staged and published, and bring the marts up to date.

    Later loads leave out transactions dated before ``since``, so dropped rows
    stay away.  Of the remaining months only the first is rewritten, the others
    stay as they are.
    """
    first = month_of(since)
    recent = F.col("calendar_key") >= _day_key(since, 0)
    wh.replace(WAREHOUSE, "retention", wh.spark.createDataFrame([(since,)], "since date"))
    wh.restage_months(FACT, by_month(wh.read(STAGING, FACT, [first]).filter(recent)),
                      [m for m in wh.months(STAGING, FACT) if m <= first])
    wh.replace_months(WAREHOUSE, FACT, by_month(warehouse_fact(wh, [first]).filter(recent)),
                      [m for m in wh.months(WAREHOUSE, FACT) if m <= first])
    publish_marts(wh)
    return warehouse_fact(wh)


def retained_since(wh: Warehouse, since: dt.date | None = None) -> dt.date | None:
    """The date from which loads take transactions: that of the retention, or ``since`` if it is later."""
    kept = wh.read(WAREHOUSE, "retention").first()[0] if wh.has(WAREHOUSE, "retention") else None
    return max((day for day in (kept, since) if day is not None), default=None)


def erase_customers(wh: Warehouse, customers: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Take name and exact ZIP out of every version of the given customers (column ``customer_id``).

    The first two characters of a ZIP stay, as local revenue compares these.
    Who was erased is recorded first, so no later run restores anything.  The
    folders of earlier versions of the dimension are no longer read, but still
    hold the data until whoever owns the storage removes them.
    """
    known = wh.read(WAREHOUSE, ERASED) if wh.has(WAREHOUSE, ERASED) else customers.limit(0)
    wh.append(WAREHOUSE, ERASED, customers.select("customer_id").distinct().join(known, "customer_id", "left_anti"))
    erased = wh.read(WAREHOUSE, "dim_customer").join(wh.read(WAREHOUSE, ERASED), "customer_id", "left_semi")
    return upsert_dimension(wh, "dim_customer", erased.withColumns({
        "customer_name": F.lit(None).cast("string"), "customer_zip": F.substring("customer_zip", 1, 2)}), run_at)


def compare_months(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows of two facts, month by month: how many each holds, and how many only one does or values differently.

    Each side is first summed up by month, with an order-independent
    fingerprint of its rows.  Only months whose fingerprints differ are
    compared row by row.
    """
    def prints(fact: DataFrame, side: str) -> DataFrame:
        rows = F.xxhash64(*[F.col(c) for c in R.FACT_KEY], "rev_amount")
        return fact.groupBy(fact_month().alias("month")).agg(
            F.count("*").alias(f"{side}_rows"), F.sum("rev_amount").alias(f"{side}_amount"),
            F.struct(F.count("*"), F.bit_xor(rows), F.sum(rows.cast("decimal(20,0)"))).alias(f"{side}_print"))

    none = F.lit(0).cast("long")
    months = prints(loaded, "loaded").join(prints(expected, "expected"), "month", "full").checkpoint(eager=True)
    # At most one value per month of the calendar.
    unequal = [r.month for r in months.filter(~F.col("loaded_print").eqNullSafe(F.col("expected_print"))).collect()]
    ours, theirs = (fact.filter(fact_month().isin(unequal)).select(
        *R.FACT_KEY, fact_month().alias("month"), F.col("rev_amount").alias(side))
        for fact, side in ((loaded, "ours"), (expected, "theirs")))
    differences = ours.join(theirs, [*R.FACT_KEY, "month"], "full").groupBy("month").agg(
        F.count_if(F.col("ours").isNull()).alias("missing_rows"), F.count_if(F.col("theirs").isNull()).alias("extra_rows"),
        F.count_if(F.col("ours") != F.col("theirs")).alias("changed_rows"))
    counts = ["loaded_rows", "expected_rows", "missing_rows", "extra_rows", "changed_rows"]
    return months.join(differences, "month", "left").select(
        F.floor(F.col("month") / 100).cast("int").alias("calendar_year"),
        (F.col("month") % 100).cast("int").alias("calendar_month"),
        *[F.coalesce(c, none).alias(c) for c in counts],
        (F.coalesce("expected_amount", none) - F.coalesce("loaded_amount", none)).cast(C.TOTAL_AMOUNT)
        .alias("amount_difference")) \
        .withColumn("reloaded", F.col("missing_rows") + F.col("extra_rows") + F.col("changed_rows") > 0)


def repair_months(source: Source, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """Make the fact what the source as of ``run_at`` says, reloading only the months that differ.

    Rows that were right keep their extraction time; others are staged anew.
    Returns the comparison by month (:func:`compare_months`) made before.
    """
    expected = by_month(fact_rows_of(source_as_of(source, run_at), warehouse_star(wh), since=retained_since(wh)))
    expected = wh.replace(STAGING, "expected_fact", expected.drop("month"))
    report = wh.replace(STAGING, "month_repair", compare_months(warehouse_fact(wh), expected))
    months = [r.calendar_year * 100 + r.calendar_month for r in report.filter("reloaded").collect()]
    if months:
        right = expected.filter(fact_month().isin(months))
        staged = wh.read(STAGING, FACT, months)
        kept = staged.join(right.select(*R.FACT_COLUMNS), R.FACT_COLUMNS, "left_semi")
        wh.restage_months(FACT, by_month(kept), months)
        stage_fact_rows(wh, right.join(wh.read(STAGING, FACT, months), R.FACT_KEY, "left_anti"), run_at)
        wh.replace_months(WAREHOUSE, FACT, by_month(right), months)
        publish_unloaded(wh, run_at)
        publish_marts(wh)
    return report


def restated_days(old: DataFrame, new: DataFrame, star: R.Star, until: dt.date) -> DataFrame:
    """Store-days up to ``until`` whose snapshot figures in ``new`` differ from those in ``old``."""
    figures = M.SNAPSHOT_COLUMNS[2:]
    before = old.select(*M.SNAPSHOT_KEY, F.struct(*figures).alias("before"))
    changed = F.array_compact(F.array(*[
        F.when(F.col("before").isNull() | ~F.col(f).eqNullSafe(F.col("before")[f]), F.lit(f)) for f in figures]))
    stores = broadcast_if_bounded(star.store, "store_key", "store_id")
    return (new.filter(F.col("calendar_key") <= _day_key(until, 0)).join(before, M.SNAPSHOT_KEY, "left")
            .withColumn("changed_figures", changed).filter(F.size("changed_figures") > 0).join(stores, "store_key")
            .select("store_id", C.calendar_date("calendar_key").alias("full_date"),
                    F.col("before.total_amount").alias("old_amount"), F.col("total_amount").alias("new_amount"),
                    F.col("before.total_transactions").alias("old_transactions"),
                    F.col("total_transactions").alias("new_transactions"), "changed_figures"))


# ------------------------------------------------------------ new members

def publish_members(wh: Warehouse, name: str) -> None:
    """Copy staged members of unacknowledged runs into their dimension, then acknowledge.

    Earlier runs that stopped before this point are completed too; members the
    dimension already holds are not added again.
    """
    key, columns = DIMENSIONS[name]
    runs = wh.unacknowledged_runs(name)
    if runs:
        unloaded = wh.read(STAGING, name).filter(F.col("run_id").isin(runs)).select(*columns)
        wh.append(WAREHOUSE, name, unloaded.join(wh.read(WAREHOUSE, name).select(key), key, "left_anti")
                  .select(*columns))
        wh.acknowledge(name, runs)


def _new_members(wh: Warehouse, name: str, candidates: DataFrame, id_cols: list[str],
                 order_by: list, run_at: dt.datetime) -> DataFrame:
    key, columns = DIMENSIONS[name]
    publish_members(wh, name)
    current = wh.read(WAREHOUSE, name)
    fresh = candidates.join(current.select(*id_cols).distinct().hint("merge"), id_cols, "left_anti")
    keyed = assign_keys(fresh, order_by, key, start_after=highest_key(current, key))
    run = wh.stage(name, keyed.select(*columns), run_at)
    publish_members(wh, name)
    return wh.read(STAGING, name).filter(F.col("run_id") == run).select(*columns)


def new_customers(source: Source, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """Add customers entered since the last load, with keys after the highest key."""
    src = source_as_of(source, run_at)
    candidates = D.first_version(D.customer_members(src.customers))
    return _new_members(wh, "dim_customer", candidates, ["customer_id"], ["customer_id"], run_at)


def new_stores(source: Source, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """Add stores entered since the last load whose region is known."""
    src = source_as_of(source, run_at)
    candidates = D.store_members(src.stores, src.regions)
    return _new_members(wh, "dim_store", candidates, ["store_id"], ["store_id"], run_at)


def new_products(source: Source, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """Add products entered since the last load, per product type; add newly used categories."""
    src = source_as_of(source, run_at)
    candidates = D.first_version(D.product_members(src)).withColumn("__type_order",
                                                                    D.type_order())
    added = _new_members(wh, "dim_product", candidates, ["product_id", "product_type"],
                         ["__type_order", "product_id"], run_at)
    categories = wh.read(WAREHOUSE, "dim_category")
    used = wh.read(WAREHOUSE, "dim_product").select("category_id").distinct()
    unseen = used.join(categories.select("category_id"), "category_id", "left_anti").join(
        src.product_categories.select(F.col("categoryid").alias("category_id"),
                                      F.col("categoryname").alias("category_name")),
        "category_id")
    _new_members(wh, "dim_category", unseen, ["category_id"], ["category_id"], run_at)
    return added


def upsert_dimension(wh: Warehouse, name: str, rows: DataFrame, run_at: dt.datetime,
                     member: list[str] | None = None) -> DataFrame:
    """Replace a dimension by key: rows of ``rows`` win, other rows stay (REPLACE INTO).

    Nothing is written if the dimension already holds all of them.
    With ``member`` (the natural key of a versioned dimension) each member
    must keep exactly one current version.  Fact keys must still resolve.
    """
    key, columns = DIMENSIONS[name]
    current = wh.read(WAREHOUSE, name)
    changed = rows.select(*columns).exceptAll(current.select(*columns)).checkpoint(eager=True)
    if changed.isEmpty():
        return current
    merged = current.join(changed.select(key), key, "left_anti").unionByName(changed)

    def check(written: DataFrame) -> None:
        K.require_empty(K.check_primary_key(written, [key]), f"{name} primary key")
        if member:
            currents = written.groupBy(*member).agg(
                F.count_if(F.col("current_status") == C.CURRENT).alias("current_versions"))
            K.require_empty(currents.filter(F.col("current_versions") != 1),
                            f"{name} one current version per member")
        # Staged facts were checked against the present keys, so none of these may be lost.
        K.require_empty(current.select(key).join(written, key, "left_anti"), f"fact keys in {name}")

    published = wh.replace(WAREHOUSE, name, merged, check)
    run_id = f"replace-{int(run_at.timestamp())}"
    wh.restage(name, published.withColumns({"extraction_ts": ts_literal(run_at),
                                            "run_id": F.lit(run_id)}))
    wh.acknowledge(name, [run_id])
    return published


# ------------------------------------------------------------ reconciliation

def reconcile_layers(wh: Warehouse) -> DataFrame:
    """Row counts of staged and published copies of the fact and dimensions."""
    parts = []
    for label, name in [("fact", FACT), ("product", "dim_product"), ("customer", "dim_customer"),
                        ("store", "dim_store"), ("calendar", "dim_calendar")]:
        for layer, column in [(STAGING, "staged_rows"), (WAREHOUSE, "warehouse_rows")]:
            parts.append(wh.read(layer, name).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(label).alias("table_name"), F.lit(column).alias("layer"), "n"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.max(F.when(F.col("layer") == "staged_rows", F.col("n"))).alias("staged_rows"),
        F.max(F.when(F.col("layer") == "warehouse_rows", F.col("n"))).alias("warehouse_rows"))
    return counts.withColumn("difference", F.col("staged_rows") - F.col("warehouse_rows"))


# ------------------------------------------------------------ extraction

def incremental_extract(source: Source, cutoff: dt.date | None,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Revenue lines of transactions dated after ``cutoff``, from rows recorded up to ``as_of``.

    Only header and line rows are limited by ``as_of``; with no cutoff every
    line is extracted, including those whose header has no date.
    """
    tables = {}
    if as_of is not None:
        stamp = ts_literal(as_of)
        tables = {t: source.table(t).filter(F.col("entered_at") <= stamp)
                  for t in ("sales_transactions", "sold_lines", "rental_transactions",
                            "rented_lines")}
    limited = source.with_tables(**tables)
    if cutoff is not None:
        after = F.col("tdate") > F.lit(cutoff)
        limited = limited.with_tables(
            sales_transactions=limited.sales_transactions.filter(after),
            rental_transactions=limited.rental_transactions.filter(after))
    return R.revenue_lines(limited)
