"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler or a notebook calls.  Each reads the
source tables below ``source_dir`` (``<source_dir>/<table>.parquet``), runs one
warehouse job or report with its documented default parameters and returns
the resulting DataFrame.  Jobs that publish tables write them under a fresh
folder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import columns as C
from .operators.keys import highest_key
from .plans import approx as A
from .plans import checks as K
from .plans import dimensions as D
from .plans import facts as R
from .plans import history as H
from .plans import incremental as I
from .plans import warehouse as W
from .plans import marts as M
from .plans import reports as P
from .session import checkpoint_root, scratch_path
from .streaming import history as SH
from .streaming import transactions as ST
from .sources import Source, read_source, source_as_of
from .sources.schemas import ARRIVING_TABLES


def _source(spark: SparkSession, source_dir: str) -> Source:
    return read_source(spark, source_dir)


def _star_and_fact(spark: SparkSession, source_dir: str) -> tuple[R.Star, DataFrame]:
    source = _source(spark, source_dir)
    star = R.build_star(source)
    return star, R.revenue_fact(source, star)


# ------------------------------------------------------------ dimensions

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: every source customer with a surrogate key in ID order."""
    return D.dim_customer(_source(spark, source_dir))


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with the region folded in; stores of unknown regions left out."""
    return D.dim_store(_source(spark, source_dir))


def dim_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-product members with vendor and category names."""
    return D.dim_product_sales(_source(spark, source_dir))


def dim_product_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental-product members with vendor and category names and both rates."""
    return D.dim_product_rental(_source(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: sales then rental products in one key space, with version columns."""
    return D.dim_product(_source(spark, source_dir))


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories used by the product dimension, with surrogate keys."""
    source = _source(spark, source_dir)
    return D.dim_category(D.dim_product(source), source.product_categories)


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-grain calendar dimension (8,000 days from 2013-01-01)."""
    return D.dim_calendar(spark)


# ------------------------------------------------------------ lines and fact

def lines_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines of sales."""
    return R.lines_sales(_source(spark, source_dir))


def lines_rental_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines of daily rentals."""
    return R.lines_rental_daily(_source(spark, source_dir))


def lines_rental_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines of weekly rentals."""
    return R.lines_rental_weekly(_source(spark, source_dir))


def revenue_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All revenue lines of the three feeds as one bag."""
    return R.revenue_lines(_source(spark, source_dir))


def revenue_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue fact with surrogate keys, one row per transaction, revenue type and product."""
    return _star_and_fact(spark, source_dir)[1]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales part of the revenue fact."""
    return R.fact_sales(revenue_fact(spark, source_dir))


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental part of the revenue fact."""
    return R.fact_rental(revenue_fact(spark, source_dir))


# ------------------------------------------------------------ marts

def category_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by customer, day, store and category."""
    source = _source(spark, source_dir)
    star = R.build_star(source)
    # There are at most as many fact rows as lines, which are counted without reading them.
    lines = source.sold_lines.count() + source.rented_lines.count()
    fact = R.dealt(R.revenue_fact(source, star), lines, "cust_key", "calendar_key", "store_key")
    return M.category_aggregate(fact, star)


def snapshot_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day: revenue, distinct transactions and mean revenue per fact row."""
    return M.snapshot_base(revenue_fact(spark, source_dir))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day: Footwear revenue."""
    star, fact = _star_and_fact(spark, source_dir)
    return M.category_revenue(fact, star)


def high_value_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day: transactions with a fact row above 100."""
    return M.high_value_transactions(revenue_fact(spark, source_dir))


def local_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day: revenue from customers whose ZIP starts like the store's."""
    star, fact = _star_and_fact(spark, source_dir)
    return M.local_revenue(fact, star)


def daily_store_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship daily store snapshot, published as a warehouse table.

    The written rows are checked (one row per store and day, store and
    calendar keys present in their dimensions) before the table is published.
    """
    star, fact = _star_and_fact(spark, source_dir)
    wh = W.Warehouse.create(spark)
    return I.publish_mart(wh, "daily_store_snapshot", M.daily_store_snapshot(fact, star),
                          M.SNAPSHOT_KEY, {"store_key": (star.store, "store_key"),
                                           "calendar_key": (star.calendar, "calendar_key")})


# ------------------------------------------------------------ reports

def monthly_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct transactions and fact rows per region, month and revenue type."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.monthly_region_revenue(fact, star)


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and month with the category's share of the month."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.monthly_category_revenue(fact, star)


def store_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five stores by revenue in each region and month."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.store_revenue_rank(fact, star)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest all-time revenue in each category."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.top_products_by_category(fact, star)


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last purchase, transactions, stores visited, revenue."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.customer_value(fact, star)


def rental_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: daily against weekly rental revenue and rental transactions."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.rental_mix(fact, star)


def local_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: revenue, local revenue and the local share."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.local_share_monthly(fact, star)


def transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction: total, fact rows, and whether the total exceeds 100."""
    return P.transaction_totals(revenue_fact(spark, source_dir))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue at store-month, region-month, region-year, year and grand-total level."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.revenue_rollup(fact, star)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many return in each later month, for how much."""
    return P.customer_cohorts(_star_and_fact(spark, source_dir)[1])


def store_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of days without revenue per store: lost data, or a store that stopped reporting."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.store_feed_gaps(fact, star)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of sales products bought in one transaction, with their lift."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.products_bought_together(fact, star)


def vendor_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct products sold per vendor and year."""
    star, fact = _star_and_fact(spark, source_dir)
    return P.vendor_revenue(fact, star)


# ------------------------------------------------------------ checks

def check_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line keys held by several rows, telling exact repeats from conflicting rows."""
    return K.check_line_keys(_source(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referencing values of the source that match no referenced row."""
    return K.orphan_references(_source(spark, source_dir))


def column_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in required columns and text wider than the warehouse allows."""
    return K.column_rule_violations(_source(spark, source_dir))


def check_headers_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers without lines and lines without a header."""
    return K.check_headers_lines(_source(spark, source_dir))


def late_line_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between business date and line recording."""
    return K.late_line_profile(_source(spark, source_dir))


def misspelt_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names that differ by one or two letters: candidates for misspelt duplicates."""
    return K.misspelt_customer_names(_source(spark, source_dir))


def customer_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose names match once case, accents and blanks are ignored."""
    return K.customer_name_collisions(_source(spark, source_dir))


def missing_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale and rental headers with no fact row."""
    source = _source(spark, source_dir)
    return K.missing_transactions(source, R.revenue_fact(source, R.build_star(source)))


def quarantine_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that cannot enter the fact, with the first reason, written to their own table."""
    source = _source(spark, source_dir)
    wh = W.Warehouse.create(spark)
    return wh.replace(W.STAGING, "quarantine_lines",
                      K.quarantine_lines(source, R.build_star(source)))


def revenue_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue totals of lines, fact, category aggregate and snapshot."""
    source = _source(spark, source_dir)
    star = R.build_star(source)
    return K.revenue_balance(source, star, R.revenue_fact(source, star))


# ------------------------------------------------------------ change feed and history

#: Date at which ``products_as_of`` shows the product dimension by default.
DEFAULT_AS_OF_DATE = dt.date(2024, 1, 1)


def latest_change_day_end(source: Source) -> dt.datetime:
    """End of the UTC day of the latest change in the feed: the default single-run time."""
    latest = source.member_changes.agg(F.max(C.utc_date("changed_at"))).first()[0]
    return C.day_end_of(latest or DEFAULT_AS_OF_DATE)


def apply_member_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated change feed: the value in effect per member and attribute.

    Invalid changes are written, with their reason, to a quarantine table
    under the session's checkpoint folder.
    """
    source = _source(spark, source_dir)
    H.member_change_quarantine(source).write.parquet(scratch_path(spark, "change_quarantine"))
    return H.apply_member_changes(source)


def member_change_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of the master-data feed set aside, with the reason each was refused."""
    return H.member_change_quarantine(_source(spark, source_dir))


def scd2_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales products whose dimension version differs from the changed source."""
    source = _source(spark, source_dir)
    return H.scd2_detect(source, D.dim_product(source))


def scd2_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Type 2 history of the product dimension."""
    source = _source(spark, source_dir)
    return H.scd2_products_history(source, D.dim_product(source))


def scd2_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Type 2 history of the customer dimension."""
    source = _source(spark, source_dir)
    return H.scd2_customers_history(source, D.dim_customer(source))


def rental_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Type 2 history of rental products, to price a rental at the rates of its date."""
    source = _source(spark, source_dir)
    return H.rental_product_history(source, D.dim_product(source))


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Type 2 history of stores, to judge local revenue by the ZIP of each date."""
    source = _source(spark, source_dir)
    return H.store_history(source, D.dim_store(source))


def products_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension as it stood on 2024-01-01."""
    return H.as_of_version(scd2_products_history(spark, source_dir), DEFAULT_AS_OF_DATE)


def scd2_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One Type 2 run on sales products at the end of the latest change day.

    The whole warehouse is loaded first; the run's dimension is then upserted
    by key once each product has one current version and every fact key
    still resolves.
    """
    source = _source(spark, source_dir)
    run_at = latest_change_day_end(source)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh)
    dim = H.scd2_products(source, wh.read(W.WAREHOUSE, "dim_product"), run_at)
    return I.upsert_dimension(wh, "dim_product", dim, run_at,
                              member=["product_id", "product_type"])


def scd2_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One Type 2 run on customers at the end of the latest change day, upserted as above."""
    source = _source(spark, source_dir)
    run_at = latest_change_day_end(source)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh)
    dim = H.scd2_customers(source, wh.read(W.WAREHOUSE, "dim_customer"), run_at)
    return I.upsert_dimension(wh, "dim_customer", dim, run_at, member=["customer_id"])


def history_star(source: Source, star: R.Star | None = None) -> R.Star:
    """The star with versioned customer and product dimensions.

    Both are joined often and have a long lineage, which every later plan would
    repeat, on the Spark driver too; so they are stored.
    """
    star = star or R.build_star(source)
    checkpoint_root(source.spark)
    return R.Star(customer=H.scd2_customers_history(source, star.customer).checkpoint(),
                  store=star.store,
                  product=H.scd2_products_history(source, star.product).checkpoint(),
                  category=star.category, calendar=star.calendar)


def fact_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue fact resolved to the customer and product versions valid on each date."""
    source = _source(spark, source_dir)
    return R.revenue_fact(source, history_star(source), point_in_time=True)


def price_version_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, selling days and revenue of every sales product under each of its versions."""
    source = _source(spark, source_dir)
    star = history_star(source)
    return P.price_version_revenue(R.revenue_fact(source, star, point_in_time=True), star.product)


def check_join_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines matching no dimension row, or several, against versioned dimensions."""
    source = _source(spark, source_dir)
    return K.check_join_cardinality(source, history_star(source))


def check_fact_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact amounts that differ from those recomputed with the valid product version."""
    source = _source(spark, source_dir)
    star = R.build_star(source)
    versioned = history_star(source, star)
    return K.check_fact_amounts(R.revenue_fact(source, star), star.product,
                                R.revenue_fact(source, versioned, point_in_time=True),
                                versioned.product)


def reconcile_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current dimension members against source rows, for products and customers."""
    source = _source(spark, source_dir)
    star = R.build_star(source)
    return K.reconcile_current(source, H.scd2_products_history(source, star.product),
                               H.scd2_customers_history(source, star.customer))


# ------------------------------------------------------------ loads

#: Business days the incremental jobs' default schedule leaves for the nightly load.
DEFAULT_LOAD_GAP_DAYS = 14


def default_times(source: Source) -> tuple[dt.datetime, dt.datetime]:
    """Default (previous load P, run time E) of the incremental jobs.

    P is the end of the day two weeks before the latest business date, so the
    nightly load has two weeks of transactions to add; E is later than every
    recorded row, so late lines of earlier days have all arrived.
    """
    heads = source.sales_transactions.select("tdate").unionByName(
        source.rental_transactions.select("tdate"))
    latest_business_day = heads.agg(F.max("tdate")).first()[0]
    previous = C.day_end_of(latest_business_day - dt.timedelta(days=DEFAULT_LOAD_GAP_DAYS))
    return previous, I.latest_row_time(source)


HEADER_TABLES = ("sales_transactions", "rental_transactions")


def latest_arrival(source: Source, tables: Iterable[str] = ARRIVING_TABLES) -> dt.datetime:
    """When the latest header or line was recorded."""
    stamps = reduce(DataFrame.unionByName, [source.table(t).select("entered_at") for t in tables])
    micros = stamps.agg(F.max(F.unix_micros("entered_at"))).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _loaded(spark: SparkSession, source_dir: str):
    source = _source(spark, source_dir)
    previous, run_at = default_times(source)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh, previous)
    return source, wh, previous, run_at


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines dated after the default previous load, as recorded by the default run time."""
    source = _source(spark, source_dir)
    previous, run_at = default_times(source)
    return I.incremental_extract(source, previous.date(), run_at)


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the whole warehouse from the full source; return the staged fact."""
    return I.initial_load(_source(spark, source_dir), W.Warehouse.create(spark))


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load two weeks before the latest business date, then one nightly load: the rows added."""
    source, wh, _, run_at = _loaded(spark, source_dir)
    return I.daily_refresh(source, wh, run_at)


def late_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load, nightly load, then the late-arriving load: the rows it added."""
    source, wh, _, run_at = _loaded(spark, source_dir)
    I.daily_refresh(source, wh, run_at)
    return I.late_refresh(source, wh, run_at)


def late_refresh_since(spark: SparkSession, source_dir: str, most_missed: float = 0.01) -> DataFrame:
    """What a late load finds and misses for each date it could start from.

    The fact is loaded 90 days before the latest row and refreshed once at
    that row's time.  The late load then runs from the latest date that misses
    at most ``most_missed`` of all late rows.
    """
    source = _source(spark, source_dir)
    run_at = latest_arrival(source)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh, run_at - dt.timedelta(days=90))
    I.daily_refresh(source, wh, run_at)
    bounds = wh.replace(W.STAGING, "late_load_bounds",
                        I.late_load_bounds(I.late_rows(source, wh, run_at), I.warehouse_fact(wh)))
    missed = F.col("missed_rows") <= most_missed * (F.col("missed_rows") + F.col("added_rows"))
    since = bounds.filter(missed).agg(F.max("since_date")).first()[0]
    if since is not None:
        I.late_refresh(source, wh, run_at, since=since)
    return bounds


def create_warehouse(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build a warehouse in the folder ``root``, for :func:`load_night` to go on with."""
    return I.initial_load(_source(spark, source_dir), W.Warehouse.create(spark, root))


def load_night(spark: SparkSession, source_dir: str, root: str, changes: bool = False,
               late_days: int | None = None) -> DataFrame:
    """Reopen the warehouse in the folder ``root``, finish its last load and run the next night.

    ``changes`` lets changes of the master tables open new versions of products
    and customers first.  The late load looks back ``late_days`` days, or over
    all history.
    """
    source = _source(spark, source_dir)
    run_at = I.latest_row_time(source)
    since = None if late_days is None else run_at.date() - dt.timedelta(days=late_days)
    return I.load_night(source, W.Warehouse.open(spark, root), run_at, changes, since)


def drop_history(spark: SparkSession, source_dir: str, root: str, years: int = 5) -> DataFrame:
    """Drop facts older than ``years`` before the latest row from the warehouse in the folder ``root``."""
    today = latest_arrival(_source(spark, source_dir)).date()
    return I.retention_reload(W.Warehouse.open(spark, root), years_before(today, years))


def years_before(day: dt.date, years: int) -> dt.date:
    """The same day ``years`` earlier; 28 February for a 29 February that year lacks."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def retention_nightly(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse of 90 days ago loses facts older than five years and then takes a night's load."""
    source, root = _source(spark, source_dir), scratch_path(spark, "warehouse")
    run_at = latest_arrival(source)
    I.initial_load(source, W.Warehouse.create(spark, root), run_at - dt.timedelta(days=90))
    drop_history(spark, source_dir, root)
    return I.load_night(source, W.Warehouse.open(spark, root), run_at)


def warehouse_nights(spark: SparkSession, source_dir: str, nights: int = 3) -> DataFrame:
    """The last ``nights`` nights of the change feed on one lasting warehouse, product and customer changes included."""
    source, root = _source(spark, source_dir), scratch_path(spark, "warehouse")
    last = latest_change_day_end(source)
    I.initial_load(source, W.Warehouse.create(spark, root), last - dt.timedelta(days=nights))
    for back in reversed(range(nights)):
        wh = W.Warehouse.open(spark, root)
        fact = I.load_night(source, wh, last - dt.timedelta(days=back), changes=True)
    K.require_empty(I.reconcile_layers(wh).filter("difference <> 0"), "equal layers")
    return fact


def _night_after_90_days(spark: SparkSession, source_dir: str) -> tuple[Source, W.Warehouse, dt.datetime, DataFrame]:
    """A warehouse loaded 90 days before the latest row, and its snapshot as first reported."""
    source, wh = _source(spark, source_dir), W.Warehouse.create(spark)
    run_at = latest_arrival(source)
    I.initial_load(source, wh, run_at - dt.timedelta(days=90))
    return source, wh, run_at, wh.read(W.WAREHOUSE, I.SNAPSHOT)


def month_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which the fact, after a nightly load without a late one, differs from the source; they are reloaded."""
    source, wh, run_at, _ = _night_after_90_days(spark, source_dir)
    I.daily_refresh(source, wh, run_at)
    return I.repair_months(source, wh, run_at)


def restated_store_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-days reported 90 days ago whose figures the loads since have changed."""
    source, wh, run_at, reported = _night_after_90_days(spark, source_dir)
    I.daily_refresh(source, wh, run_at)
    I.late_refresh(source, wh, run_at)
    return I.restated_days(reported, I.publish_marts(wh), I.warehouse_star(wh), (run_at - dt.timedelta(days=90)).date())


def erase_inactive_customers(spark: SparkSession, source_dir: str, years: int = 3) -> DataFrame:
    """The customer history without names and exact ZIPs of customers inactive for ``years`` before the latest header."""
    source, wh = _source(spark, source_dir), W.Warehouse.create(spark)
    latest = latest_arrival(source, HEADER_TABLES)
    history = H.scd2_customers_history(source, D.dim_customer(source))
    wh.stage("dim_customer", wh.replace(W.WAREHOUSE, "dim_customer", history), latest)
    since = dt.datetime.combine(years_before(latest.date(), years), latest.timetz())
    return I.erase_customers(wh, H.inactive_customers(source, since), latest)


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot recomputed after the nightly and late loads."""
    source, wh, _, run_at = _loaded(spark, source_dir)
    I.daily_refresh(source, wh, run_at)
    I.late_refresh(source, wh, run_at)
    return I.publish_marts(wh)


def retention_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rebuilt from the last 365 days of business dates before the latest row."""
    source = _source(spark, source_dir)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh)
    since = I.latest_row_time(source).date() - dt.timedelta(days=365)
    return I.retention_reload(wh, since)


def rollback_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged fact of the initial load without the rows of its last business day."""
    source = _source(spark, source_dir)
    previous, _ = default_times(source)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh, previous)
    key = (previous.date() - C.CALENDAR_START).days + 1
    return I.rollback_day(wh, key)


def rewind_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged fact after the nightly load, with the first new day's stamps moved back two days."""
    source, wh, previous, run_at = _loaded(spark, source_dir)
    I.daily_refresh(source, wh, run_at)
    key = (previous.date() - C.CALENDAR_START).days + 2
    return I.rewind_extraction(wh, key, 2)


def daily_refresh_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load, then one nightly load per day for a week, as a scheduler would run them."""
    source = _source(spark, source_dir)
    previous, _ = default_times(source)
    wh = W.Warehouse.create(spark)
    I.initial_load(source, wh, previous)
    first = previous.date() + dt.timedelta(days=1)
    for offset in range(7):
        I.daily_refresh(source, wh, C.day_end_of(first + dt.timedelta(days=offset)))
    return I.staged_fact(wh)


def _dimensions_loaded(spark: SparkSession, source_dir: str):
    source = _source(spark, source_dir)
    previous, run_at = default_times(source)
    wh = W.Warehouse.create(spark)
    I.load_dimensions(source_as_of(source, previous), wh, previous)
    return source, wh, run_at


def new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers entered since the dimensions were loaded, added with new keys."""
    source, wh, run_at = _dimensions_loaded(spark, source_dir)
    return I.new_customers(source, wh, run_at)


def new_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores entered since the dimensions were loaded, added with new keys."""
    source, wh, run_at = _dimensions_loaded(spark, source_dir)
    return I.new_stores(source, wh, run_at)


def new_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products entered since the dimensions were loaded, added per type with new keys."""
    source, wh, run_at = _dimensions_loaded(spark, source_dir)
    return I.new_products(source, wh, run_at)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged against published row counts after a nightly load stopped before publishing."""
    source, wh, _, run_at = _loaded(spark, source_dir)
    I.stage_daily_refresh(source, wh, run_at)
    return I.reconcile_layers(wh)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole nightly run after an initial load; returns the layer reconciliation.

    New members, Type 2 changes, daily and late facts resolved to the versions
    valid on each date, recomputed marts, then staged-against-published counts.
    """
    source, wh, _, run_at = _loaded(spark, source_dir)
    I.new_products(source, wh, run_at)
    I.new_stores(source, wh, run_at)
    I.new_customers(source, wh, run_at)
    I.upsert_dimension(wh, "dim_product",
                       H.scd2_products(source, wh.read(W.WAREHOUSE, "dim_product"), run_at),
                       run_at, member=["product_id", "product_type"])
    I.upsert_dimension(wh, "dim_customer",
                       H.scd2_customers(source, wh.read(W.WAREHOUSE, "dim_customer"), run_at),
                       run_at, member=["customer_id"])
    I.daily_refresh(source, wh, run_at, point_in_time=True)
    I.late_refresh(source, wh, run_at, point_in_time=True)
    I.publish_marts(wh)
    return I.reconcile_layers(wh)


# ------------------------------------------------------------ approximate answers

def approx_store_day_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct transactions per store and day."""
    return A.approx_store_day_transactions(revenue_fact(spark, source_dir))


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per store and month."""
    star, fact = _star_and_fact(spark, source_dir)
    return A.approx_distinct_customers_monthly(fact, star)


def approx_line_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of fact-row revenue per category and year."""
    star, fact = _star_and_fact(spark, source_dir)
    return A.approx_line_revenue_quantiles(fact, star)


def approx_store_period(spark: SparkSession, source_dir: str, days: int = 365) -> DataFrame:
    """Customers and typical row revenue per store over the last ``days`` days with revenue, from daily summaries."""
    star, fact = _star_and_fact(spark, source_dir)
    summaries = A.add_store_days(W.Warehouse.create(spark), fact)
    last = highest_key(summaries, "calendar_key")
    return A.approx_store_period(summaries, star.store, last - days + 1, last)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of sold line rows, in one pass."""
    return A.approx_top_products(_source(spark, source_dir).sold_lines)


# ------------------------------------------------------------ streams

def stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue fact built by a restartable stream over arriving headers and lines."""
    star = R.build_star(_source(spark, source_dir))
    root = scratch_path(spark, "stream_refresh")
    ST.run_fact_stream(spark, source_dir, star, root)
    return ST.publish_current(spark, ST.current_fact(spark, root), root, "fact", R.FACT_KEY)


def stream_daily_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily store snapshot kept current by the same stream, store-day by store-day."""
    star = R.build_star(_source(spark, source_dir))
    root = scratch_path(spark, "stream_daily_snapshot")
    ST.run_fact_stream(spark, source_dir, star, root, with_snapshot=True)
    return ST.publish_current(spark, ST.current_snapshot(spark, root), root, "snapshot",
                              M.SNAPSHOT_KEY)


def stream_dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct sold or rented line row, passed on once."""
    root = scratch_path(spark, "stream_dedup_lines")
    ST.run_dedup_stream(spark, source_dir, root)
    return ST.read_output(spark, f"{root}/lines", ST.DEDUP_SCHEMA)


def stream_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines recorded on a later day than their transaction's business date."""
    root = scratch_path(spark, "stream_late_lines")
    ST.run_late_lines_stream(spark, source_dir, root)
    return ST.read_output(spark, f"{root}/late_lines",
                          "source string, tid string, product_id string, entered_at timestamp, "
                          "tdate date, lag_days int")


def stream_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 2 product dimension maintained from the change feed read as a stream."""
    source = _source(spark, source_dir)
    root = scratch_path(spark, "stream_product_history")
    SH.run_product_history_stream(spark, source_dir, source, D.dim_product(source), root)
    return SH.current_dimension(spark, root)
