"""Analytical reports over the star schema.

Each report joins the fact to the dimensions it needs (size-checked
broadcasts), derives year and month from the calendar key arithmetically
instead of joining the calendar, and aggregates map-side before shuffling.
Rankings first reduce to one row per ranked member, and the per-category
product ranking takes a local top-k inside hash buckets before the final
top-k, so no window ever holds a whole large category in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded
from ..session import scratch_path
from .facts import Star
from .marts import total, with_local_flag

TOP_K_BUCKETS = 64


def with_month(fact: DataFrame) -> DataFrame:
    """Fact rows with ``full_date``, ``calendar_year`` and ``calendar_month`` of their calendar key."""
    return (fact.withColumn("full_date", C.calendar_date("calendar_key"))
            .withColumns({"calendar_year": F.year("full_date"),
                          "calendar_month": F.month("full_date")}))


def with_store(fact: DataFrame, star: Star, *columns: str) -> DataFrame:
    stores = broadcast_if_bounded(star.store, "store_key", *columns)
    return fact.join(stores, "store_key", "inner")


def with_product(fact: DataFrame, star: Star, *columns: str) -> DataFrame:
    products = broadcast_if_bounded(star.product, "product_key", *columns)
    return fact.join(products, "product_key", "inner")


def monthly_region_revenue(fact: DataFrame, star: Star) -> DataFrame:
    """Revenue, distinct transactions and fact rows per region, month and revenue type."""
    return (with_month(with_store(fact, star, "region_id"))
            .groupBy("region_id", "calendar_year", "calendar_month", "revenue_type")
            .agg(total("rev_amount").alias("revenue"),
                 F.count_distinct("transaction_id").alias("transactions"),
                 F.count(F.lit(1)).alias("fact_rows")))


def monthly_category_revenue(fact: DataFrame, star: Star) -> DataFrame:
    """Revenue per category and month with the category's share of the month's revenue."""
    per_category = (with_month(with_product(fact, star, "category_id", "category_name"))
                    .groupBy("category_id", "category_name", "calendar_year", "calendar_month")
                    .agg(total("rev_amount").alias("revenue")))
    month = Window.partitionBy("calendar_year", "calendar_month")
    month_total = F.sum("revenue").over(month)
    share = F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    return per_category.withColumn("month_share", share)


def store_revenue_rank(fact: DataFrame, star: Star, k: int = 5) -> DataFrame:
    """Top ``k`` stores by revenue in each region and month; ties by store_id."""
    per_store = (with_month(with_store(fact, star, "store_id", "region_id"))
                 .groupBy("region_id", "calendar_year", "calendar_month", "store_id")
                 .agg(total("rev_amount").alias("revenue")))
    order = Window.partitionBy("region_id", "calendar_year", "calendar_month").orderBy(
        F.col("revenue").desc(), F.col("store_id").asc())
    return (per_store.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("region_id", "calendar_year", "calendar_month", "rank", "store_id", "revenue"))


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
          member_cols: list[str], buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """Exact top ``k`` rows per group, ranked ``rank`` 1..k.

    A local top-k inside (group, hash bucket of the member) keeps at most
    ``k * buckets`` candidates per group, and the global top-k is among them.
    """
    bucket = F.pmod(F.hash(*member_cols), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "__bucket").orderBy(*order_cols)
    candidates = (df.withColumn("__bucket", bucket)
                  .withColumn("__local", F.row_number().over(local))
                  .filter(F.col("__local") <= k).drop("__bucket", "__local"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return candidates.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def top_products_by_category(fact: DataFrame, star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest all-time revenue in each category."""
    per_product = (with_product(fact, star, "category_id", "product_id", "product_type")
                   .groupBy("category_id", "product_id", "product_type")
                   .agg(total("rev_amount").alias("revenue")))
    order = [F.col("revenue").desc(), F.col("product_id").asc(), F.col("product_type").asc()]
    return (top_k(per_product, ["category_id"], order, k, ["product_id", "product_type"])
            .select("category_id", "rank", "product_id", "product_type", "revenue"))


def customer_value(fact: DataFrame, star: Star) -> DataFrame:
    """Per customer: first and last purchase, transactions, stores visited, revenue."""
    customers = broadcast_if_bounded(star.customer, "cust_key", "customer_id")
    rows = with_month(with_store(fact, star, "store_id")).join(customers, "cust_key", "inner")
    return (rows.groupBy("customer_id")
            .agg(F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
                 F.count_distinct("transaction_id").alias("transactions"),
                 F.count_distinct("store_id").alias("stores"),
                 total("rev_amount").alias("revenue")))


def rental_mix(fact: DataFrame, star: Star) -> DataFrame:
    """Per store and month: daily against weekly rental revenue and rental transactions."""
    rentals = fact.filter(F.col("revenue_type").isin(C.RENTAL_DAILY, C.RENTAL_WEEKLY))
    zero = F.lit(0).cast(C.TOTAL_AMOUNT)

    def revenue_of(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("revenue_type") == kind, F.col("rev_amount")))
                          .cast(C.TOTAL_AMOUNT), zero)

    return (with_month(with_store(rentals, star, "store_id"))
            .groupBy("store_id", "calendar_year", "calendar_month")
            .agg(revenue_of(C.RENTAL_DAILY).alias("daily_revenue"),
                 revenue_of(C.RENTAL_WEEKLY).alias("weekly_revenue"),
                 F.count_distinct("transaction_id").alias("rental_transactions")))


def local_share_monthly(fact: DataFrame, star: Star, prefix: int = 2) -> DataFrame:
    """Per store and month: revenue, local revenue and the local share."""
    zero = F.lit(0).cast(C.TOTAL_AMOUNT)
    rows = with_month(with_store(with_local_flag(fact, star, prefix), star, "store_id"))
    out = (rows.groupBy("store_id", "calendar_year", "calendar_month")
           .agg(total("rev_amount").alias("revenue"),
                F.coalesce(F.sum(F.when(F.col("is_local"), F.col("rev_amount")))
                           .cast(C.TOTAL_AMOUNT), zero).alias("local_revenue")))
    share = F.when(F.col("revenue") != 0,
                   F.col("local_revenue").cast("double") / F.col("revenue").cast("double"))
    return out.withColumn("local_share", share)


def transaction_totals(fact: DataFrame, threshold: float = 100) -> DataFrame:
    """Per transaction: total, fact rows, and whether the whole transaction exceeds ``threshold``."""
    kind = F.when(F.col("revenue_type") == C.SALES, "sales").otherwise("rental")
    return (fact.withColumn("kind", kind)
            .groupBy("kind", "transaction_id", "store_key", "calendar_key", "cust_key")
            .agg(total("rev_amount").alias("total"), F.count(F.lit(1)).alias("fact_rows"))
            .withColumn("high_value", F.col("total") > F.lit(threshold))
            .select("kind", "transaction_id", "store_key", "calendar_key", "cust_key", "total",
                    "fact_rows", "high_value"))


ROLLUP_LEVELS = {
    "store_month": ("region_id", "store_id", "calendar_year", "calendar_month"),
    "region_month": ("region_id", "calendar_year", "calendar_month"),
    "region_year": ("region_id", "calendar_year"),
    "year": ("calendar_year",),
    "all": (),
}


def revenue_rollup(fact: DataFrame, star: Star) -> DataFrame:
    """Revenue at store-month, region-month, region-year, year and grand-total level at once.

    The fact is first reduced to one row per store and month; the grouping
    sets then expand only that small relation.
    """
    dims = ["region_id", "store_id", "calendar_year", "calendar_month"]
    store_month = (with_month(with_store(fact, star, "store_id", "region_id"))
                   .groupBy(*dims).agg(F.sum("rev_amount").alias("revenue")))
    sets = [[F.col(c) for c in cols] for cols in ROLLUP_LEVELS.values()]
    rolled = store_month.groupingSets(sets, *dims).agg(
        total("revenue").alias("revenue"), F.grouping_id(*dims).alias("__gid"))
    level = None
    for name, cols in ROLLUP_LEVELS.items():
        gid = sum(1 << (len(dims) - 1 - i) for i, c in enumerate(dims) if c not in cols)
        level = (F.when(F.col("__gid") == gid, name) if level is None
                 else level.when(F.col("__gid") == gid, name))
    return rolled.select(level.alias("level"), *dims, "revenue")


def vendor_revenue(fact: DataFrame, star: Star) -> DataFrame:
    """Revenue and distinct products sold per vendor and year."""
    # Summed by key first, so that few rows and no names reach the shuffle.
    yearly = with_month(fact).groupBy("product_key", "calendar_year").agg(F.sum("rev_amount").alias("rev_amount"))
    rows = with_product(yearly, star, "vendor_id", "vendor_name", "product_id", "product_type")
    return (rows.groupBy("vendor_id", "vendor_name", "calendar_year")
            .agg(total("rev_amount").alias("revenue"),
                 F.count_distinct("product_id", "product_type").alias("products")))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers active again, and their revenue."""
    monthly = (fact.withColumn("month", F.trunc(C.calendar_date("calendar_key"), "month"))
               .groupBy("cust_key", "month").agg(F.sum("rev_amount").alias("spent")))
    # At most one row per month is left of each customer, the walk-in one included.
    cohort = F.min("month").over(Window.partitionBy("cust_key"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (monthly.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), total("spent").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_customers"),
                         "active_customers", "revenue")


def store_feed_gaps(fact: DataFrame, star: Star) -> DataFrame:
    """Longest stretches of days, up to the fact's last one, on which a store has no row."""
    days = (fact.select("store_key", C.calendar_date("calendar_key").alias("day")).distinct())
    last = days.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("store_key").orderBy("day"))
    end = F.coalesce(F.date_sub("following", 1), F.lit(last).cast("date"))
    gaps = (days.withColumn("following", following)
            .withColumns({"first_day": F.date_add("day", 1), "last_day": end})
            .filter(F.col("first_day") <= F.col("last_day")))
    return with_store(gaps, star, "store_id").select(
        "store_id", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days"),
        F.col("following").isNull().alias("ongoing"))


def price_version_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """What each version of each sales product earned.

    ``fact`` is resolved to the versions valid on each date and ``products``
    holds all versions; those that sold nothing stay, with zeros.
    """
    # A version's row per transaction is unique in the fact, and one row per
    # version and day is left before the second grouping, however hot a product.
    daily = fact.groupBy("product_key", "calendar_key").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("rev_amount").alias("revenue"))
    earned = daily.groupBy("product_key").agg(
        F.sum("transactions").alias("transactions"), F.count(F.lit(1)).alias("selling_days"),
        F.sum("revenue").alias("revenue"))
    versions = products.filter(F.col("product_type") == C.SALES_PRODUCT)
    zero = F.lit(0).cast("long")
    return versions.join(earned, "product_key", "left").select(
        "product_key", "product_id", "product_name", "sales_product_price", "dv_from", "dv_until",
        F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("selling_days", zero).alias("selling_days"),
        F.coalesce("revenue", F.lit(0)).cast(C.TOTAL_AMOUNT).alias("revenue"))


#: Stands in every basket; no surrogate key is 0.
_ANY_PRODUCT = 0


def products_bought_together(fact: DataFrame, star: Star) -> DataFrame:
    """Pairs of sales products in one transaction: how often, and how much more often than chance.

    The fact shuffles once, on the transaction.  With a product that stands in
    every basket, one count over pairs gives the pairs, the baskets of each
    product and the number of all baskets.
    """
    baskets = (fact.filter(F.col("revenue_type") == C.SALES).groupBy("transaction_id")
               .agg(F.collect_set("product_key").alias("others"))
               .withColumn("others", F.array_append("others", F.lit(_ANY_PRODUCT).cast("long"))))
    path = scratch_path(fact.sparkSession, "baskets")
    (baskets.select(F.explode("others").alias("a"), "others")
     .select("a", F.explode(F.filter("others", lambda b: b >= F.col("a"))).alias("b"))
     .groupBy("a", "b").agg(F.count(F.lit(1)).alias("transactions")).write.parquet(path))
    counts = fact.sparkSession.read.schema("a long, b long, transactions long").parquet(path)
    everything = counts.filter((F.col("a") == _ANY_PRODUCT) & (F.col("b") == _ANY_PRODUCT)).first()
    singles = (counts.filter((F.col("a") == _ANY_PRODUCT) & (F.col("b") != _ANY_PRODUCT))
               .select(F.col("b").alias("product_key"), F.col("transactions").alias("baskets"))
               .join(star.product.select("product_key", "product_id"), "product_key"))
    sides = [singles.select(F.col("product_key").alias(s), F.col("product_id").alias(f"id_{s}"),
                            F.col("baskets").alias(f"baskets_{s}")) for s in "ab"]
    pairs = (counts.filter((F.col("a") != _ANY_PRODUCT) & (F.col("a") != F.col("b")))
             .join(sides[0], "a").join(sides[1], "b"))
    all_baskets = float(everything.transactions) if everything else 0.0
    return pairs.select(
        F.least("id_a", "id_b").alias("product_id_a"), F.greatest("id_a", "id_b").alias("product_id_b"),
        "transactions",
        (F.col("transactions") * F.lit(all_baskets)
         / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
