"""Aggregate tables over the revenue fact: the category aggregate and the daily store snapshot.

The snapshot's three enrichments (one category's revenue, high-value
transactions, local revenue) are folded into a single pass over the fact:
first one row per (store, day, transaction), then one row per (store, day).
Both levels share one shuffle by store and day, so a flagship store that takes
a large share of all transactions is still spread over as many tasks as it has
days, and no ``COUNT(DISTINCT)`` expansion is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded
from .facts import Star, dealt

SNAPSHOT_COLUMNS = ["store_key", "calendar_key", "total_amount", "total_transactions",
                    "average_revenue", "total_footwear_revenue", "number_of_hv_trans",
                    "total_local_revenue"]
SNAPSHOT_KEY = ["store_key", "calendar_key"]
CATEGORY_AGGREGATE_KEY = ["cust_key", "calendar_key", "store_key", "category_key"]
DEFAULT_CATEGORY = "Footwear"
DEFAULT_THRESHOLD = 100
DEFAULT_PREFIX = 2
AVERAGE_AMOUNT = T.DecimalType(13, 2)


def total(col: str) -> F.Column:
    return F.sum(col).cast(C.TOTAL_AMOUNT)


def with_category(fact: DataFrame, star: Star, columns: tuple[str, ...] = ("category_id",)
                  ) -> DataFrame:
    """Fact rows with attributes of their product version (looked up by product_key)."""
    products = broadcast_if_bounded(star.product, "product_key", *columns)
    return fact.join(products, "product_key", "inner")


def with_local_flag(fact: DataFrame, star: Star, prefix: int = DEFAULT_PREFIX) -> DataFrame:
    """Fact rows flagged ``is_local`` when store and customer ZIPs share their first characters."""
    stores = broadcast_if_bounded(star.store, "store_key", "store_zip")
    customers = broadcast_if_bounded(star.customer, "cust_key", "customer_zip")
    return (fact.join(customers, "cust_key", "left").join(stores, "store_key", "inner")
            .withColumn("is_local", C.prefix_match("store_zip", "customer_zip", prefix)))


def category_aggregate(fact: DataFrame, star: Star, along: tuple[str, ...] = ()) -> DataFrame:
    """Revenue by customer, day, store and category; sales and rentals together.

    Columns ``along`` of the fact that follow from its day are kept.
    """
    categories = broadcast_if_bounded(star.category, "category_id", "category_key")
    return (with_category(fact, star).join(categories, "category_id", "inner")
            .groupBy(*CATEGORY_AGGREGATE_KEY, *along).agg(total("rev_amount").alias("total_amount")))


def average(amount_sum: F.Column, rows: F.Column) -> F.Column:
    """Mean per row, rounded half away from zero to two decimals."""
    return C.round_half_up(amount_sum / rows, 2, AVERAGE_AMOUNT)


def snapshot_base(fact: DataFrame) -> DataFrame:
    """Per store and day: revenue, distinct transactions, mean revenue per fact row."""
    per_tx = (fact.groupBy("store_key", "calendar_key", "transaction_id")
              .agg(F.sum("rev_amount").alias("amount"), F.count(F.lit(1)).alias("rows")))
    return (per_tx.groupBy(*SNAPSHOT_KEY)
            .agg(total("amount").alias("total_amount"),
                 F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("rows").alias("rows"))
            .withColumn("average_revenue", average(F.col("total_amount"), F.col("rows")))
            .drop("rows"))


def category_revenue(fact: DataFrame, star: Star, name: str = DEFAULT_CATEGORY) -> DataFrame:
    """Per store and day: revenue of products whose category is ``name`` (exact match)."""
    return (with_category(fact, star, ("category_name",))
            .filter(F.col("category_name") == name)
            .groupBy(*SNAPSHOT_KEY).agg(total("rev_amount").alias("category_revenue")))


def high_value_transactions(fact: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per store and day: transactions with at least one fact row strictly above ``threshold``."""
    return (fact.filter(F.col("rev_amount") > F.lit(threshold))
            .groupBy(*SNAPSHOT_KEY).agg(F.count_distinct("transaction_id").alias("hv_transactions")))


def local_revenue(fact: DataFrame, star: Star, prefix: int = DEFAULT_PREFIX) -> DataFrame:
    """Per store and day: revenue from customers whose ZIP starts like the store's."""
    return (with_local_flag(fact, star, prefix).filter("is_local")
            .groupBy(*SNAPSHOT_KEY, "store_zip")
            .agg(total("rev_amount").alias("local_revenue"))
            .select("store_key", "calendar_key", "store_zip", "local_revenue"))


def daily_store_snapshot(fact: DataFrame, star: Star, category: str = DEFAULT_CATEGORY,
                         threshold: float = DEFAULT_THRESHOLD,
                         prefix: int = DEFAULT_PREFIX, count: int = 0) -> DataFrame:
    """The flagship snapshot: base measures widened by category, high-value and local measures.

    The ``count`` of fact rows, where it is known, decides how many tasks share them.
    """
    zero = F.lit(0).cast(C.TOTAL_AMOUNT)
    named = with_category(fact, star, ("category_name",)).select(
        *SNAPSHOT_KEY, "cust_key", "transaction_id", "rev_amount", (F.col("category_name") == category).alias("in_category"))
    rows = with_local_flag(named, star, prefix).select(
        *SNAPSHOT_KEY, "transaction_id", "rev_amount", "in_category", "is_local")
    per_tx = (dealt(rows, count, *SNAPSHOT_KEY).groupBy(*SNAPSHOT_KEY, "transaction_id")
              .agg(F.sum("rev_amount").alias("amount"),
                   F.count(F.lit(1)).alias("rows"),
                   F.sum(F.when(F.col("in_category"), F.col("rev_amount"))).alias("category_amount"),
                   F.max(F.col("rev_amount") > F.lit(threshold)).alias("high_value"),
                   F.sum(F.when(F.col("is_local"), F.col("rev_amount"))).alias("local_amount")))
    per_day = (per_tx.groupBy(*SNAPSHOT_KEY)
               .agg(total("amount").alias("total_amount"),
                    F.count(F.lit(1)).alias("total_transactions"),
                    F.sum("rows").alias("rows"),
                    F.coalesce(total("category_amount"), zero).alias("total_footwear_revenue"),
                    F.count_if(F.col("high_value")).alias("number_of_hv_trans"),
                    F.coalesce(total("local_amount"), zero).alias("total_local_revenue")))
    return (per_day.withColumn("average_revenue", average(F.col("total_amount"), F.col("rows")))
            .select(*SNAPSHOT_COLUMNS))
