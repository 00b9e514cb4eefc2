"""Approximate answers for dashboards over the whole fact.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``):
a small group keeps its hashed members in a coupon list, so it is counted
without register collisions, and a large one switches to HLL registers.
Quantiles use the Greenwald-Khanna sketch (``percentile_approx``).  All are
mergeable partial aggregates, so only fixed-size sketches cross the shuffle.
Heavy hitters use a Misra-Gries summary per partition; the summaries (at most
``counters`` entries each) are summed, which never overestimates a count and
underestimates it by at most n / (counters + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded
from ..operators.keys import highest_key
from ..session import scratch_path
from .facts import Star
from .reports import with_month, with_product, with_store
from .warehouse import WAREHOUSE, Warehouse

#: log2 of the HLL sketch's register count: relative error about 1.04 / 2**(14 / 2).
HLL_LG_K = 14
#: Size of the stored quantile sketches: rank error about 0.4%.
KLL_K = 800
STORE_DAYS = "store_days"
#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Counters kept per partition by the heavy-hitter summary, at least.
HEAVY_HITTER_COUNTERS = 1_000


def distinct_estimate(col: str) -> F.Column:
    """Estimated number of distinct values of ``col`` in a group, as a whole number."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))).cast("long")


def approx_store_day_transactions(fact: DataFrame) -> DataFrame:
    """Estimated distinct transactions per store and day (keys exact)."""
    return fact.groupBy("store_key", "calendar_key").agg(
        distinct_estimate("transaction_id").alias("approx_transactions"))


def approx_distinct_customers_monthly(fact: DataFrame, star: Star) -> DataFrame:
    """Estimated distinct customers per store and month."""
    return (with_month(with_store(fact, star, "store_id"))
            .groupBy("store_id", "calendar_year", "calendar_month")
            .agg(distinct_estimate("cust_key").alias("approx_customers")))


def approx_line_revenue_quantiles(fact: DataFrame, star: Star) -> DataFrame:
    """Approximate median and 90th percentile of fact-row revenue per category and year."""
    quantiles = F.percentile_approx("rev_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (with_month(with_product(fact, star, "category_id"))
            .groupBy("category_id", "calendar_year")
            .agg(F.count(F.lit(1)).alias("fact_rows"), quantiles.alias("q"))
            .select("category_id", "calendar_year", "fact_rows",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def add_store_days(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Store a summary of each store and day later than those already summed up; return all of them.

    A summary holds the exact number and sum of the rows, and mergeable
    sketches of their customers and amounts.
    """
    last = highest_key(wh.read(WAREHOUSE, STORE_DAYS), "calendar_key") if wh.has(WAREHOUSE, STORE_DAYS) else 0
    days = fact.filter(F.col("calendar_key") > last).groupBy("store_key", "calendar_key").agg(
        F.count("*").alias("fact_rows"), F.sum("rev_amount").cast(C.TOTAL_AMOUNT).alias("revenue"),
        F.hll_sketch_agg("cust_key", HLL_LG_K).alias("customers"),
        F.kll_sketch_agg_double(F.col("rev_amount").cast("double"), KLL_K).alias("amounts"))
    wh.append(WAREHOUSE, STORE_DAYS, days)
    return wh.read(WAREHOUSE, STORE_DAYS)


def approx_store_period(days: DataFrame, stores: DataFrame, first: int, last: int) -> DataFrame:
    """Per store, customers and typical row revenue over the calendar keys ``first`` to ``last``, from stored summaries."""
    merged = days.filter(F.col("calendar_key").between(first, last)).groupBy("store_key").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("revenue").cast(C.TOTAL_AMOUNT).alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.kll_merge_agg_double("amounts", KLL_K).alias("amounts"))
    quantiles = [F.kll_sketch_get_quantile_double("amounts", F.lit(rank)).cast(C.FACT_AMOUNT).alias(name)
                 for name, rank in (("p50", 0.5), ("p90", 0.9))]
    return merged.join(broadcast_if_bounded(stores, "store_key", "store_id"), "store_key").select(
        "store_id", "fact_rows", "revenue", "approx_customers", *quantiles)


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, int] = {}
        rows = 0
        for batch in batches:
            values = batch["product_id"]
            rows += len(values)
            for key, count in values.value_counts(dropna=False).items():
                summary[key] = summary.get(key, 0) + int(count)
            if len(summary) > counters:
                # Subtract the (counters + 1)-th largest count and drop what is left at zero.
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        # The partition's row count rides on its first summary row.
        ids = list(summary) or [None]
        counts = list(summary.values()) or [0]
        yield pd.DataFrame({"product_id": ids, "count": counts,
                            "rows": [rows] + [0] * (len(ids) - 1)})
    return summarize


def approx_top_products(sold_lines: DataFrame, share: float = 0.01,
                        counters: int | None = None) -> DataFrame:
    """Products on at least ``share`` of sold line rows, with underestimated counts, in one pass.

    Every product with frequency >= share * n is reported and none below
    share * n / 2.  That takes 2 / share counters, the default.
    """
    needed = math.ceil(2 / share)
    counters = max(HEAVY_HITTER_COUNTERS, needed) if counters is None else counters
    if counters < needed:
        raise ValueError(f"a share of {share} needs {needed} counters")
    summaries = sold_lines.select("product_id" if "product_id" in sold_lines.columns
                                  else F.col("productid").alias("product_id")).mapInPandas(
        _misra_gries(counters), "product_id string, count long, rows long")
    # Written once, so that the total doesn't take a second pass over the lines.
    path = scratch_path(sold_lines.sparkSession, "summaries")
    summaries.write.parquet(path)
    summaries = sold_lines.sparkSession.read.schema(summaries.schema).parquet(path)
    n = summaries.agg(F.sum("rows")).first()[0] or 0
    return (summaries.filter("product_id IS NOT NULL")
            .groupBy("product_id").agg(F.sum("count").alias("est_rows"))
            .filter((F.col("est_rows") > 0) & (F.col("est_rows") >= (share - 1.0 / (counters + 1)) * n)))
