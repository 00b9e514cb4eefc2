"""Revenue lines and the revenue fact.

A revenue line is one sold or rented line priced and tagged with its
header's customer, store and business date.  The fact has one row per
(transaction, revenue type, product) with surrogate keys; identical line
rows (a repeated delivery) count once.

Plan shape: lines shuffle once, on their transaction, to lose repeats, meet
their headers and be grouped.  Headers are resolved to customer and store keys
first, so the wide line table never shuffles on customer; the product dimension
is broadcast when its size check passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded, date_span, is_bounded, join_point_in_time
from ..sources import Source
from . import dimensions as D

LINE_COLUMNS = ["rev_amount", "tid", "revenue_type", "customer_id", "store_id", "product_id",
                "calendar_date"]
FACT_COLUMNS = ["transaction_id", "revenue_type", "product_key", "cust_key", "store_key",
                "calendar_key", "rev_amount"]
FACT_KEY = ["transaction_id", "revenue_type", "product_key"]
SALES_KIND = "sales"
RENTAL_KIND = "rental"
#: Lines or fact rows for one task.  It holds them several times, to drop repeats, to sort and to group them.
LINES_PER_TASK = 250_000


@dataclass(frozen=True)
class Star:
    """The keyed dimensions a fact resolves against."""

    customer: DataFrame
    store: DataFrame
    product: DataFrame
    category: DataFrame
    calendar: DataFrame

    @cached_property
    def current_customer(self) -> DataFrame:
        """The current version of each customer."""
        return self.customer.filter(F.col("current_status") == C.CURRENT)

    @cached_property
    def current_product(self) -> DataFrame:
        """The current version of each product."""
        return self.product.filter(F.col("current_status") == C.CURRENT)


def build_star(source: Source) -> Star:
    """Build every dimension of the initial load from ``source``.

    The dimensions are persisted: every fact, mart and report joins them
    several times, and a lost cached block is recomputed from its lineage
    with the same keys.
    """
    product = D.dim_product(source).persist()
    return Star(customer=D.dim_customer(source).persist(), store=D.dim_store(source).persist(),
                product=product,
                category=D.dim_category(product, source.product_categories).persist(),
                calendar=D.dim_calendar(source.spark))


# ---------------------------------------------------------------- lines

def dealt(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Rows dealt by ``keys``, to more tasks the higher their ``count``.

    Few rows are left to adaptive execution.  It judges many by their packed
    size alone, and puts more of them in a task than fit its memory.
    """
    spark = rows.sparkSession
    tasks = count // LINES_PER_TASK + 1
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def dealt_by_transaction(lines: DataFrame) -> DataFrame:
    """Lines dealt by transaction (see :func:`dealt`)."""
    return dealt(lines, lines.count(), "kind", "tid")


def line_rows(source: Source) -> DataFrame:
    """Distinct sold and rented lines in one shape, before pricing.

    Columns: kind, tid, product_id, revenue_type, quantity, product_type.
    Rented lines whose type is not exactly ``D`` or ``W`` are dropped.  A line
    delivered twice (identical in every column) is kept once.  The lines are
    dealt by transaction, which serves the removal of repeats, the join with
    the headers and the grouping into fact rows alike.
    """
    sold = source.sold_lines.select(
        F.lit(SALES_KIND).alias("kind"), "tid", F.col("productid").alias("product_id"),
        F.lit(None).cast("boolean").alias("daily"), F.col("noofitems").alias("quantity"), "entered_at")
    rented = (source.rented_lines.filter(F.col("rentaltype").isin("D", "W"))
              .select(F.lit(RENTAL_KIND).alias("kind"), "tid", F.col("productid").alias("product_id"),
                      (F.col("rentaltype") == "D").alias("daily"), F.col("duration").alias("quantity"), "entered_at"))
    is_sale = F.col("kind") == SALES_KIND
    return (dealt_by_transaction(sold.unionByName(rented)).dropDuplicates()
            .select("kind", "tid", "product_id",
                    F.when(is_sale, C.SALES).when(F.col("daily"), C.RENTAL_DAILY).otherwise(C.RENTAL_WEEKLY)
                    .alias("revenue_type"),
                    "quantity", F.when(is_sale, C.SALES_PRODUCT).otherwise(C.RENTAL_PRODUCT).alias("product_type")))


def headers(source: Source) -> DataFrame:
    """Sale and rental headers in one relation, tagged with their kind."""
    cols = ["tid", "customerid", "storeid", "tdate"]
    return (source.sales_transactions.select(F.lit(SALES_KIND).alias("kind"), *cols)
            .unionByName(source.rental_transactions.select(F.lit(RENTAL_KIND).alias("kind"),
                                                           *cols)))


def line_amount(quantity: str, price: str) -> F.Column:
    return (F.col(quantity) * F.col(price)).cast(C.LINE_AMOUNT)


def unit_price(revenue_type: str = "revenue_type") -> F.Column:
    """The dimension price that applies to a line of ``revenue_type``."""
    return (F.when(F.col(revenue_type) == C.SALES, F.col("sales_product_price"))
            .when(F.col(revenue_type) == C.RENTAL_DAILY, F.col("rental_product_price_daily"))
            .otherwise(F.col("rental_product_price_weekly")))


def _lines_of(lines: DataFrame, heads: DataFrame, products: DataFrame, price_col: str,
              qty_col: str, revenue_type: F.Column) -> DataFrame:
    heads = heads.select("tid", F.col("customerid").alias("customer_id"),
                         F.col("storeid").alias("store_id"), F.col("tdate").alias("calendar_date"))
    return (lines.join(heads, "tid", "inner")
            .join(broadcast_if_bounded(products, "productid", price_col), "productid", "inner")
            .select(line_amount(qty_col, price_col).alias("rev_amount"), "tid",
                    revenue_type.alias("revenue_type"), "customer_id", "store_id",
                    F.col("productid").alias("product_id"), "calendar_date"))


def lines_sales(source: Source) -> DataFrame:
    """Every sold line with a header and a product, priced at the stored price."""
    return _lines_of(source.sold_lines, source.sales_transactions, source.products, "productprice",
                     "noofitems", F.lit(C.SALES))


def _lines_rental(source: Source, kinds: tuple[str, ...]) -> DataFrame:
    daily = F.col("rentaltype") == "D"
    rented = source.rented_lines.filter(F.col("rentaltype").isin(*kinds))
    heads = source.rental_transactions.select(
        "tid", F.col("customerid").alias("customer_id"), F.col("storeid").alias("store_id"),
        F.col("tdate").alias("calendar_date"))
    price = F.when(daily, F.col("productpricedaily")).otherwise(F.col("productpriceweekly"))
    return (rented.join(heads, "tid", "inner")
            .join(broadcast_if_bounded(source.rental_products, "productid", "productpricedaily",
                                       "productpriceweekly"), "productid", "inner")
            .select((F.col("duration") * price).cast(C.LINE_AMOUNT).alias("rev_amount"), "tid",
                    F.when(daily, C.RENTAL_DAILY).otherwise(C.RENTAL_WEEKLY).alias("revenue_type"),
                    "customer_id", "store_id", F.col("productid").alias("product_id"),
                    "calendar_date"))


def lines_rental_daily(source: Source) -> DataFrame:
    """Daily rentals (type exactly ``D``): duration times the daily rate."""
    return _lines_rental(source, ("D",))


def lines_rental_weekly(source: Source) -> DataFrame:
    """Weekly rentals (type exactly ``W``): duration in weeks times the weekly rate."""
    return _lines_rental(source, ("W",))


def revenue_lines(source: Source) -> DataFrame:
    """All three feeds as one bag; both rental feeds come from one scan of the rented lines."""
    return lines_sales(source).unionByName(_lines_rental(source, ("D", "W")))


# ---------------------------------------------------------------- fact

def resolved_headers(heads: DataFrame, star: Star, point_in_time: bool = False,
                     span: tuple | None = None) -> DataFrame:
    """Headers with customer, store and calendar keys; a header that misses any key drops out.

    With ``point_in_time`` the customer resolves to the version valid on the
    business date; otherwise to the current version.
    """
    stores = broadcast_if_bounded(star.store, "store_id", "store_key")
    keyed = (heads.withColumn("calendar_key", C.calendar_key("tdate"))
             .filter(F.col("calendar_key").isNotNull())
             .join(stores, heads["storeid"] == stores["store_id"], "inner"))
    if point_in_time:
        versions = star.customer.select("customer_id", "cust_key", "dv_from", "dv_until")
        keyed = join_point_in_time(keyed.withColumnRenamed("customerid", "customer_id"),
                                   versions, ["customer_id"], "tdate", span,
                                   broadcast=is_bounded(star.customer))
    else:
        customers = broadcast_if_bounded(star.current_customer, "customer_id", "cust_key")
        keyed = keyed.join(customers, keyed["customerid"] == customers["customer_id"], "inner")
    return keyed.select("kind", "tid", "tdate", "cust_key", "store_key", "calendar_key")


def keyed_lines(lines: DataFrame, heads: DataFrame, star: Star,
                point_in_time: bool = False) -> DataFrame:
    """Lines joined to resolved headers and to their product of the right type, with amounts."""
    span = date_span(heads, "tdate") if point_in_time else None
    joined = lines.join(resolved_headers(heads, star, point_in_time, span), ["kind", "tid"],
                        "inner")
    price_cols = ["sales_product_price", "rental_product_price_daily",
                  "rental_product_price_weekly"]
    if point_in_time:
        versions = star.product.select("product_id", "product_type", "product_key", "dv_from",
                                       "dv_until", *price_cols)
        priced = join_point_in_time(joined, versions, ["product_id", "product_type"], "tdate",
                                    span, broadcast=is_bounded(star.product))
    else:
        products = broadcast_if_bounded(star.current_product, "product_id", "product_type",
                                        "product_key", *price_cols)
        priced = joined.join(products, ["product_id", "product_type"], "inner")
    return priced.withColumn("rev_amount", (F.col("quantity") * unit_price()).cast(C.LINE_AMOUNT))


def group_fact(keyed: DataFrame) -> DataFrame:
    """One row per (transaction, revenue type, product); sums that overflow decimal(9,2) drop out.

    ``kind`` rides along in the grouping (the revenue type implies it) so the
    aggregation reuses the (kind, tid) partitioning of the header join.
    """
    grouped = (keyed.filter(F.col("rev_amount").isNotNull())
               .groupBy("kind", F.col("tid").alias("transaction_id"), "revenue_type",
                        "product_key", "cust_key", "store_key", "calendar_key")
               .agg(F.sum("rev_amount").alias("rev_amount")))
    return (grouped.filter(C.fits_decimal("rev_amount", 9, 2))
            .withColumn("rev_amount", F.col("rev_amount").cast(C.FACT_AMOUNT))
            .select(*FACT_COLUMNS))


def revenue_fact(source: Source, star: Star, point_in_time: bool = False) -> DataFrame:
    """The revenue fact of ``source`` resolved against ``star``."""
    keyed = keyed_lines(line_rows(source), headers(source), star, point_in_time)
    return group_fact(keyed)


def fact_sales(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("revenue_type") == C.SALES)


def fact_rental(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("revenue_type").isin(C.RENTAL_DAILY, C.RENTAL_WEEKLY))
