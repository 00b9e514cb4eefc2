"""Dimension loads: calendar, customer, store, product (sales and rental) and category.

Each dimension holds one row per source member with a surrogate key ranked
on the natural key in code-point order.  Customers and products carry Type 2
version columns from the start so later history jobs can track them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded
from ..operators.keys import assign_keys
from ..sources import Source

PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category_id", "category_name",
                   "vendor_id", "vendor_name", "product_type", "sales_product_price",
                   "rental_product_price_daily", "rental_product_price_weekly",
                   "dv_from", "dv_until", "current_status"]
PRODUCT_MEMBER_COLUMNS = PRODUCT_COLUMNS[1:11]
CUSTOMER_COLUMNS = ["cust_key", "customer_id", "customer_name", "customer_zip",
                    "dv_from", "dv_until", "current_status"]
STORE_COLUMNS = ["store_key", "store_id", "store_zip", "region_id", "region_name"]
CATEGORY_COLUMNS = ["category_key", "category_id", "category_name"]
CALENDAR_COLUMNS = ["calendar_key", "full_date", "calendar_month", "calendar_year"]


def first_version(df: DataFrame) -> DataFrame:
    """Give every row the first-version interval and the current status."""
    return df.withColumns({
        "dv_from": C.date_literal(C.FIRST_VERSION_FROM),
        "dv_until": C.date_literal(C.OPEN_VERSION_UNTIL),
        "current_status": F.lit(C.CURRENT),
    })


def dim_calendar(spark: SparkSession, start: dt.date = C.CALENDAR_START,
                 days: int = C.CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``; key = day offset + 1 (no row-by-row loop)."""
    full_date = F.date_add(C.date_literal(start), F.col("id").cast("int"))
    return (spark.range(days)
            .select((F.col("id") + 1).cast("int").alias("calendar_key"),
                    full_date.alias("full_date"))
            .withColumns({"calendar_month": F.month("full_date"),
                          "calendar_year": F.year("full_date")}))


def customer_members(customers: DataFrame) -> DataFrame:
    """Customer attributes as stored: no trimming or case folding."""
    return customers.select(F.col("customerid").alias("customer_id"),
                            F.col("customername").alias("customer_name"),
                            F.col("customerzip").alias("customer_zip"))


def dim_customer(source: Source) -> DataFrame:
    members = first_version(customer_members(source.customers))
    return assign_keys(members, ["customer_id"], "cust_key").select(*CUSTOMER_COLUMNS)


def store_members(stores: DataFrame, regions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stores with their region folded in; stores of an unknown region are left out.

    Columns named in ``keep`` are carried through unchanged.
    """
    region = broadcast_if_bounded(regions, F.col("regionid").alias("region_id"),
                                  F.col("regionname").alias("region_name"))
    return (stores.select(F.col("storeid").alias("store_id"), F.col("storezip").alias("store_zip"),
                          F.col("regionid").alias("region_id"), *keep)
            .join(region, "region_id", "inner")
            .select("store_id", "store_zip", "region_id", "region_name", *keep))


def dim_store(source: Source) -> DataFrame:
    members = store_members(source.stores, source.regions)
    return assign_keys(members, ["store_id"], "store_key").select(*STORE_COLUMNS)


def _named(products: DataFrame, vendors: DataFrame, categories: DataFrame) -> DataFrame:
    vendor = broadcast_if_bounded(vendors, F.col("vendorid").alias("vendor_id"),
                                  F.col("vendorname").alias("vendor_name"))
    category = broadcast_if_bounded(categories, F.col("categoryid").alias("category_id"),
                                    F.col("categoryname").alias("category_name"))
    return products.join(vendor, "vendor_id", "inner").join(category, "category_id", "inner")


def sales_product_members(products: DataFrame, vendors: DataFrame,
                          categories: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales products with vendor and category names; unknown vendor or category drops the row.

    Columns named in ``keep`` are carried through unchanged.
    """
    base = products.select(F.col("productid").alias("product_id"),
                           F.col("productname").alias("product_name"),
                           F.col("vendorid").alias("vendor_id"),
                           F.col("categoryid").alias("category_id"),
                           F.col("productprice").alias("sales_product_price"), *keep)
    return (_named(base, vendors, categories)
            .withColumns({"product_type": F.lit(C.SALES_PRODUCT),
                          "rental_product_price_daily": F.lit(None).cast("decimal(7,2)"),
                          "rental_product_price_weekly": F.lit(None).cast("decimal(7,2)")})
            .select(*PRODUCT_MEMBER_COLUMNS, *keep))


def rental_product_members(rental_products: DataFrame, vendors: DataFrame,
                           categories: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rental products with names and both rates; the sales price is NULL.

    Columns named in ``keep`` are carried through unchanged.
    """
    base = rental_products.select(F.col("productid").alias("product_id"),
                                  F.col("productname").alias("product_name"),
                                  F.col("vendorid").alias("vendor_id"),
                                  F.col("categoryid").alias("category_id"),
                                  F.col("productpricedaily").alias("rental_product_price_daily"),
                                  F.col("productpriceweekly").alias("rental_product_price_weekly"),
                                  *keep)
    return (_named(base, vendors, categories)
            .withColumns({"product_type": F.lit(C.RENTAL_PRODUCT),
                          "sales_product_price": F.lit(None).cast("decimal(7,2)")})
            .select(*PRODUCT_MEMBER_COLUMNS, *keep))


def dim_product_sales(source: Source) -> DataFrame:
    return sales_product_members(source.products, source.product_vendors,
                                 source.product_categories)


def dim_product_rental(source: Source) -> DataFrame:
    return rental_product_members(source.rental_products, source.product_vendors,
                                  source.product_categories)


def product_members(source: Source) -> DataFrame:
    """Sales and rental products in one relation; (product_id, product_type) is the member."""
    return dim_product_sales(source).unionByName(dim_product_rental(source))


def type_order(type_col: str = "product_type"):
    """Sales products are numbered before rental products."""
    return F.when(F.col(type_col) == C.SALES_PRODUCT, 0).otherwise(1)


def dim_product(source: Source) -> DataFrame:
    members = first_version(product_members(source)).withColumn("__type_order", type_order())
    keyed = assign_keys(members, ["__type_order", "product_id"], "product_key")
    return keyed.select(*PRODUCT_COLUMNS)


def dim_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories used by the product dimension, keyed in category_id order."""
    used = products.select("category_id").distinct()
    named = used.join(broadcast_if_bounded(categories, F.col("categoryid").alias("category_id"),
                                           F.col("categoryname").alias("category_name")),
                      "category_id", "inner")
    return assign_keys(named, ["category_id"], "category_key").select(*CATEGORY_COLUMNS)
