"""Declared columns and types of the warehouse tables.

Whatever a plan computes is fitted to these on writing; a value that can't be
stored in its column stops the write.  Staged copies carry ``extraction_ts``
and ``run_id`` besides.
"""

from __future__ import annotations

_VERSION = "dv_from date, dv_until date, current_status string"

WAREHOUSE_SCHEMAS = {
    "dim_calendar": "calendar_key int, full_date date, calendar_month int, calendar_year int",
    "dim_customer": f"cust_key bigint, customer_id string, customer_name string, customer_zip string, {_VERSION}",
    "dim_store": "store_key bigint, store_id string, store_zip string, region_id string, region_name string",
    "dim_product": "product_key bigint, product_id string, product_name string, category_id string, "
                   "category_name string, vendor_id string, vendor_name string, product_type string, "
                   "sales_product_price decimal(7,2), rental_product_price_daily decimal(7,2), "
                   f"rental_product_price_weekly decimal(7,2), {_VERSION}",
    "dim_category": "category_key bigint, category_id string, category_name string",
    "fact": "transaction_id string, revenue_type string, product_key bigint, cust_key bigint, "
            "store_key bigint, calendar_key int, rev_amount decimal(9,2)",
}
