"""Declared schemas of the operational source tables.

Every source table is read with its schema stated up front, so a file that
drifts (a renamed column, a widened type) fails at read time instead of
silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
PRICE = T.DecimalType(7, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "regions": _schema(("regionid", S), ("regionname", S)),
    "stores": _schema(("storeid", S), ("storezip", S), ("regionid", S), ("created_at", TS)),
    "product_vendors": _schema(("vendorid", S), ("vendorname", S)),
    "product_categories": _schema(("categoryid", S), ("categoryname", S)),
    "customers": _schema(("customerid", S), ("customername", S), ("customerzip", S),
                         ("created_at", TS)),
    "products": _schema(("productid", S), ("productname", S), ("productprice", PRICE),
                        ("vendorid", S), ("categoryid", S), ("created_at", TS)),
    "rental_products": _schema(("productid", S), ("productname", S), ("vendorid", S),
                               ("categoryid", S), ("productpricedaily", PRICE),
                               ("productpriceweekly", PRICE), ("created_at", TS)),
    "sales_transactions": _schema(("tid", S), ("customerid", S), ("storeid", S),
                                  ("tdate", T.DateType()), ("entered_at", TS)),
    "sold_lines": _schema(("productid", S), ("tid", S), ("noofitems", T.IntegerType()),
                          ("entered_at", TS)),
    "rental_transactions": _schema(("tid", S), ("customerid", S), ("storeid", S),
                                   ("tdate", T.DateType()), ("entered_at", TS)),
    "rented_lines": _schema(("productid", S), ("tid", S), ("rentaltype", S),
                            ("duration", T.IntegerType()), ("entered_at", TS)),
    "member_changes": _schema(("change_id", T.LongType()), ("entity", S), ("member_id", S),
                              ("attribute", S), ("new_value", S), ("changed_at", TS)),
}

#: Tables whose rows carry the time they were recorded in ``entered_at``.
ARRIVING_TABLES = ("sales_transactions", "sold_lines", "rental_transactions", "rented_lines")

#: Master tables whose rows carry the time they were entered in ``created_at``.
MEMBER_TABLES = ("customers", "stores", "products", "rental_products")

#: Reference tables taken whole at any point in time.
REFERENCE_TABLES = ("regions", "product_vendors", "product_categories")

#: Source tables whose rows describe one member each, with the ID column first.
MEMBER_ID_COLUMN = {
    "customers": "customerid",
    "stores": "storeid",
    "products": "productid",
    "rental_products": "productid",
}
