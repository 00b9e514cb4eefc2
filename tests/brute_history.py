"""Day-by-day Type 2 replay in plain pandas, written straight from the job definitions.

Slow and single-machine on purpose: it is the independent statement the
closed-form Spark history is checked against on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pandas as pd

FIRST = dt.date(2013, 1, 1)
OPEN = dt.date(2040, 1, 1)
PRICE = re.compile(r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$")


def _read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def valid_changes(folder, entity, attrs):
    """Distinct valid changes of one entity: (member_id, attribute, value, changed_at, change_id)."""
    ch = _read(folder, "member_changes").drop_duplicates("change_id")
    ch = ch[ch.entity == entity]
    table, id_col = {"product": ("products", "productid"),
                     "customer": ("customers", "customerid")}[entity]
    members = set(_read(folder, table)[id_col])
    vendors = set(_read(folder, "product_vendors").vendorid)
    categories = set(_read(folder, "product_categories").categoryid)
    rows = []
    for r in ch.itertuples():
        if r.member_id not in members or r.attribute not in attrs:
            continue
        value = r.new_value
        kind = attrs[r.attribute]
        if kind == "price" and value is not None:
            t = value.strip()
            if not PRICE.match(t) or abs(Decimal(t)) >= 100000:
                continue
            value = Decimal(t).quantize(Decimal("0.01"))
        if kind == "vendor" and value not in vendors:
            continue
        if kind == "category" and value not in categories:
            continue
        rows.append((r.member_id, r.attribute, value, r.changed_at, r.change_id))
    return pd.DataFrame(rows, columns=["member_id", "attribute", "value", "changed_at", "change_id"])


def replay(start: pd.DataFrame, id_col: str, stored: dict, changes: pd.DataFrame,
           tracked: list, attr_of: dict, key_col: str, restate,
           days: list | None = None) -> pd.DataFrame:
    """Run one Type 2 pass per change day, in day order, at the day's end.

    ``stored`` maps member -> {attribute: value}; ``attr_of`` maps a dimension
    column to its source attribute; ``restate(member, state)`` gives the full
    dimension row of a new version or None when the member has no valid row.
    """
    dim = start.copy()
    if changes.empty:
        return dim
    if days is None:
        days = sorted({ts.astimezone(dt.timezone.utc).date() for ts in changes.changed_at})
    for day in days:
        end = pd.Timestamp(dt.datetime.combine(day, dt.time(23, 59, 59, 999999)),
                           tz="UTC")
        upto = changes[changes.changed_at <= end].sort_values(["changed_at", "change_id"])
        last = upto.drop_duplicates(["member_id", "attribute"], keep="last")
        latest = {(m, a): v for m, a, v in zip(last.member_id, last.attribute, last.value)}
        current = dim[dim.current_status == "C"]
        new_rows, expire = [], []
        for row in current.sort_values(id_col).itertuples(index=False):
            member = getattr(row, id_col)
            state = dict(stored[member])
            for (m, a), v in latest.items():
                if m == member:
                    state[a] = v
            differs = any(not _same(getattr(row, c), state[attr_of[c]]) for c in tracked)
            if differs:
                expire.append(member)
                new_rows.append(restate(member, state))
        if not new_rows:
            continue
        mask = dim[id_col].isin(expire) & (dim.current_status == "C")
        dim.loc[mask, "dv_until"] = day - dt.timedelta(days=1)
        dim.loc[mask, "current_status"] = "N"
        next_key = int(dim[key_col].max())
        for i, row in enumerate(new_rows, start=1):
            row[key_col] = next_key + i
            row["dv_from"], row["dv_until"], row["current_status"] = day, OPEN, "C"
        dim = pd.concat([dim, pd.DataFrame(new_rows)], ignore_index=True)
    return dim


def _same(a, b):
    a_null = a is None or (isinstance(a, float) and pd.isna(a))
    b_null = b is None or (isinstance(b, float) and pd.isna(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def customers_history(folder: str, days: list | None = None) -> pd.DataFrame:
    cust = _read(folder, "customers").sort_values("customerid").reset_index(drop=True)
    start = pd.DataFrame({"cust_key": range(1, len(cust) + 1), "customer_id": cust.customerid,
                          "customer_name": cust.customername, "customer_zip": cust.customerzip,
                          "dv_from": FIRST, "dv_until": OPEN, "current_status": "C"})
    stored = {r.customerid: {"customername": r.customername, "customerzip": r.customerzip}
              for r in cust.itertuples()}
    changes = valid_changes(folder, "customer", {"customername": "text", "customerzip": "text"})

    def restate(member, state):
        return {"customer_id": member, "customer_name": state["customername"],
                "customer_zip": state["customerzip"]}

    return replay(start, "customer_id", stored, changes, ["customer_name", "customer_zip"],
                  {"customer_name": "customername", "customer_zip": "customerzip"},
                  "cust_key", restate, days)


def products_history(folder: str, dim_product: pd.DataFrame,
                     days: list | None = None) -> pd.DataFrame:
    """Sales-product history on top of ``dim_product`` (rental rows pass through)."""
    prod = _read(folder, "products")
    vendors = dict(zip(_read(folder, "product_vendors").vendorid,
                       _read(folder, "product_vendors").vendorname))
    categories = dict(zip(_read(folder, "product_categories").categoryid,
                          _read(folder, "product_categories").categoryname))
    sales = dim_product[dim_product.product_type == "SalesProduct"]
    rental = dim_product[dim_product.product_type != "SalesProduct"]
    stored = {r.productid: {"productname": r.productname, "productprice": r.productprice,
                            "vendorid": r.vendorid, "categoryid": r.categoryid}
              for r in prod.itertuples() if r.productid in set(sales.product_id)}
    changes = valid_changes(folder, "product", {"productname": "text", "productprice": "price",
                                                "vendorid": "vendor", "categoryid": "category"})
    changes = changes[changes.member_id.isin(set(sales.product_id))]

    def restate(member, state):
        return {"product_id": member, "product_name": state["productname"],
                "category_id": state["categoryid"],
                "category_name": categories[state["categoryid"]],
                "vendor_id": state["vendorid"], "vendor_name": vendors[state["vendorid"]],
                "product_type": "SalesProduct", "sales_product_price": state["productprice"],
                "rental_product_price_daily": None, "rental_product_price_weekly": None}

    # Keys continue after the highest key of the whole dimension.
    start = pd.concat([sales, rental[["product_key"]].assign(current_status="R")])
    hist = replay(start, "product_id", stored, changes,
                  ["product_name", "sales_product_price", "vendor_id"],
                  {"product_name": "productname", "sales_product_price": "productprice",
                   "vendor_id": "vendorid"}, "product_key", restate, days)
    return pd.concat([hist[hist.current_status != "R"], rental], ignore_index=True)
