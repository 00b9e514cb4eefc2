"""The change feed of the master tables and Type 2 history of products and customers.

The feed is validated once (the member exists, the attribute belongs to its
table, the value fits), repeated deliveries collapse on ``change_id``, and
the latest valid change per (member, attribute) wins.

History is built in closed form rather than by looping over days.  The state
of a member at the end of a day is its stored row overlaid with the latest
change of each attribute up to that day.  A daily Type 2 run opens a version
exactly when a member's tracked attributes at the end of a change day differ
from those at the end of its previous change day (or from its current version
for the first one), so one window per member over its own change days gives
every version at once.  Keys of new versions are numbered after the highest
existing key in (day, member) order, as successive daily runs would number
them.  Changes are first reduced to one per (member, attribute, day) with a
map-side aggregate, so a member changed far more often than others costs at
most one row per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded
from ..operators.keys import assign_keys, highest_key
from ..session import checkpoint_root
from ..sources import Source, ts_literal
from . import dimensions as D
from .facts import Star

#: Attributes that history follows, per entity, with the kind of value each takes.
#: A change may also set any other column of the entity's table; its value is kept as text.
CHANGEABLE = {
    "product": {"productname": "text", "productprice": "price", "vendorid": "vendor",
                "categoryid": "category"},
    "rental_product": {"productname": "text", "vendorid": "vendor", "categoryid": "category",
                       "productpricedaily": "price", "productpriceweekly": "price"},
    "customer": {"customername": "text", "customerzip": "text"},
    "store": {"storezip": "text", "regionid": "region"},
}
#: Source table and ID column of each entity.
ENTITY_TABLE = {"product": ("products", "productid"),
                "rental_product": ("rental_products", "productid"),
                "customer": ("customers", "customerid"),
                "store": ("stores", "storeid")}
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"

PRODUCT_TRACKED = ["product_name", "sales_product_price", "vendor_id"]
RENTAL_TRACKED = ["product_name", "vendor_id", "rental_product_price_daily",
                  "rental_product_price_weekly"]
CUSTOMER_TRACKED = ["customer_name", "customer_zip"]
STORE_TRACKED = ["store_zip", "region_id"]
STORE_HISTORY_COLUMNS = [*D.STORE_COLUMNS, "dv_from", "dv_until", "current_status"]


# ------------------------------------------------------------ validation

def validate_member_changes(source: Source, as_of: dt.datetime | None = None) -> DataFrame:
    """Every distinct change up to ``as_of`` with ``reason`` NULL when valid.

    ``value`` holds the value the change sets: prices normalized to two
    decimals, everything else as delivered.
    """
    changes = source.member_changes.dropDuplicates(["change_id"])
    if as_of is not None:
        changes = changes.filter(F.col("changed_at") <= ts_literal(as_of))
    kinds = F.create_map(*[F.lit(text) for entity, (table, _) in ENTITY_TABLE.items()
                           for column in source.table(table).columns
                           for text in (f"{entity}.{column}", CHANGEABLE[entity].get(column, "text"))])
    members = reduce(DataFrame.unionByName, [
        source.table(table).select(F.lit(entity).alias("entity"),
                                   F.col(id_col).alias("member_id"))
        for entity, (table, id_col) in ENTITY_TABLE.items()]).withColumn("__member", F.lit(True))
    references = reduce(DataFrame.unionByName, [
        source.product_vendors.select(F.lit("vendor").alias("ref_kind"),
                                      F.col("vendorid").alias("ref_value")),
        source.product_categories.select(F.lit("category").alias("ref_kind"),
                                         F.col("categoryid").alias("ref_value")),
        source.regions.select(F.lit("region").alias("ref_kind"),
                              F.col("regionid").alias("ref_value")),
    ]).withColumn("__ref", F.lit(True))

    trimmed = F.trim(F.col("new_value"))
    price_ok = F.col("new_value").isNull() | (
        trimmed.rlike(PRICE_PATTERN)
        & F.coalesce(C.fits_decimal(trimmed.try_cast("decimal(20,2)"), 7, 2), F.lit(False)))
    price_value = trimmed.try_cast("decimal(20,2)").try_cast("decimal(7,2)").cast("string")

    # The members are far more than their packed files suggest to Spark, so they are not to be broadcast.
    checked = (changes.withColumn("kind", kinds[F.concat("entity", F.lit("."), "attribute")])
               .join(members.hint("merge"), ["entity", "member_id"], "left")
               .join(broadcast_if_bounded(references),
                     (F.col("kind") == F.col("ref_kind"))
                     & (F.col("new_value") == F.col("ref_value")), "left"))
    reason = (F.when(F.col("__member").isNull(), "unknown_member")
              .when(F.col("kind").isNull(), "unknown_attribute")
              .when((F.col("kind") == "price") & ~price_ok, "bad_price")
              .when(F.col("kind").isin("vendor", "category", "region") & F.col("__ref").isNull(),
                    "unknown_reference"))
    value = F.when(F.col("kind") == "price", price_value).otherwise(F.col("new_value"))
    return checked.select("change_id", "entity", "member_id", "attribute", "new_value",
                          "changed_at", value.alias("value"), reason.alias("reason"))


def member_change_quarantine(source: Source, as_of: dt.datetime | None = None) -> DataFrame:
    """Invalid changes with the reason they were set aside."""
    return (validate_member_changes(source, as_of).filter(F.col("reason").isNotNull())
            .select("change_id", "entity", "member_id", "attribute", "new_value", "changed_at",
                    "reason"))


def valid_changes(source: Source, as_of: dt.datetime | None = None) -> DataFrame:
    return validate_member_changes(source, as_of).filter(F.col("reason").isNull()).drop("reason")


def apply_member_changes(source: Source, as_of: dt.datetime | None = None) -> DataFrame:
    """The winning valid change per (entity, member, attribute): latest time, then highest id."""
    latest = (valid_changes(source, as_of)
              .groupBy("entity", "member_id", "attribute")
              .agg(F.max(F.struct("changed_at", "change_id", "value")).alias("w")))
    return latest.select("entity", "member_id", "attribute", F.col("w.value").alias("value"),
                         F.col("w.changed_at").alias("changed_at"),
                         F.col("w.change_id").alias("change_id"))


# ------------------------------------------------------------ member states

def _typed(attr: str, value: Column) -> Column:
    return value.cast("decimal(7,2)") if attr in ("productprice", "productpricedaily",
                                                  "productpriceweekly") else value


def daily_states(source: Source, entity: str, as_of: dt.datetime | None = None,
                 single_day: dt.date | None = None) -> DataFrame:
    """The stored row of each changed member overlaid with its changes, per change day.

    One row per (member, UTC day with a valid change of that member), holding
    every attribute as of the end of that day.  With ``single_day`` the
    changes up to ``as_of`` collapse into one state per member on that day.
    """
    table, id_col = ENTITY_TABLE[entity]
    attrs = list(CHANGEABLE[entity])
    changes = valid_changes(source, as_of).filter(F.col("entity") == entity)
    day = F.lit(single_day).cast("date") if single_day is not None else C.utc_date("changed_at")
    per_day = (changes.withColumn("day", day)
               .groupBy("member_id", "day")
               .agg(*[F.max(F.when(F.col("attribute") == a,
                                   F.struct("changed_at", "change_id", "value"))).alias(a)
                      for a in attrs]))
    history = Window.partitionBy("member_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = per_day.select("member_id", "day", *[
        F.last(a, ignorenulls=True).over(history).alias(a) for a in attrs])
    stored = source.table(table).select(F.col(id_col).alias("member_id"),
                                        *[F.col(a).alias(f"__stored_{a}") for a in attrs])
    overlaid = filled.join(stored.hint("merge"), "member_id", "inner")
    return overlaid.select(
        F.col("member_id").alias(id_col), "day",
        *[F.when(F.col(a).isNotNull(), _typed(a, F.col(f"{a}.value")))
          .otherwise(F.col(f"__stored_{a}")).alias(a) for a in attrs])


def sales_product_states(source: Source, as_of: dt.datetime | None = None,
                         single_day: dt.date | None = None) -> DataFrame:
    """Sales-product states per change day, in dimension columns with vendor and category names."""
    states = daily_states(source, "product", as_of, single_day)
    return D.sales_product_members(states, source.product_vendors, source.product_categories,
                                   keep=("day",))


def customer_states(source: Source, as_of: dt.datetime | None = None,
                    single_day: dt.date | None = None) -> DataFrame:
    states = daily_states(source, "customer", as_of, single_day)
    return states.select(F.col("customerid").alias("customer_id"),
                         F.col("customername").alias("customer_name"),
                         F.col("customerzip").alias("customer_zip"), "day")


def source_as_changed(source: Source, as_of: dt.datetime | None = None) -> Source:
    """The source with the winning changes up to ``as_of`` overlaid on the master tables."""
    winners = apply_member_changes(source, as_of)
    tables = {}
    for entity, (table, id_col) in ENTITY_TABLE.items():
        attrs = list(CHANGEABLE[entity])
        pivot = (winners.filter(F.col("entity") == entity)
                 .groupBy("member_id")
                 .agg(*[F.max(F.when(F.col("attribute") == a, F.struct("value"))).alias(a)
                        for a in attrs]))
        base = source.table(table)
        joined = base.join(pivot, base[id_col] == pivot["member_id"], "left")
        cols = []
        for field in base.columns:
            if field in attrs:
                cols.append(F.when(pivot[field].isNotNull(), _typed(field, pivot[field]["value"]))
                            .otherwise(base[field]).alias(field))
            else:
                cols.append(base[field])
        tables[table] = joined.select(*cols)
    return source.with_tables(**tables)


# ------------------------------------------------------------ Type 2 replay

def scd2_replay(dim: DataFrame, states: DataFrame, id_cols: list[str], tracked: list[str],
                key_col: str, columns: list[str], start_after: int | None = None) -> DataFrame:
    """Apply member states (one per member and day) to a Type 2 dimension.

    New versions get keys after ``start_after``, by default the dimension's highest.

    A version opens on a state's day when its tracked values differ, null-safely,
    from the member's previous state, the first state being compared with the
    member's current version.  Each version ends the day before the next one
    opens; the last stays open until 2040-01-01.  Members without states, and
    states of members absent from the dimension, change nothing.
    """
    # New versions are counted, numbered and looked up.  Each time, the feed would be checked again,
    # with tables broadcast that take tens of MB each on the Spark driver, however small they are.
    checkpoint_root(dim.sparkSession)
    states = states.checkpoint()
    current = dim.filter(F.col("current_status") == C.CURRENT)
    base = current.select(*id_cols, *[F.col(t).alias(f"__base_{t}") for t in tracked])
    member = Window.partitionBy(*id_cols).orderBy("day")
    states = states.join(base.hint("merge"), id_cols, "inner")
    first = F.row_number().over(member) == 1
    differs = [~F.when(first, F.col(f"__base_{t}")).otherwise(F.lag(t).over(member))
               .eqNullSafe(F.col(t)) for t in tracked]
    opened = (states.withColumn("__opens", reduce(lambda a, b: a | b, differs))
              .filter("__opens"))
    following = Window.partitionBy(*id_cols).orderBy("day")
    next_day = F.lead("day").over(following)
    versions = opened.select(
        *[c for c in columns if c not in (key_col, "dv_from", "dv_until", "current_status")],
        "day",
        F.col("day").alias("dv_from"),
        F.coalesce(F.date_sub(next_day, 1), C.date_literal(C.OPEN_VERSION_UNTIL)).alias("dv_until"),
        F.when(next_day.isNull(), C.CURRENT).otherwise(C.EXPIRED).alias("current_status"))
    keyed = assign_keys(versions, ["day", *id_cols], key_col,
                        start_after=highest_key(dim, key_col) if start_after is None else start_after)
    firsts = (keyed.groupBy(*id_cols).agg(F.min("day").alias("__first_open"))
              .withColumn("__expire", F.lit(True)))
    old = dim.join(firsts, id_cols, "left")
    expire = F.coalesce(F.col("__expire"), F.lit(False)) & (F.col("current_status") == C.CURRENT)
    old = old.withColumns({
        "dv_until": F.when(expire, F.date_sub("__first_open", 1)).otherwise(F.col("dv_until")),
        "current_status": F.when(expire, F.lit(C.EXPIRED)).otherwise(F.col("current_status")),
    })
    return old.select(*columns).unionByName(keyed.select(*columns))


def scd2_products_history(source: Source, dim_product: DataFrame) -> DataFrame:
    """Every valid sales-product change replayed day by day onto ``dim_product``."""
    return scd2_replay(dim_product, sales_product_states(source), ["product_id", "product_type"],
                       PRODUCT_TRACKED, "product_key", D.PRODUCT_COLUMNS)


def scd2_customers_history(source: Source, dim_customer: DataFrame) -> DataFrame:
    """Every valid name and ZIP change replayed day by day onto ``dim_customer``."""
    return scd2_replay(dim_customer, customer_states(source), ["customer_id"],
                       CUSTOMER_TRACKED, "cust_key", D.CUSTOMER_COLUMNS)


def rental_product_history(source: Source, dim_product: DataFrame) -> DataFrame:
    """Every valid change of a rental product replayed day by day onto the rental rows of ``dim_product``.

    New keys follow those of the sales products' history, so both can stand in
    one table.
    """
    states = D.rental_product_members(daily_states(source, "rental_product"),
                                      source.product_vendors, source.product_categories,
                                      keep=("day",))
    rentals = dim_product.filter(F.col("product_type") == C.RENTAL_PRODUCT)
    taken = highest_key(scd2_products_history(source, dim_product), "product_key")
    return scd2_replay(rentals, states, ["product_id", "product_type"], RENTAL_TRACKED,
                       "product_key", D.PRODUCT_COLUMNS, start_after=taken)


def store_history(source: Source, dim_store: DataFrame) -> DataFrame:
    """Every valid ZIP and region change replayed day by day onto ``dim_store``."""
    states = D.store_members(daily_states(source, "store"), source.regions, keep=("day",))
    return scd2_replay(D.first_version(dim_store), states, ["store_id"], STORE_TRACKED,
                       "store_key", STORE_HISTORY_COLUMNS)


def scd2_products(source: Source, dim_product: DataFrame, run_at: dt.datetime) -> DataFrame:
    """One Type 2 run at ``run_at`` on sales products: price, name and vendor are tracked."""
    states = sales_product_states(source, run_at, single_day=run_at.date())
    return scd2_replay(dim_product, states, ["product_id", "product_type"], PRODUCT_TRACKED,
                       "product_key", D.PRODUCT_COLUMNS)


def scd2_customers(source: Source, dim_customer: DataFrame, run_at: dt.datetime) -> DataFrame:
    """One Type 2 run at ``run_at`` on customers: name and ZIP are tracked."""
    states = customer_states(source, run_at, single_day=run_at.date())
    return scd2_replay(dim_customer, states, ["customer_id"], CUSTOMER_TRACKED, "cust_key",
                       D.CUSTOMER_COLUMNS)


def inactive_customers(source: Source, since: dt.datetime) -> DataFrame:
    """Customers entered before ``since`` without a sale or rental recorded from then on: ``customer_id``."""
    recent = [t.filter(F.col("entered_at") >= ts_literal(since)).select("customerid")
              for t in (source.sales_transactions, source.rental_transactions)]
    return (source.customers.filter(F.col("created_at") < ts_literal(since))
            .join(recent[0].unionByName(recent[1]).distinct(), "customerid", "left_anti")
            .select(F.col("customerid").alias("customer_id")))


def repriced(star: Star, source: Source) -> Star:
    """The star with every product version at the prices and rates that ``source`` gives now."""
    none = F.lit(None).cast("decimal(7,2)")
    prices = source.products.select(
        F.col("productid").alias("product_id"), F.lit(C.SALES_PRODUCT).alias("product_type"),
        F.col("productprice").alias("sales_product_price"), none.alias("rental_product_price_daily"),
        none.alias("rental_product_price_weekly")).unionByName(source.rental_products.select(
            F.col("productid").alias("product_id"), F.lit(C.RENTAL_PRODUCT).alias("product_type"),
            none.alias("sales_product_price"), F.col("productpricedaily").alias("rental_product_price_daily"),
            F.col("productpriceweekly").alias("rental_product_price_weekly")))
    versions = star.product.drop(*[c for c in prices.columns if "price" in c])
    return replace(star, product=versions.join(prices, ["product_id", "product_type"]))


def scd2_detect(source: Source, dim_product: DataFrame,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Sales products whose current version differs from the source, with the changed columns."""
    changed = source_as_changed(source, as_of)
    now = D.sales_product_members(changed.products, source.product_vendors,
                                  source.product_categories)
    current = (dim_product.filter((F.col("current_status") == C.CURRENT)
                                  & (F.col("product_type") == C.SALES_PRODUCT))
               .select("product_id", *[F.col(t).alias(f"__dim_{t}") for t in PRODUCT_TRACKED]))
    joined = now.join(current, "product_id", "inner")
    names = F.array_compact(F.array(*[
        F.when(~F.col(t).eqNullSafe(F.col(f"__dim_{t}")), F.lit(t)) for t in PRODUCT_TRACKED]))
    return (joined.select("product_id", F.array_sort(names).alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def as_of_version(history: DataFrame, on: dt.date) -> DataFrame:
    """The version of each member valid on ``on``."""
    day = C.date_literal(on)
    return history.filter((F.col("dv_from") <= day) & (day <= F.col("dv_until")))
