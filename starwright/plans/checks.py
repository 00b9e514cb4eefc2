"""Data-quality checks on the source and reconciliation of the warehouse layers.

Parquet tables enforce neither primary nor foreign keys, so each constraint
is a job that returns the offending rows and runs before a publish.  Every
check is one or two aggregations; each aggregates map-side before it shuffles,
so a hot key (the walk-in customer, the flagship store) never piles up whole
in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.joins import broadcast_if_bounded, is_bounded, join_point_in_time
from ..sources import Source
from ..sources.schemas import SOURCE_SCHEMAS
from . import facts as R
from .marts import daily_store_snapshot, category_aggregate

# ------------------------------------------------------------ generic constraints


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part, with their row count."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter((F.col("row_count") > 1) | has_null))


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when :func:`check_primary_key` finds rows.

    Keys are first counted by their hash, which shuffles a number per row; only
    if one repeats, or a key has a NULL part, are the keys themselves compared.
    Almost every hash is another, so many rows need many tasks.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    hashes = df.select(F.when(~has_null, F.xxhash64(*keys)).alias("hash"))
    suspects = (R.dealt(hashes, df.count(), "hash").groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
                .filter((F.col("n") > 1) | F.col("hash").isNull()))
    if not suspects.isEmpty():
        require_empty(check_primary_key(df, keys), what)


def check_foreign_keys(child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Child key values that match no parent row: one row per (column, value) with a count.

    ``parents`` maps a child column to (parent frame, parent column).  NULLs are
    not orphans.
    """
    parts = []
    for column, (parent, parent_col) in parents.items():
        keys = parent.select(F.col(parent_col).alias("__parent")).distinct()
        # Counted first, so a value on many rows reaches the join once.
        values = (child.filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("__value")).agg(F.count(F.lit(1)).alias("row_count")))
        orphans = (values.join(keys, F.col("__value") == F.col("__parent"), "left_anti")
                   .select(F.lit(column).alias("column"), F.col("__value").cast("string").alias("value"),
                           "row_count"))
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts)


def require_empty(df: DataFrame, what: str) -> None:
    """Raise when a check found offending rows (reads at most a handful)."""
    sample = df.limit(5).collect()
    if sample:
        raise ValueError(f"{what} failed; first offending rows: {sample}")


# ------------------------------------------------------------ source checks

def check_line_keys(source: Source) -> DataFrame:
    """Line keys held by several rows, telling exact repeats (distinct_rows 1) from conflicts."""
    sold = (source.sold_lines
            .groupBy("tid", "productid", "noofitems", "entered_at").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("tid", "productid")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit("sold_lines").alias("source"), "tid",
                    F.col("productid").alias("product_id"),
                    F.lit(None).cast("string").alias("rental_type"), "row_count", "distinct_rows"))
    rented = (source.rented_lines
              .groupBy("tid", "productid", "rentaltype", "duration", "entered_at")
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("tid", "productid", "rentaltype")
              .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
              .select(F.lit("rented_lines").alias("source"), "tid",
                      F.col("productid").alias("product_id"),
                      F.col("rentaltype").alias("rental_type"), "row_count", "distinct_rows"))
    return sold.unionByName(rented).filter(F.col("row_count") > 1)


#: Referencing column -> (referenced table, referenced column), per source table.
SOURCE_RELATIONS = {
    "sold_lines": {"tid": ("sales_transactions", "tid"), "productid": ("products", "productid")},
    "rented_lines": {"tid": ("rental_transactions", "tid"),
                     "productid": ("rental_products", "productid")},
    "sales_transactions": {"customerid": ("customers", "customerid"),
                           "storeid": ("stores", "storeid")},
    "rental_transactions": {"customerid": ("customers", "customerid"),
                            "storeid": ("stores", "storeid")},
    "stores": {"regionid": ("regions", "regionid")},
    "products": {"vendorid": ("product_vendors", "vendorid"),
                 "categoryid": ("product_categories", "categoryid")},
    "rental_products": {"vendorid": ("product_vendors", "vendorid"),
                        "categoryid": ("product_categories", "categoryid")},
}


def orphan_references(source: Source) -> DataFrame:
    """Referencing values that match no referenced row, per relation, with their frequency."""
    parts = []
    for table, relations in SOURCE_RELATIONS.items():
        parents = {col: (source.table(ref_table), ref_col)
                   for col, (ref_table, ref_col) in relations.items()}
        found = check_foreign_keys(source.table(table), parents)
        parts.append(found.select(F.concat(F.lit(table + "."), F.col("column")).alias("relation"),
                                  "value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


#: Columns that may hold NULL; every other source column is required.
NULLABLE_COLUMNS = {"productprice", "productpricedaily", "productpriceweekly"}
#: Widths the warehouse allows, in characters.
MAX_LENGTH = {"customername": 15, "productname": 25, "vendorname": 25, "categoryname": 25,
              "regionname": 25}
#: Columns whose values must have exactly this many characters.
EXACT_LENGTH = {"customerzip": 5, "storezip": 5}
CHECKED_TABLES = ("regions", "stores", "product_vendors", "product_categories", "customers",
                  "products", "rental_products", "sales_transactions", "sold_lines",
                  "rental_transactions", "rented_lines")


def column_rule_violations(source: Source) -> DataFrame:
    """Required columns holding NULL and text longer (or of another length) than allowed.

    One pass per table: every rule of the table is a ``count_if`` in a single
    global aggregate, then unpivoted.
    """
    parts = []
    for table in CHECKED_TABLES:
        rules = []
        for field in SOURCE_SCHEMAS[table].fields:
            name = field.name
            if name not in NULLABLE_COLUMNS:
                rules.append((name, "not_null", F.col(name).isNull()))
            if name in MAX_LENGTH:
                rules.append((name, "max_length", F.char_length(name) > MAX_LENGTH[name]))
            if name in EXACT_LENGTH:
                rules.append((name, "length", F.char_length(name) != EXACT_LENGTH[name]))
        counts = source.table(table).agg(*[F.count_if(F.coalesce(cond, F.lit(False)))
                                           .alias(f"{i}") for i, (_, _, cond) in enumerate(rules)])
        stack = ", ".join(f"'{col}', '{rule}', `{i}`" for i, (col, rule, _) in enumerate(rules))
        parts.append(counts.selectExpr(
            f"stack({len(rules)}, {stack}) as (column_name, rule, violations)")
            .select(F.lit(table).alias("table_name"), "column_name", "rule", "violations"))
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)


def check_headers_lines(source: Source) -> DataFrame:
    """Headers without lines and line tids without a header, for sales and rentals."""
    def one(kind: str, heads: DataFrame, lines: DataFrame) -> DataFrame:
        line_tids = lines.groupBy("tid").agg(F.count(F.lit(1)).alias("line_rows"))
        header_tids = heads.select("tid")
        no_lines = (header_tids.join(line_tids, "tid", "left_anti")
                    .select(F.lit(kind).alias("kind"), "tid",
                            F.lit("header_without_lines").alias("problem"),
                            F.lit(0).cast("long").alias("line_rows")))
        no_header = (line_tids.join(header_tids, "tid", "left_anti")
                     .select(F.lit(kind).alias("kind"), "tid",
                             F.lit("lines_without_header").alias("problem"), "line_rows"))
        return no_lines.unionByName(no_header)

    return (one("sales", source.sales_transactions, source.sold_lines)
            .unionByName(one("rental", source.rental_transactions, source.rented_lines)))


def late_line_profile(source: Source) -> DataFrame:
    """How many days after the business date lines are recorded, per line table."""
    def one(name: str, lines: DataFrame, heads: DataFrame) -> DataFrame:
        heads = heads.filter(F.col("tdate").isNotNull()).select(
            "tid", "tdate", F.col("entered_at").alias("header_entered_at"))
        return (lines.dropDuplicates().join(heads, "tid", "inner")
                .select(F.lit(name).alias("source"),
                        F.datediff(C.utc_date("entered_at"), "tdate").alias("lag_days"),
                        (C.utc_date("header_entered_at") > F.col("tdate")).alias("header_late")))

    rows = (one("sold_lines", source.sold_lines, source.sales_transactions)
            .unionByName(one("rented_lines", source.rented_lines, source.rental_transactions)))
    return rows.groupBy("source", "lag_days").agg(
        F.count(F.lit(1)).alias("line_rows"), F.count_if("header_late").alias("header_late_rows"))


def customer_name_collisions(source: Source) -> DataFrame:
    """Names that become equal once blanks, case and accents are ignored."""
    keyed = (source.customers.filter(F.col("customername").isNotNull())
             .select(C.name_key("customername").alias("name_key"), "customerid"))
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("customerid")).alias("customer_ids"))
            .filter(F.col("customers") >= 2))


def misspelt_customer_names(source: Source) -> DataFrame:
    """Pairs of name keys that one or two inserted, deleted or replaced characters turn into each other.

    Two such keys become equal once at most two characters are deleted from
    each.  So keys meet on what deletions leave of them: an equijoin whose size
    follows the number of names, where only near-equal names share a value.
    Both sides are shuffled: a name leaves hundreds of values, which Spark's size
    estimate does not count, so it would take them for a table to broadcast.
    """
    names = (source.customers.filter(F.col("customername").isNotNull())
             .groupBy(C.name_key("customername").alias("name_key")).agg(F.count(F.lit(1)).alias("customers"))
             .checkpoint(eager=True))

    def shorter(texts: F.Column) -> F.Column:
        """The texts, and each with any one character left out."""
        def cut(text: F.Column) -> F.Column:
            places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
            return F.transform(places, lambda at: F.concat(F.substring(text, 1, at - 1),
                                                           F.substring(text, at + 1, F.length(text))))
        return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, cut))))

    left = names.select("name_key", F.explode(shorter(shorter(F.array("name_key")))).alias("rest")) \
        .select("name_key", F.xxhash64("rest").alias("rest"))
    a, b = (left.withColumnRenamed("name_key", f"name_key_{side}") for side in "ab")
    pairs = (a.join(b.hint("merge"), "rest").filter("name_key_a < name_key_b").select("name_key_a", "name_key_b").distinct()
             .withColumn("distance", F.levenshtein("name_key_a", "name_key_b", 2)).filter("distance > 0"))
    for side in "ab":
        pairs = pairs.join(names.toDF(f"name_key_{side}", f"customers_{side}"), f"name_key_{side}")
    return pairs.select("name_key_a", "name_key_b", "distance", "customers_a", "customers_b")


# ------------------------------------------------------------ fact checks

def missing_transactions(source: Source, fact: DataFrame) -> DataFrame:
    """Headers with no fact row of their kind, whatever the reason."""
    in_fact = fact.select(
        F.when(F.col("revenue_type") == C.SALES, "sales").otherwise("rental").alias("kind"),
        F.col("transaction_id").alias("tid")).distinct()
    heads = (source.sales_transactions.withColumn("kind", F.lit("sales"))
             .unionByName(source.rental_transactions.withColumn("kind", F.lit("rental"))))
    return (heads.join(in_fact, ["kind", "tid"], "left_anti")
            .select("kind", "tid", F.col("customerid").alias("customer_id"),
                    F.col("storeid").alias("store_id"), "tdate"))


QUARANTINE_REASONS = ("no_header", "bad_rental_type", "no_product", "null_amount",
                      "no_customer", "no_store", "no_date", "overflow")


def quarantine_lines(source: Source, star: R.Star) -> DataFrame:
    """Every distinct line that cannot enter the fact, with the first reason that stops it.

    One left join per lookup keeps every line; the reason is the first failing
    test in a fixed order.  Lines that pass all tests are checked once more for
    their fact group overflowing decimal(9,2).  Lines shuffle once, on their
    transaction: repeats, headers and fact groups all follow it.
    """
    sold = source.sold_lines.select(
        F.lit(R.SALES_KIND).alias("kind"), "tid", F.col("productid").alias("product_id"),
        F.lit(None).cast("string").alias("rental_type"), F.col("noofitems").alias("quantity"), "entered_at")
    rented = source.rented_lines.select(
        F.lit(R.RENTAL_KIND).alias("kind"), "tid", F.col("productid").alias("product_id"),
        F.col("rentaltype").alias("rental_type"), F.col("duration").alias("quantity"), "entered_at")
    is_sale = F.col("kind") == R.SALES_KIND
    lines = (R.dealt_by_transaction(sold.unionByName(rented)).dropDuplicates()
             .withColumn("product_type", F.when(is_sale, C.SALES_PRODUCT).otherwise(C.RENTAL_PRODUCT))
             .withColumn("revenue_type", F.when(is_sale, C.SALES)
                         .when(F.col("rental_type") == "D", C.RENTAL_DAILY)
                         .when(F.col("rental_type") == "W", C.RENTAL_WEEKLY)))
    customers = broadcast_if_bounded(star.current_customer,
                                     F.col("customer_id").alias("customerid"), "cust_key")
    stores = broadcast_if_bounded(star.store, F.col("store_id").alias("storeid"), "store_key")
    products = broadcast_if_bounded(star.current_product, "product_id", "product_type",
                                    "product_key", "sales_product_price",
                                    "rental_product_price_daily", "rental_product_price_weekly")
    # Headers look up their keys before they meet the lines, of which there are more.
    heads = (R.headers(source).join(customers, "customerid", "left").join(stores, "storeid", "left")
             .select("kind", "tid", F.lit(True).alias("__header"), "cust_key", "store_key",
                     C.calendar_key("tdate").alias("calendar_key")))
    joined = (lines.join(heads, ["kind", "tid"], "left")
              .join(products, ["product_id", "product_type"], "left")
              .withColumn("rev_amount", (F.col("quantity") * R.unit_price()).cast(C.LINE_AMOUNT)))
    reason = (F.when(F.col("__header").isNull(), "no_header")
              .when(F.col("revenue_type").isNull(), "bad_rental_type")
              .when(F.col("product_key").isNull(), "no_product")
              .when(F.col("rev_amount").isNull(), "null_amount")
              .when(F.col("cust_key").isNull(), "no_customer")
              .when(F.col("store_key").isNull(), "no_store")
              .when(F.col("calendar_key").isNull(), "no_date"))
    group = Window.partitionBy("kind", "tid", "revenue_type", "product_key")
    entering = F.sum(F.when(F.col("reason").isNull(), F.col("rev_amount"))).over(group)
    return (joined.withColumn("reason", reason).withColumn("__group_sum", entering)
            .withColumn("reason", F.coalesce("reason", F.when(~C.fits_decimal("__group_sum", 9, 2), "overflow")))
            .filter(F.col("reason").isNotNull())
            .select(F.when(is_sale, "sold_lines").otherwise("rented_lines").alias("source"), "tid",
                    "product_id", "rental_type", "quantity", "entered_at", "reason"))


def revenue_balance(source: Source, star: R.Star, fact: DataFrame) -> DataFrame:
    """Revenue totals and row counts of lines entering the fact, the fact and both marts."""
    keyed = R.keyed_lines(R.line_rows(source), R.headers(source), star)
    keyed = keyed.filter(F.col("rev_amount").isNotNull())
    fitting = R.group_fact(keyed).select(F.col("transaction_id").alias("tid"), "revenue_type",
                                         "product_key")
    entering = keyed.join(fitting, ["tid", "revenue_type", "product_key"], "left_semi")

    def layer(name: str, df: DataFrame, amount: str) -> DataFrame:
        return df.agg(F.sum(amount).cast("decimal(38,2)").alias("total"),
                      F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), "total", "row_count")

    return (layer("lines", entering, "rev_amount")
            .unionByName(layer("fact", fact, "rev_amount"))
            .unionByName(layer("category_aggregate", category_aggregate(fact, star),
                               "total_amount"))
            .unionByName(layer("snapshot", daily_store_snapshot(fact, star), "total_amount")))


# ------------------------------------------------------------ versioned dimensions

def check_join_cardinality(source: Source, star: R.Star) -> DataFrame:
    """Revenue lines that match no dimension row, or several, by natural key.

    Match counts are computed per distinct key (and per distinct product and
    date for the date-valid count) and joined back, so no line is ever
    compared with all versions of its member.
    """
    deduped = source.with_tables(sold_lines=source.sold_lines.dropDuplicates(),
                                 rented_lines=source.rented_lines.dropDuplicates())
    lines = R.revenue_lines(deduped).withColumn(
        "product_type", F.when(F.col("revenue_type") == C.SALES, C.SALES_PRODUCT)
        .otherwise(C.RENTAL_PRODUCT))
    customer_n = star.customer.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_matches"))
    product_n = star.product.groupBy("product_id", "product_type").agg(
        F.count(F.lit(1)).alias("product_matches"))
    store_n = star.store.groupBy("store_id").agg(F.count(F.lit(1)).alias("store_matches"))
    pairs = lines.select("product_id", "product_type", "calendar_date").distinct()
    versions = star.product.select("product_id", "product_type", "dv_from", "dv_until")
    on_date = (join_point_in_time(pairs, versions, ["product_id", "product_type"],
                                  "calendar_date", broadcast=is_bounded(star.product))
               .groupBy("product_id", "product_type", "calendar_date")
               .agg(F.count(F.lit(1)).alias("product_matches_on_date")))
    zero = F.lit(0).cast("long")
    out = (lines.join(broadcast_if_bounded(customer_n), "customer_id", "left")
           .join(broadcast_if_bounded(product_n), ["product_id", "product_type"], "left")
           .join(on_date, ["product_id", "product_type", "calendar_date"], "left")
           .join(broadcast_if_bounded(store_n), "store_id", "left")
           .select("tid", "revenue_type", "product_id",
                   F.coalesce("customer_matches", zero).alias("customer_matches"),
                   F.coalesce("product_matches", zero).alias("product_matches"),
                   F.coalesce("product_matches_on_date", zero).alias("product_matches_on_date"),
                   F.coalesce("store_matches", zero).alias("store_matches"),
                   F.when(C.calendar_key("calendar_date").isNotNull(), 1).otherwise(0)
                   .cast("long").alias("calendar_matches")))
    return out.filter((F.col("customer_matches") != 1) | (F.col("product_matches") != 1)
                      | (F.col("store_matches") != 1) | (F.col("calendar_matches") != 1))


def check_fact_amounts(fact: DataFrame, products: DataFrame, expected: DataFrame,
                       expected_products: DataFrame) -> DataFrame:
    """Fact rows whose amount differs from the expected fact, or that only one side has.

    Both sides are compared on (transaction, revenue type, product_id), the
    product ID being mapped back through each side's own product dimension.
    """
    def by_product(df: DataFrame, dim: DataFrame, amount: str) -> DataFrame:
        ids = broadcast_if_bounded(dim, "product_key", "product_id")
        return df.join(ids, "product_key", "inner").select(
            "transaction_id", "revenue_type", "product_id", F.col("rev_amount").alias(amount))

    joined = by_product(fact, products, "fact_amount").join(
        by_product(expected, expected_products, "expected_amount"),
        ["transaction_id", "revenue_type", "product_id"], "full_outer")
    return (joined.filter(~F.col("fact_amount").eqNullSafe(F.col("expected_amount")))
            .withColumn("difference",
                        (F.col("fact_amount") - F.col("expected_amount")).cast("decimal(10,2)")))


def reconcile_current(source: Source, product_history: DataFrame,
                      customer_history: DataFrame) -> DataFrame:
    """Current members against source rows; a non-zero difference flags lost or extra members."""
    def counted(dimension: str, measure: str, df: DataFrame, cond: F.Column) -> DataFrame:
        return df.agg(F.count_if(cond).alias("n")).select(
            F.lit(dimension).alias("dimension"), F.lit(measure).alias("measure"), "n")

    current = F.col("current_status") == C.CURRENT
    parts = [counted("product", "current_members", product_history, current),
             counted("product", "source_rows", source.products, F.lit(True)),
             counted("product", "source_rows", source.rental_products, F.lit(True)),
             counted("customer", "current_members", customer_history, current),
             counted("customer", "source_rows", source.customers, F.lit(True))]
    counts = reduce(DataFrame.unionByName, parts).groupBy("dimension").agg(
        F.sum(F.when(F.col("measure") == "current_members", F.col("n"))).alias("current_members"),
        F.sum(F.when(F.col("measure") == "source_rows", F.col("n"))).alias("source_rows"))
    return counts.withColumn("difference", F.col("current_members") - F.col("source_rows"))
