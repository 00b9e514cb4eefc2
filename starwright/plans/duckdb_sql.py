"""The star-schema results stated once more in plain SQL, for DuckDB.

Tests register every source table as a view under its own name and compare
these statements with the Spark plans row for row.  The SQL follows the
definitions directly (global ``row_number`` keys, ``COUNT(DISTINCT)``,
window rankings) without any of the Spark plans' scale devices, so the two
are independent statements of the same result.
"""

from __future__ import annotations

from ..functions.columns import CALENDAR_DAYS, CALENDAR_START

_START = f"DATE '{CALENDAR_START.isoformat()}'"

#: Dimensions, deduplicated lines and the revenue fact as common table expressions.
STAR_CTES = f"""
WITH
dim_calendar AS (
  SELECT (i + 1)::INTEGER AS calendar_key, ({_START} + i::INTEGER) AS full_date,
         month({_START} + i::INTEGER) AS calendar_month, year({_START} + i::INTEGER) AS calendar_year
  FROM range({CALENDAR_DAYS}) t(i)),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customerid) AS cust_key, customerid AS customer_id,
         customername AS customer_name, customerzip AS customer_zip
  FROM customers),
dim_store AS (
  SELECT row_number() OVER (ORDER BY s.storeid) AS store_key, s.storeid AS store_id,
         s.storezip AS store_zip, s.regionid AS region_id, r.regionname AS region_name
  FROM stores s JOIN regions r ON s.regionid = r.regionid),
product_sales AS (
  SELECT p.productid AS product_id, p.productname AS product_name, p.categoryid AS category_id,
         c.categoryname AS category_name, p.vendorid AS vendor_id, v.vendorname AS vendor_name,
         'SalesProduct' AS product_type, p.productprice AS sales_product_price,
         NULL::DECIMAL(7,2) AS rental_product_price_daily,
         NULL::DECIMAL(7,2) AS rental_product_price_weekly
  FROM products p JOIN product_vendors v ON p.vendorid = v.vendorid
  JOIN product_categories c ON p.categoryid = c.categoryid),
product_rental AS (
  SELECT p.productid AS product_id, p.productname AS product_name, p.categoryid AS category_id,
         c.categoryname AS category_name, p.vendorid AS vendor_id, v.vendorname AS vendor_name,
         'RentalProduct' AS product_type, NULL::DECIMAL(7,2) AS sales_product_price,
         p.productpricedaily AS rental_product_price_daily,
         p.productpriceweekly AS rental_product_price_weekly
  FROM rental_products p JOIN product_vendors v ON p.vendorid = v.vendorid
  JOIN product_categories c ON p.categoryid = c.categoryid),
dim_product AS (
  SELECT row_number() OVER (ORDER BY CASE product_type WHEN 'SalesProduct' THEN 0 ELSE 1 END,
                                     product_id) AS product_key, *
  FROM (SELECT * FROM product_sales UNION ALL SELECT * FROM product_rental) u),
dim_category AS (
  SELECT row_number() OVER (ORDER BY u.category_id) AS category_key, u.category_id,
         c.categoryname AS category_name
  FROM (SELECT DISTINCT category_id FROM dim_product) u
  JOIN product_categories c ON u.category_id = c.categoryid),
fact_lines AS (
  SELECT 'sales' AS kind, tid, productid AS product_id, 'SalesProduct' AS product_type,
         'sales' AS revenue_type, noofitems AS quantity
  FROM (SELECT DISTINCT * FROM sold_lines) s
  UNION ALL
  SELECT 'rental', tid, productid, 'RentalProduct',
         CASE WHEN rentaltype = 'D' THEN 'rentals, daily' ELSE 'rentals, weekly' END, duration
  FROM (SELECT DISTINCT * FROM rented_lines) r WHERE rentaltype IN ('D', 'W')),
fact_heads AS (
  SELECT 'sales' AS kind, tid, customerid, storeid, tdate FROM sales_transactions
  UNION ALL
  SELECT 'rental', tid, customerid, storeid, tdate FROM rental_transactions),
fact_keyed AS (
  SELECT l.tid, l.revenue_type, p.product_key, c.cust_key, s.store_key,
         (datediff('day', {_START}, h.tdate) + 1)::INTEGER AS calendar_key,
         l.quantity * CASE l.revenue_type WHEN 'sales' THEN p.sales_product_price
                                          WHEN 'rentals, daily' THEN p.rental_product_price_daily
                                          ELSE p.rental_product_price_weekly END AS amount
  FROM fact_lines l
  JOIN fact_heads h ON l.kind = h.kind AND l.tid = h.tid
  JOIN dim_customer c ON h.customerid = c.customer_id
  JOIN dim_store s ON h.storeid = s.store_id
  JOIN dim_product p ON l.product_id = p.product_id AND l.product_type = p.product_type
  WHERE h.tdate >= {_START} AND h.tdate < {_START} + {CALENDAR_DAYS}),
fact_grouped AS (
  SELECT tid AS transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key,
         sum(amount) AS rev_amount
  FROM fact_keyed WHERE amount IS NOT NULL
  GROUP BY tid, revenue_type, product_key, cust_key, store_key, calendar_key),
revenue_fact AS (
  SELECT transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key,
         TRY_CAST(rev_amount AS DECIMAL(9,2)) AS rev_amount
  FROM fact_grouped WHERE abs(rev_amount) < 10000000)
"""

#: Half-away-from-zero rounding of total / n to cents in exact integer arithmetic.
def _average(total: str, rows: str) -> str:
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return (f"(sign({cents}) * ((2 * abs({cents}) + {rows}) // (2 * {rows})) * 0.01)"
            f"::DECIMAL(13,2)")


DIM_CUSTOMER_SQL = STAR_CTES + """
SELECT cust_key, customer_id, customer_name, customer_zip, DATE '2013-01-01' AS dv_from,
       DATE '2040-01-01' AS dv_until, 'C' AS current_status FROM dim_customer"""

DIM_STORE_SQL = STAR_CTES + "SELECT * FROM dim_store"

DIM_PRODUCT_SALES_SQL = STAR_CTES + "SELECT * FROM product_sales"

DIM_PRODUCT_RENTAL_SQL = STAR_CTES + "SELECT * FROM product_rental"

DIM_PRODUCT_SQL = STAR_CTES + """
SELECT *, DATE '2013-01-01' AS dv_from, DATE '2040-01-01' AS dv_until, 'C' AS current_status
FROM dim_product"""

DIM_CATEGORY_SQL = STAR_CTES + "SELECT * FROM dim_category"

_LINES = """
SELECT ({qty} * p.{price})::DECIMAL(18,2) AS rev_amount, l.tid, {rtype} AS revenue_type,
       h.customerid AS customer_id, h.storeid AS store_id, l.productid AS product_id,
       h.tdate AS calendar_date
FROM {lines} l JOIN {heads} h ON l.tid = h.tid JOIN {products} p ON l.productid = p.productid
{where}"""

LINES_SALES_SQL = _LINES.format(qty="l.noofitems", price="productprice", rtype="'sales'",
                                lines="sold_lines", heads="sales_transactions",
                                products="products", where="")

LINES_RENTAL_DAILY_SQL = _LINES.format(qty="l.duration", price="productpricedaily",
                                       rtype="'rentals, daily'", lines="rented_lines",
                                       heads="rental_transactions", products="rental_products",
                                       where="WHERE l.rentaltype = 'D'")

LINES_RENTAL_WEEKLY_SQL = _LINES.format(qty="l.duration", price="productpriceweekly",
                                        rtype="'rentals, weekly'", lines="rented_lines",
                                        heads="rental_transactions", products="rental_products",
                                        where="WHERE l.rentaltype = 'W'")

REVENUE_LINES_SQL = (LINES_SALES_SQL + "\nUNION ALL\n" + LINES_RENTAL_DAILY_SQL
                     + "\nUNION ALL\n" + LINES_RENTAL_WEEKLY_SQL)

REVENUE_FACT_SQL = STAR_CTES + "SELECT * FROM revenue_fact"

FACT_SALES_SQL = STAR_CTES + "SELECT * FROM revenue_fact WHERE revenue_type = 'sales'"

FACT_RENTAL_SQL = STAR_CTES + "SELECT * FROM revenue_fact WHERE revenue_type <> 'sales'"

CATEGORY_AGGREGATE_SQL = STAR_CTES + """
SELECT f.cust_key, f.calendar_key, f.store_key, c.category_key,
       sum(f.rev_amount)::DECIMAL(19,2) AS total_amount
FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_category c ON p.category_id = c.category_id
GROUP BY f.cust_key, f.calendar_key, f.store_key, c.category_key"""

SNAPSHOT_BASE_SQL = STAR_CTES + f"""
SELECT store_key, calendar_key, sum(rev_amount)::DECIMAL(19,2) AS total_amount,
       count(DISTINCT transaction_id) AS total_transactions,
       {_average('sum(rev_amount)', 'count(*)')} AS average_revenue
FROM revenue_fact GROUP BY store_key, calendar_key"""

CATEGORY_REVENUE_SQL = STAR_CTES + """
SELECT f.store_key, f.calendar_key, sum(f.rev_amount)::DECIMAL(19,2) AS category_revenue
FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
WHERE p.category_name = 'Footwear' GROUP BY f.store_key, f.calendar_key"""

HIGH_VALUE_TRANSACTIONS_SQL = STAR_CTES + """
SELECT store_key, calendar_key, count(DISTINCT transaction_id) AS hv_transactions
FROM revenue_fact WHERE rev_amount > 100 GROUP BY store_key, calendar_key"""

_LOCAL = "coalesce(left(s.store_zip, 2) = left(c.customer_zip, 2), false)"

LOCAL_REVENUE_SQL = STAR_CTES + f"""
SELECT f.store_key, f.calendar_key, s.store_zip, sum(f.rev_amount)::DECIMAL(19,2) AS local_revenue
FROM revenue_fact f JOIN dim_store s ON f.store_key = s.store_key
JOIN dim_customer c ON f.cust_key = c.cust_key
WHERE {_LOCAL} GROUP BY f.store_key, f.calendar_key, s.store_zip"""

DAILY_STORE_SNAPSHOT_SQL = STAR_CTES + f""",
base AS (
  SELECT store_key, calendar_key, sum(rev_amount)::DECIMAL(19,2) AS total_amount,
         count(DISTINCT transaction_id) AS total_transactions,
         {_average('sum(rev_amount)', 'count(*)')} AS average_revenue
  FROM revenue_fact GROUP BY store_key, calendar_key),
fw AS (
  SELECT f.store_key, f.calendar_key, sum(f.rev_amount) AS v
  FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
  WHERE p.category_name = 'Footwear' GROUP BY f.store_key, f.calendar_key),
hv AS (
  SELECT store_key, calendar_key, count(DISTINCT transaction_id) AS v
  FROM revenue_fact WHERE rev_amount > 100 GROUP BY store_key, calendar_key),
loc AS (
  SELECT f.store_key, f.calendar_key, sum(f.rev_amount) AS v
  FROM revenue_fact f JOIN dim_store s ON f.store_key = s.store_key
  JOIN dim_customer c ON f.cust_key = c.cust_key
  WHERE {_LOCAL} GROUP BY f.store_key, f.calendar_key)
SELECT b.store_key, b.calendar_key, b.total_amount, b.total_transactions, b.average_revenue,
       coalesce(fw.v, 0)::DECIMAL(19,2) AS total_footwear_revenue,
       coalesce(hv.v, 0) AS number_of_hv_trans,
       coalesce(loc.v, 0)::DECIMAL(19,2) AS total_local_revenue
FROM base b
LEFT JOIN fw ON b.store_key = fw.store_key AND b.calendar_key = fw.calendar_key
LEFT JOIN hv ON b.store_key = hv.store_key AND b.calendar_key = hv.calendar_key
LEFT JOIN loc ON b.store_key = loc.store_key AND b.calendar_key = loc.calendar_key"""

_FACT_MONTH = """
  FROM revenue_fact f JOIN dim_store s ON f.store_key = s.store_key
  JOIN dim_calendar cal ON f.calendar_key = cal.calendar_key"""

MONTHLY_REGION_REVENUE_SQL = STAR_CTES + f"""
SELECT s.region_id, cal.calendar_year, cal.calendar_month, f.revenue_type,
       sum(f.rev_amount)::DECIMAL(19,2) AS revenue,
       count(DISTINCT f.transaction_id) AS transactions, count(*) AS fact_rows
{_FACT_MONTH}
GROUP BY s.region_id, cal.calendar_year, cal.calendar_month, f.revenue_type"""

MONTHLY_CATEGORY_REVENUE_SQL = STAR_CTES + """,
m AS (
  SELECT p.category_id, p.category_name, cal.calendar_year, cal.calendar_month,
         sum(f.rev_amount)::DECIMAL(19,2) AS revenue
  FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_calendar cal ON f.calendar_key = cal.calendar_key
  GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER w <> 0
               THEN revenue::DOUBLE / (sum(revenue) OVER w)::DOUBLE END AS month_share
FROM m WINDOW w AS (PARTITION BY calendar_year, calendar_month)"""

STORE_REVENUE_RANK_SQL = STAR_CTES + f""",
m AS (
  SELECT s.region_id, cal.calendar_year, cal.calendar_month, s.store_id,
         sum(f.rev_amount)::DECIMAL(19,2) AS revenue
  {_FACT_MONTH}
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region_id, calendar_year, calendar_month
                               ORDER BY revenue DESC, store_id) AS rank FROM m)
SELECT region_id, calendar_year, calendar_month, rank::INTEGER AS rank, store_id, revenue
FROM r WHERE rank <= 5"""

TOP_PRODUCTS_BY_CATEGORY_SQL = STAR_CTES + """,
m AS (
  SELECT p.category_id, p.product_id, p.product_type, sum(f.rev_amount)::DECIMAL(19,2) AS revenue
  FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id
                               ORDER BY revenue DESC, product_id, product_type) AS rank FROM m)
SELECT category_id, rank::INTEGER AS rank, product_id, product_type, revenue FROM r
WHERE rank <= 10"""

CUSTOMER_VALUE_SQL = STAR_CTES + f"""
SELECT c.customer_id, min(cal.full_date) AS first_date, max(cal.full_date) AS last_date,
       count(DISTINCT f.transaction_id) AS transactions, count(DISTINCT s.store_id) AS stores,
       sum(f.rev_amount)::DECIMAL(19,2) AS revenue
{_FACT_MONTH}
JOIN dim_customer c ON f.cust_key = c.cust_key
GROUP BY c.customer_id"""

RENTAL_MIX_SQL = STAR_CTES + f"""
SELECT s.store_id, cal.calendar_year, cal.calendar_month,
       coalesce(sum(CASE WHEN f.revenue_type = 'rentals, daily' THEN f.rev_amount END), 0)
         ::DECIMAL(19,2) AS daily_revenue,
       coalesce(sum(CASE WHEN f.revenue_type = 'rentals, weekly' THEN f.rev_amount END), 0)
         ::DECIMAL(19,2) AS weekly_revenue,
       count(DISTINCT f.transaction_id) AS rental_transactions
{_FACT_MONTH}
WHERE f.revenue_type IN ('rentals, daily', 'rentals, weekly')
GROUP BY ALL"""

LOCAL_SHARE_MONTHLY_SQL = STAR_CTES + f""",
m AS (
  SELECT s.store_id, cal.calendar_year, cal.calendar_month,
         sum(f.rev_amount)::DECIMAL(19,2) AS revenue,
         coalesce(sum(CASE WHEN {_LOCAL} THEN f.rev_amount END), 0)::DECIMAL(19,2) AS local_revenue
  {_FACT_MONTH}
  JOIN dim_customer c ON f.cust_key = c.cust_key
  GROUP BY ALL)
SELECT *, CASE WHEN revenue <> 0 THEN local_revenue::DOUBLE / revenue::DOUBLE END AS local_share
FROM m"""

TRANSACTION_TOTALS_SQL = STAR_CTES + """
SELECT CASE WHEN revenue_type = 'sales' THEN 'sales' ELSE 'rental' END AS kind, transaction_id,
       store_key, calendar_key, cust_key, sum(rev_amount)::DECIMAL(19,2) AS total,
       count(*) AS fact_rows, sum(rev_amount) > 100 AS high_value
FROM revenue_fact GROUP BY ALL"""

REVENUE_ROLLUP_SQL = STAR_CTES + f""",
m AS (
  SELECT s.region_id, s.store_id, cal.calendar_year, cal.calendar_month, f.rev_amount
  {_FACT_MONTH})
SELECT CASE grouping(region_id, store_id, calendar_year, calendar_month)
         WHEN 0 THEN 'store_month' WHEN 4 THEN 'region_month' WHEN 5 THEN 'region_year'
         WHEN 13 THEN 'year' ELSE 'all' END AS level,
       region_id, store_id, calendar_year, calendar_month,
       sum(rev_amount)::DECIMAL(19,2) AS revenue
FROM m
GROUP BY GROUPING SETS ((region_id, store_id, calendar_year, calendar_month),
                        (region_id, calendar_year, calendar_month),
                        (region_id, calendar_year), (calendar_year), ())"""

VENDOR_REVENUE_SQL = STAR_CTES + """
SELECT p.vendor_id, p.vendor_name, cal.calendar_year, sum(f.rev_amount)::DECIMAL(19,2) AS revenue,
       count(DISTINCT p.product_id || '|' || p.product_type) AS products
FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_calendar cal ON f.calendar_key = cal.calendar_key
GROUP BY ALL"""

DIM_CALENDAR_SQL = STAR_CTES + """
SELECT * FROM dim_calendar"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_CTES + """,
basket AS (SELECT DISTINCT f.transaction_id, p.product_id
           FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
           WHERE f.revenue_type = 'sales'),
single AS (SELECT product_id, count(*) AS baskets FROM basket GROUP BY ALL),
pair AS (SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS transactions
         FROM basket a JOIN basket b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
         GROUP BY ALL)
SELECT product_id_a, product_id_b, transactions,
       transactions * (SELECT count(DISTINCT transaction_id) FROM basket)::DOUBLE
         / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pair JOIN single a ON a.product_id = product_id_a JOIN single b ON b.product_id = product_id_b"""

CUSTOMER_COHORTS_SQL = STAR_CTES + """,
dated AS (SELECT f.cust_key, f.rev_amount, date_trunc('month', cal.full_date)::DATE AS month
          FROM revenue_fact f JOIN dim_calendar cal ON f.calendar_key = cal.calendar_key),
firsts AS (SELECT cust_key, min(month) AS cohort_month FROM dated GROUP BY cust_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_customers,
       count(DISTINCT cust_key) AS active_customers, sum(rev_amount)::DECIMAL(19,2) AS revenue
FROM dated JOIN firsts USING (cust_key) JOIN sizes USING (cohort_month) GROUP BY ALL"""

STORE_FEED_GAPS_SQL = STAR_CTES + """,
seen AS (SELECT DISTINCT s.store_id, cal.full_date AS day FROM revenue_fact f
         JOIN dim_store s ON f.store_key = s.store_key
         JOIN dim_calendar cal ON f.calendar_key = cal.calendar_key),
missing AS (
  SELECT b.store_id, cal.full_date AS day
  FROM (SELECT store_id, min(day) AS opened FROM seen GROUP BY store_id) b
  JOIN dim_calendar cal ON cal.full_date BETWEEN b.opened AND (SELECT max(day) FROM seen)
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.store_id = b.store_id AND s.day = cal.full_date)),
islands AS (SELECT *, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INT AS island FROM missing)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       max(day) = (SELECT max(day) FROM seen) AS ongoing
FROM islands GROUP BY store_id, island"""

# ------------------------------------------------------------ source checks

CHECK_LINE_KEYS_SQL = """
SELECT 'sold_lines' AS source, tid, productid AS product_id, NULL::VARCHAR AS rental_type,
       count(*) AS row_count, count(DISTINCT {'q': noofitems, 'e': entered_at}) AS distinct_rows
FROM sold_lines GROUP BY tid, productid HAVING count(*) > 1
UNION ALL
SELECT 'rented_lines', tid, productid, rentaltype, count(*),
       count(DISTINCT {'d': duration, 'e': entered_at})
FROM rented_lines GROUP BY tid, productid, rentaltype HAVING count(*) > 1"""


def _orphans(table: str, column: str, ref_table: str, ref_column: str) -> str:
    return (f"SELECT '{table}.{column}' AS relation, c.{column} AS value, count(*) AS row_count "
            f"FROM {table} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ref_table} r WHERE r.{ref_column} = c.{column}) "
            f"GROUP BY c.{column}")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join([
    _orphans("sold_lines", "tid", "sales_transactions", "tid"),
    _orphans("sold_lines", "productid", "products", "productid"),
    _orphans("rented_lines", "tid", "rental_transactions", "tid"),
    _orphans("rented_lines", "productid", "rental_products", "productid"),
    _orphans("sales_transactions", "customerid", "customers", "customerid"),
    _orphans("sales_transactions", "storeid", "stores", "storeid"),
    _orphans("rental_transactions", "customerid", "customers", "customerid"),
    _orphans("rental_transactions", "storeid", "stores", "storeid"),
    _orphans("stores", "regionid", "regions", "regionid"),
    _orphans("products", "vendorid", "product_vendors", "vendorid"),
    _orphans("products", "categoryid", "product_categories", "categoryid"),
    _orphans("rental_products", "vendorid", "product_vendors", "vendorid"),
    _orphans("rental_products", "categoryid", "product_categories", "categoryid"),
])

#: Source columns per table, in declared order.
_COLUMNS = {
    "regions": ["regionid", "regionname"],
    "stores": ["storeid", "storezip", "regionid", "created_at"],
    "product_vendors": ["vendorid", "vendorname"],
    "product_categories": ["categoryid", "categoryname"],
    "customers": ["customerid", "customername", "customerzip", "created_at"],
    "products": ["productid", "productname", "productprice", "vendorid", "categoryid",
                 "created_at"],
    "rental_products": ["productid", "productname", "vendorid", "categoryid", "productpricedaily",
                        "productpriceweekly", "created_at"],
    "sales_transactions": ["tid", "customerid", "storeid", "tdate", "entered_at"],
    "sold_lines": ["productid", "tid", "noofitems", "entered_at"],
    "rental_transactions": ["tid", "customerid", "storeid", "tdate", "entered_at"],
    "rented_lines": ["productid", "tid", "rentaltype", "duration", "entered_at"],
}


def _rule_checks() -> str:
    parts = []
    widths = {"customername": 15, "productname": 25, "vendorname": 25, "categoryname": 25,
              "regionname": 25}
    for table, cols in _COLUMNS.items():
        for col in cols:
            if col not in ("productprice", "productpricedaily", "productpriceweekly"):
                parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                             f"'not_null' AS rule, count(*) AS violations FROM {table} "
                             f"WHERE {col} IS NULL")
            if col in widths:
                parts.append(f"SELECT '{table}', '{col}', 'max_length', count(*) FROM {table} "
                             f"WHERE length({col}) > {widths[col]}")
            if col in ("customerzip", "storezip"):
                parts.append(f"SELECT '{table}', '{col}', 'length', count(*) FROM {table} "
                             f"WHERE length({col}) <> 5")
    return ("SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE violations > 0")


COLUMN_RULE_VIOLATIONS_SQL = _rule_checks()

CHECK_HEADERS_LINES_SQL = """
SELECT 'sales' AS kind, h.tid, 'header_without_lines' AS problem, 0::BIGINT AS line_rows
FROM sales_transactions h WHERE NOT EXISTS (SELECT 1 FROM sold_lines l WHERE l.tid = h.tid)
UNION ALL
SELECT 'sales', l.tid, 'lines_without_header', count(*) FROM sold_lines l
WHERE NOT EXISTS (SELECT 1 FROM sales_transactions h WHERE h.tid = l.tid) GROUP BY l.tid
UNION ALL
SELECT 'rental', h.tid, 'header_without_lines', 0 FROM rental_transactions h
WHERE NOT EXISTS (SELECT 1 FROM rented_lines l WHERE l.tid = h.tid)
UNION ALL
SELECT 'rental', l.tid, 'lines_without_header', count(*) FROM rented_lines l
WHERE NOT EXISTS (SELECT 1 FROM rental_transactions h WHERE h.tid = l.tid) GROUP BY l.tid"""

LATE_LINE_PROFILE_SQL = """
WITH rows AS (
  SELECT 'sold_lines' AS source, datediff('day', h.tdate, l.entered_at::DATE) AS lag_days,
         h.entered_at::DATE > h.tdate AS header_late
  FROM (SELECT DISTINCT * FROM sold_lines) l JOIN sales_transactions h ON l.tid = h.tid
  WHERE h.tdate IS NOT NULL
  UNION ALL
  SELECT 'rented_lines', datediff('day', h.tdate, l.entered_at::DATE), h.entered_at::DATE > h.tdate
  FROM (SELECT DISTINCT * FROM rented_lines) l JOIN rental_transactions h ON l.tid = h.tid
  WHERE h.tdate IS NOT NULL)
SELECT source, lag_days::INTEGER AS lag_days, count(*) AS line_rows,
       count(*) FILTER (WHERE header_late) AS header_late_rows
FROM rows GROUP BY source, lag_days"""

CUSTOMER_NAME_COLLISIONS_SQL = """
SELECT name_key, count(*) AS customers, list_sort(list(customerid)) AS customer_ids
FROM (SELECT strip_accents(lower(trim(customername))) AS name_key, customerid FROM customers
      WHERE customername IS NOT NULL)
GROUP BY name_key HAVING count(*) >= 2"""

MISSING_TRANSACTIONS_SQL = STAR_CTES + """
SELECT 'sales' AS kind, h.tid, h.customerid AS customer_id, h.storeid AS store_id, h.tdate
FROM sales_transactions h WHERE NOT EXISTS (
  SELECT 1 FROM revenue_fact f WHERE f.transaction_id = h.tid AND f.revenue_type = 'sales')
UNION ALL
SELECT 'rental', h.tid, h.customerid, h.storeid, h.tdate
FROM rental_transactions h WHERE NOT EXISTS (
  SELECT 1 FROM revenue_fact f WHERE f.transaction_id = h.tid AND f.revenue_type <> 'sales')"""

QUARANTINE_LINES_SQL = STAR_CTES + f""",
all_lines AS (
  SELECT 'sold_lines' AS source, 'sales' AS kind, tid, productid AS product_id,
         NULL::VARCHAR AS rental_type, noofitems AS quantity, entered_at,
         'SalesProduct' AS product_type, 'sales' AS revenue_type
  FROM (SELECT DISTINCT * FROM sold_lines) s
  UNION ALL
  SELECT 'rented_lines', 'rental', tid, productid, rentaltype, duration, entered_at,
         'RentalProduct',
         CASE rentaltype WHEN 'D' THEN 'rentals, daily' WHEN 'W' THEN 'rentals, weekly' END
  FROM (SELECT DISTINCT * FROM rented_lines) r),
checked AS (
  SELECT l.*, h.tid IS NOT NULL AS has_header, p.product_key, c.cust_key, s.store_key,
         h.tdate,
         l.quantity * CASE l.revenue_type WHEN 'sales' THEN p.sales_product_price
                                          WHEN 'rentals, daily' THEN p.rental_product_price_daily
                                          ELSE p.rental_product_price_weekly END AS amount
  FROM all_lines l
  LEFT JOIN fact_heads h ON l.kind = h.kind AND l.tid = h.tid
  LEFT JOIN dim_product p ON l.product_id = p.product_id AND l.product_type = p.product_type
  LEFT JOIN dim_customer c ON h.customerid = c.customer_id
  LEFT JOIN dim_store s ON h.storeid = s.store_id),
reasoned AS (
  SELECT *, CASE WHEN NOT has_header THEN 'no_header'
                 WHEN revenue_type IS NULL THEN 'bad_rental_type'
                 WHEN product_key IS NULL THEN 'no_product'
                 WHEN amount IS NULL THEN 'null_amount'
                 WHEN cust_key IS NULL THEN 'no_customer'
                 WHEN store_key IS NULL THEN 'no_store'
                 WHEN tdate IS NULL OR tdate < {_START} OR tdate >= {_START} + {CALENDAR_DAYS}
                   THEN 'no_date' END AS reason
  FROM checked),
sums AS (
  SELECT tid, revenue_type, product_key, sum(amount) AS s FROM reasoned WHERE reason IS NULL
  GROUP BY ALL)
SELECT source, tid, product_id, rental_type, quantity, entered_at, reason FROM reasoned
WHERE reason IS NOT NULL
UNION ALL
SELECT r.source, r.tid, r.product_id, r.rental_type, r.quantity, r.entered_at, 'overflow'
FROM reasoned r JOIN sums g ON r.tid = g.tid AND r.revenue_type = g.revenue_type
  AND r.product_key = g.product_key
WHERE r.reason IS NULL AND abs(g.s) >= 10000000"""

REVENUE_BALANCE_SQL = STAR_CTES + f""",
entering AS (
  SELECT k.amount FROM fact_keyed k JOIN fact_grouped g
    ON k.tid = g.transaction_id AND k.revenue_type = g.revenue_type
   AND k.product_key = g.product_key
  WHERE k.amount IS NOT NULL AND abs(g.rev_amount) < 10000000),
snap AS (
  SELECT store_key, calendar_key, sum(rev_amount) AS total_amount FROM revenue_fact
  GROUP BY ALL),
agg AS (
  SELECT f.cust_key, f.calendar_key, f.store_key, c.category_key, sum(f.rev_amount) AS total_amount
  FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_category c ON p.category_id = c.category_id GROUP BY ALL)
SELECT 'lines' AS layer, sum(amount)::DECIMAL(38,2) AS total, count(*) AS row_count FROM entering
UNION ALL SELECT 'fact', sum(rev_amount)::DECIMAL(38,2), count(*) FROM revenue_fact
UNION ALL SELECT 'category_aggregate', sum(total_amount)::DECIMAL(38,2), count(*) FROM agg
UNION ALL SELECT 'snapshot', sum(total_amount)::DECIMAL(38,2), count(*) FROM snap"""

# ------------------------------------------------------------ streams end where the batch jobs end

STREAM_REFRESH_SQL = REVENUE_FACT_SQL

STREAM_DAILY_SNAPSHOT_SQL = DAILY_STORE_SNAPSHOT_SQL

STREAM_DEDUP_LINES_SQL = """
SELECT DISTINCT 'sold_lines' AS source, tid, productid AS product_id, noofitems,
       NULL::VARCHAR AS rental_type, NULL::INTEGER AS duration, entered_at FROM sold_lines
UNION ALL
SELECT DISTINCT 'rented_lines', tid, productid, NULL::INTEGER, rentaltype, duration, entered_at
FROM rented_lines"""

STREAM_LATE_LINES_SQL = """
SELECT 'sold_lines' AS source, l.tid, l.productid AS product_id, l.entered_at, h.tdate,
       datediff('day', h.tdate, l.entered_at::DATE)::INTEGER AS lag_days
FROM (SELECT DISTINCT * FROM sold_lines) l JOIN sales_transactions h ON l.tid = h.tid
WHERE h.tdate IS NOT NULL AND l.entered_at::DATE > h.tdate
UNION ALL
SELECT 'rented_lines', l.tid, l.productid, l.entered_at, h.tdate,
       datediff('day', h.tdate, l.entered_at::DATE)::INTEGER
FROM (SELECT DISTINCT * FROM rented_lines) l JOIN rental_transactions h ON l.tid = h.tid
WHERE h.tdate IS NOT NULL AND l.entered_at::DATE > h.tdate"""

# ------------------------------------------------------------ the change feed

#: Distinct valid changes: member exists, attribute belongs to its table, value fits.
VALID_CHANGES_CTES = """
WITH
attrs(entity, attribute, kind) AS (VALUES
  ('product', 'productname', 'text'), ('product', 'productprice', 'price'),
  ('product', 'vendorid', 'vendor'), ('product', 'categoryid', 'category'),
  ('rental_product', 'productname', 'text'), ('rental_product', 'vendorid', 'vendor'),
  ('rental_product', 'categoryid', 'category'),
  ('rental_product', 'productpricedaily', 'price'),
  ('rental_product', 'productpriceweekly', 'price'),
  ('customer', 'customername', 'text'), ('customer', 'customerzip', 'text'),
  ('store', 'storezip', 'text'), ('store', 'regionid', 'region'),
  ('product', 'productid', 'text'), ('product', 'created_at', 'text'),
  ('rental_product', 'productid', 'text'), ('rental_product', 'created_at', 'text'),
  ('customer', 'customerid', 'text'), ('customer', 'created_at', 'text'),
  ('store', 'storeid', 'text'), ('store', 'created_at', 'text')),
members AS (
  SELECT 'product' AS entity, productid AS member_id FROM products
  UNION ALL SELECT 'rental_product', productid FROM rental_products
  UNION ALL SELECT 'customer', customerid FROM customers
  UNION ALL SELECT 'store', storeid FROM stores),
refs AS (
  SELECT 'vendor' AS kind, vendorid AS v FROM product_vendors
  UNION ALL SELECT 'category', categoryid FROM product_categories
  UNION ALL SELECT 'region', regionid FROM regions),
changes AS (SELECT DISTINCT ON (change_id) * FROM member_changes),
valid_changes AS (
  SELECT c.change_id, c.entity, c.member_id, c.attribute, c.changed_at,
         CASE WHEN a.kind = 'price' THEN CAST(CAST(trim(c.new_value) AS DECIMAL(20,2))
                                             AS DECIMAL(7,2))::VARCHAR
              ELSE c.new_value END AS value
  FROM changes c JOIN attrs a ON c.entity = a.entity AND c.attribute = a.attribute
  WHERE EXISTS (SELECT 1 FROM members m WHERE m.entity = c.entity AND m.member_id = c.member_id)
    AND (a.kind <> 'price' OR c.new_value IS NULL OR (
         regexp_full_match(trim(c.new_value), '[+-]?([0-9]+(\\.[0-9]{0,2})?|\\.[0-9]{1,2})')
         AND abs(TRY_CAST(trim(c.new_value) AS DECIMAL(20,2))) < 100000))
    AND (a.kind NOT IN ('vendor', 'category', 'region')
         OR EXISTS (SELECT 1 FROM refs r WHERE r.kind = a.kind AND r.v = c.new_value))),
winners AS (
  SELECT entity, member_id, attribute,
         arg_max(value, (changed_at, change_id)) AS value,
         max(changed_at) AS changed_at,
         arg_max(change_id, (changed_at, change_id)) AS change_id
  FROM valid_changes GROUP BY entity, member_id, attribute)"""

APPLY_MEMBER_CHANGES_SQL = VALID_CHANGES_CTES + """
SELECT entity, member_id, attribute, value, changed_at, change_id FROM winners"""

SCD2_DETECT_SQL = STAR_CTES.replace("WITH\n", VALID_CHANGES_CTES.strip() + ",\n", 1) + """,
now AS (
  SELECT p.productid AS product_id,
         n.value AS product_name_w, n.member_id IS NOT NULL AS has_n,
         pr.member_id IS NOT NULL AS has_p, pr.value AS price_v, v.member_id IS NOT NULL AS has_v,
         v.value AS vendor_v, c.member_id IS NOT NULL AS has_c, c.value AS category_v,
         p.productname, p.productprice, p.vendorid, p.categoryid
  FROM products p
  LEFT JOIN winners n ON n.entity = 'product' AND n.member_id = p.productid
    AND n.attribute = 'productname'
  LEFT JOIN winners pr ON pr.entity = 'product' AND pr.member_id = p.productid
    AND pr.attribute = 'productprice'
  LEFT JOIN winners v ON v.entity = 'product' AND v.member_id = p.productid
    AND v.attribute = 'vendorid'
  LEFT JOIN winners c ON c.entity = 'product' AND c.member_id = p.productid
    AND c.attribute = 'categoryid'),
state AS (
  SELECT product_id,
         CASE WHEN has_n THEN product_name_w ELSE productname END AS product_name,
         CASE WHEN has_p THEN price_v::DECIMAL(7,2) ELSE productprice END AS sales_product_price,
         CASE WHEN has_v THEN vendor_v ELSE vendorid END AS vendor_id,
         CASE WHEN has_c THEN category_v ELSE categoryid END AS category_id
  FROM now),
named AS (
  SELECT s.* FROM state s
  WHERE EXISTS (SELECT 1 FROM product_vendors v WHERE v.vendorid = s.vendor_id)
    AND EXISTS (SELECT 1 FROM product_categories c WHERE c.categoryid = s.category_id)),
diffs AS (
  SELECT n.product_id,
         list_sort(list_filter([
           CASE WHEN n.product_name IS DISTINCT FROM d.product_name THEN 'product_name' END,
           CASE WHEN n.sales_product_price IS DISTINCT FROM d.sales_product_price
                THEN 'sales_product_price' END,
           CASE WHEN n.vendor_id IS DISTINCT FROM d.vendor_id THEN 'vendor_id' END],
           lambda x: x IS NOT NULL)) AS changed_columns
  FROM named n JOIN dim_product d ON d.product_id = n.product_id
   AND d.product_type = 'SalesProduct')
SELECT product_id, changed_columns FROM diffs WHERE len(changed_columns) > 0"""

RECONCILE_CURRENT_SQL = STAR_CTES + """
SELECT 'product' AS dimension, (SELECT count(*) FROM dim_product) AS current_members,
       (SELECT count(*) FROM products) + (SELECT count(*) FROM rental_products) AS source_rows,
       (SELECT count(*) FROM dim_product)
         - (SELECT count(*) FROM products) - (SELECT count(*) FROM rental_products) AS difference
UNION ALL
SELECT 'customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM customers),
       (SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM customers)"""

MEMBER_CHANGE_QUARANTINE_SQL = VALID_CHANGES_CTES + """
SELECT c.change_id, c.entity, c.member_id, c.attribute, c.new_value, c.changed_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.entity = c.entity
                             AND m.member_id = c.member_id) THEN 'unknown_member'
            WHEN a.kind IS NULL THEN 'unknown_attribute'
            WHEN a.kind = 'price' THEN 'bad_price'
            ELSE 'unknown_reference' END AS reason
FROM changes c LEFT JOIN attrs a ON c.entity = a.entity AND c.attribute = a.attribute
WHERE c.change_id NOT IN (SELECT change_id FROM valid_changes)"""

# ------------------------------------------------------------ single Type 2 runs

_RUN_DAY = "run_day AS (SELECT max(changed_at)::DATE AS day FROM member_changes)"

SCD2_CUSTOMERS_SQL = VALID_CHANGES_CTES + f""",
{_RUN_DAY},
dim AS (
  SELECT row_number() OVER (ORDER BY customerid) AS cust_key, customerid AS customer_id,
         customername AS customer_name, customerzip AS customer_zip FROM customers),
state AS (
  SELECT c.customerid AS customer_id,
         CASE WHEN n.member_id IS NOT NULL THEN n.value ELSE c.customername END AS customer_name,
         CASE WHEN z.member_id IS NOT NULL THEN z.value ELSE c.customerzip END AS customer_zip
  FROM customers c
  LEFT JOIN winners n ON n.entity = 'customer' AND n.member_id = c.customerid
    AND n.attribute = 'customername'
  LEFT JOIN winners z ON z.entity = 'customer' AND z.member_id = c.customerid
    AND z.attribute = 'customerzip'),
changed AS (
  SELECT s.* FROM state s JOIN dim d ON d.customer_id = s.customer_id
  WHERE s.customer_name IS DISTINCT FROM d.customer_name
     OR s.customer_zip IS DISTINCT FROM d.customer_zip)
SELECT d.cust_key, d.customer_id, d.customer_name, d.customer_zip, DATE '2013-01-01' AS dv_from,
       CASE WHEN c.customer_id IS NULL THEN DATE '2040-01-01'
            ELSE (SELECT day FROM run_day) - 1 END AS dv_until,
       CASE WHEN c.customer_id IS NULL THEN 'C' ELSE 'N' END AS current_status
FROM dim d LEFT JOIN changed c ON c.customer_id = d.customer_id
UNION ALL
SELECT (SELECT max(cust_key) FROM dim) + row_number() OVER (ORDER BY customer_id),
       customer_id, customer_name, customer_zip, (SELECT day FROM run_day), DATE '2040-01-01', 'C'
FROM changed"""

SCD2_PRODUCTS_SQL = (VALID_CHANGES_CTES + ",\n" + _RUN_DAY + ",\n"
                     + STAR_CTES.replace("WITH\n", "", 1).strip() + """,
state AS (
  SELECT p.productid AS product_id,
         CASE WHEN n.member_id IS NOT NULL THEN n.value ELSE p.productname END AS product_name,
         CASE WHEN pr.member_id IS NOT NULL THEN pr.value::DECIMAL(7,2)
              ELSE p.productprice END AS sales_product_price,
         CASE WHEN v.member_id IS NOT NULL THEN v.value ELSE p.vendorid END AS vendor_id,
         CASE WHEN c.member_id IS NOT NULL THEN c.value ELSE p.categoryid END AS category_id
  FROM products p
  LEFT JOIN winners n ON n.entity = 'product' AND n.member_id = p.productid
    AND n.attribute = 'productname'
  LEFT JOIN winners pr ON pr.entity = 'product' AND pr.member_id = p.productid
    AND pr.attribute = 'productprice'
  LEFT JOIN winners v ON v.entity = 'product' AND v.member_id = p.productid
    AND v.attribute = 'vendorid'
  LEFT JOIN winners c ON c.entity = 'product' AND c.member_id = p.productid
    AND c.attribute = 'categoryid'),
changed AS (
  SELECT s.product_id, s.product_name, s.category_id, cat.categoryname AS category_name,
         s.vendor_id, ven.vendorname AS vendor_name, s.sales_product_price
  FROM state s
  JOIN dim_product d ON d.product_id = s.product_id AND d.product_type = 'SalesProduct'
  JOIN product_vendors ven ON ven.vendorid = s.vendor_id
  JOIN product_categories cat ON cat.categoryid = s.category_id
  WHERE s.product_name IS DISTINCT FROM d.product_name
     OR s.sales_product_price IS DISTINCT FROM d.sales_product_price
     OR s.vendor_id IS DISTINCT FROM d.vendor_id)
SELECT d.product_key, d.product_id, d.product_name, d.category_id, d.category_name, d.vendor_id,
       d.vendor_name, d.product_type, d.sales_product_price, d.rental_product_price_daily,
       d.rental_product_price_weekly, DATE '2013-01-01' AS dv_from,
       CASE WHEN c.product_id IS NULL THEN DATE '2040-01-01'
            ELSE (SELECT day FROM run_day) - 1 END AS dv_until,
       CASE WHEN c.product_id IS NULL THEN 'C' ELSE 'N' END AS current_status
FROM dim_product d
LEFT JOIN changed c ON c.product_id = d.product_id AND d.product_type = 'SalesProduct'
UNION ALL
SELECT (SELECT max(product_key) FROM dim_product) + row_number() OVER (ORDER BY product_id),
       product_id, product_name, category_id, category_name, vendor_id, vendor_name,
       'SalesProduct', sales_product_price, NULL::DECIMAL(7,2), NULL::DECIMAL(7,2),
       (SELECT day FROM run_day), DATE '2040-01-01', 'C'
FROM changed""")

# ------------------------------------------------------------ Type 2 history, replayed per day


def _history_sql(entity: str, table: str, id_col: str, attrs: list[str], stored: str,
                 tracked: list[str], dim: str, key: str, member_cols: str,
                 new_cols: str) -> str:
    """CTEs ``{entity}_history``: the dimension after one Type 2 run per change day.

    ``stored`` selects the member's stored attributes (named as the feed names
    them) from ``{table}``; ``tracked`` are pairs compared null-safely.
    """
    per_attr = ",\n".join(
        f"    max(CASE WHEN attribute = '{a}' THEN {{'v': value}} END) AS {a}" for a in attrs)
    filled = ",\n".join(
        f"    last_value({a} IGNORE NULLS) OVER (PARTITION BY member_id ORDER BY day) AS {a}"
        for a in attrs)
    state = ",\n".join(
        f"    CASE WHEN f.{a} IS NOT NULL THEN f.{a}.v ELSE s.{a} END AS {a}" for a in attrs)
    first_diff = " OR ".join(f"st.{t} IS DISTINCT FROM b.{t}" for t in tracked)
    prev_diff = " OR ".join(f"st.{t} IS DISTINCT FROM lag(st.{t}) OVER m" for t in tracked)
    return f""",
{entity}_last AS (
  SELECT member_id, attribute, changed_at::DATE AS day,
         arg_max(value, (changed_at, change_id)) AS value
  FROM valid_changes WHERE entity = '{entity}' GROUP BY ALL),
{entity}_days AS (
  SELECT member_id, day,
{per_attr}
  FROM {entity}_last GROUP BY member_id, day),
{entity}_filled AS (
  SELECT member_id, day,
{filled}
  FROM {entity}_days),
{entity}_state AS (
  SELECT f.member_id, f.day,
{state}
  FROM {entity}_filled f JOIN (SELECT {stored} FROM {table}) s ON s.member_id = f.member_id),
{entity}_named AS ({member_cols}),
{entity}_opens AS (
  SELECT st.* FROM (
    SELECT st.*, CASE WHEN row_number() OVER m = 1 THEN ({first_diff})
                      ELSE ({prev_diff}) END AS opens
    FROM {entity}_named st JOIN {dim} b ON b.{id_col} = st.{id_col}
    WINDOW m AS (PARTITION BY st.{id_col} ORDER BY st.day)) st
  WHERE opens),
{entity}_new AS (
  SELECT (SELECT max({key}) FROM {dim_all(dim)}) + row_number() OVER (ORDER BY day, {id_col})
           AS {key}, {new_cols},
         day AS dv_from,
         coalesce(lead(day) OVER (PARTITION BY {id_col} ORDER BY day) - 1,
                  DATE '2040-01-01') AS dv_until,
         CASE WHEN lead(day) OVER (PARTITION BY {id_col} ORDER BY day) IS NULL
              THEN 'C' ELSE 'N' END AS current_status
  FROM {entity}_opens),
{entity}_first_open AS (SELECT {id_col}, min(day) AS day FROM {entity}_opens GROUP BY ALL)"""


def dim_all(dim: str) -> str:
    """The relation whose highest key new versions of ``dim`` follow."""
    return {"dim_sales_product": "dim_product", "dim_rental_product": "product_history"}.get(dim, dim)


_CUSTOMER_HISTORY = _history_sql(
    "customer", "customers", "customer_id", ["customername", "customerzip"],
    "customerid AS member_id, customername, customerzip",
    ["customer_name", "customer_zip"], "dim_customer", "cust_key",
    "SELECT member_id AS customer_id, day, customername AS customer_name, "
    "customerzip AS customer_zip FROM customer_state",
    "customer_id, customer_name, customer_zip")

_PRODUCT_HISTORY = _history_sql(
    "product", "products", "product_id",
    ["productname", "productprice", "vendorid", "categoryid"],
    "productid AS member_id, productname, productprice::VARCHAR AS productprice, vendorid, "
    "categoryid",
    ["product_name", "sales_product_price", "vendor_id"], "dim_sales_product", "product_key",
    "SELECT s.member_id AS product_id, s.day, s.productname AS product_name, "
    "s.categoryid AS category_id, c.categoryname AS category_name, s.vendorid AS vendor_id, "
    "v.vendorname AS vendor_name, s.productprice::DECIMAL(7,2) AS sales_product_price "
    "FROM product_state s JOIN product_vendors v ON v.vendorid = s.vendorid "
    "JOIN product_categories c ON c.categoryid = s.categoryid",
    "product_id, product_name, category_id, category_name, vendor_id, vendor_name, "
    "'SalesProduct' AS product_type, sales_product_price, "
    "NULL::DECIMAL(7,2) AS rental_product_price_daily, "
    "NULL::DECIMAL(7,2) AS rental_product_price_weekly")

#: The star, the validated feed and both histories as common table expressions.
HISTORY_CTES = (VALID_CHANGES_CTES + ",\n" + STAR_CTES.replace("WITH\n", "", 1).strip() + """,
dim_sales_product AS (SELECT * FROM dim_product WHERE product_type = 'SalesProduct')"""
                + _CUSTOMER_HISTORY + _PRODUCT_HISTORY + """,
customer_history AS (
  SELECT d.cust_key, d.customer_id, d.customer_name, d.customer_zip,
         DATE '2013-01-01' AS dv_from,
         CASE WHEN o.day IS NULL THEN DATE '2040-01-01' ELSE o.day - 1 END AS dv_until,
         CASE WHEN o.day IS NULL THEN 'C' ELSE 'N' END AS current_status
  FROM dim_customer d LEFT JOIN customer_first_open o ON o.customer_id = d.customer_id
  UNION ALL SELECT * FROM customer_new),
product_history AS (
  SELECT d.product_key, d.product_id, d.product_name, d.category_id, d.category_name,
         d.vendor_id, d.vendor_name, d.product_type, d.sales_product_price,
         d.rental_product_price_daily, d.rental_product_price_weekly,
         DATE '2013-01-01' AS dv_from,
         CASE WHEN o.day IS NULL THEN DATE '2040-01-01' ELSE o.day - 1 END AS dv_until,
         CASE WHEN o.day IS NULL THEN 'C' ELSE 'N' END AS current_status
  FROM dim_product d LEFT JOIN product_first_open o
    ON o.product_id = d.product_id AND d.product_type = 'SalesProduct'
  UNION ALL SELECT * FROM product_new)""")

SCD2_CUSTOMERS_HISTORY_SQL = HISTORY_CTES + "\nSELECT * FROM customer_history"

SCD2_PRODUCTS_HISTORY_SQL = HISTORY_CTES + "\nSELECT * FROM product_history"

STREAM_PRODUCT_HISTORY_SQL = SCD2_PRODUCTS_HISTORY_SQL

STORE_HISTORY_SQL = HISTORY_CTES + _history_sql(
    "store", "stores", "store_id", ["storezip", "regionid"], "storeid AS member_id, storezip, regionid",
    ["store_zip", "region_id"], "dim_store", "store_key",
    "SELECT s.member_id AS store_id, s.day, s.storezip AS store_zip, s.regionid AS region_id, "
    "r.regionname AS region_name FROM store_state s JOIN regions r ON r.regionid = s.regionid",
    "store_id, store_zip, region_id, region_name") + """
SELECT d.store_key, d.store_id, d.store_zip, d.region_id, d.region_name, DATE '2013-01-01' AS dv_from,
       CASE WHEN o.day IS NULL THEN DATE '2040-01-01' ELSE o.day - 1 END AS dv_until,
       CASE WHEN o.day IS NULL THEN 'C' ELSE 'N' END AS current_status
FROM dim_store d LEFT JOIN store_first_open o ON o.store_id = d.store_id
UNION ALL SELECT * FROM store_new"""

RENTAL_PRODUCT_HISTORY_SQL = HISTORY_CTES + """,
dim_rental_product AS (SELECT * FROM dim_product WHERE product_type = 'RentalProduct')""" + _history_sql(
    "rental_product", "rental_products", "product_id",
    ["productname", "vendorid", "categoryid", "productpricedaily", "productpriceweekly"],
    "productid AS member_id, productname, vendorid, categoryid, "
    "productpricedaily::VARCHAR AS productpricedaily, productpriceweekly::VARCHAR AS productpriceweekly",
    ["product_name", "vendor_id", "rental_product_price_daily", "rental_product_price_weekly"],
    "dim_rental_product", "product_key",
    "SELECT s.member_id AS product_id, s.day, s.productname AS product_name, "
    "s.categoryid AS category_id, c.categoryname AS category_name, s.vendorid AS vendor_id, "
    "v.vendorname AS vendor_name, s.productpricedaily::DECIMAL(7,2) AS rental_product_price_daily, "
    "s.productpriceweekly::DECIMAL(7,2) AS rental_product_price_weekly "
    "FROM rental_product_state s JOIN product_vendors v ON v.vendorid = s.vendorid "
    "JOIN product_categories c ON c.categoryid = s.categoryid",
    "product_id, product_name, category_id, category_name, vendor_id, vendor_name, "
    "'RentalProduct' AS product_type, NULL::DECIMAL(7,2) AS sales_product_price, "
    "rental_product_price_daily, rental_product_price_weekly") + """
SELECT d.*, DATE '2013-01-01' AS dv_from,
       CASE WHEN o.day IS NULL THEN DATE '2040-01-01' ELSE o.day - 1 END AS dv_until,
       CASE WHEN o.day IS NULL THEN 'C' ELSE 'N' END AS current_status
FROM dim_rental_product d LEFT JOIN rental_product_first_open o ON o.product_id = d.product_id
UNION ALL SELECT * FROM rental_product_new"""

PRODUCTS_AS_OF_SQL = HISTORY_CTES + """
SELECT * FROM product_history WHERE dv_from <= DATE '2024-01-01' AND DATE '2024-01-01' <= dv_until"""

_PIT_FACT = f""",
pit_keyed AS (
  SELECT l.tid, l.revenue_type, p.product_key, c.cust_key, s.store_key,
         (datediff('day', {_START}, h.tdate) + 1)::INTEGER AS calendar_key,
         l.quantity * CASE l.revenue_type WHEN 'sales' THEN p.sales_product_price
                                          WHEN 'rentals, daily' THEN p.rental_product_price_daily
                                          ELSE p.rental_product_price_weekly END AS amount
  FROM fact_lines l
  JOIN fact_heads h ON l.kind = h.kind AND l.tid = h.tid
  JOIN customer_history c ON h.customerid = c.customer_id
    AND h.tdate BETWEEN c.dv_from AND c.dv_until
  JOIN dim_store s ON h.storeid = s.store_id
  JOIN product_history p ON l.product_id = p.product_id AND l.product_type = p.product_type
    AND h.tdate BETWEEN p.dv_from AND p.dv_until
  WHERE h.tdate >= {_START} AND h.tdate < {_START} + {CALENDAR_DAYS}),
pit_grouped AS (
  SELECT tid AS transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key,
         sum(amount) AS rev_amount
  FROM pit_keyed WHERE amount IS NOT NULL GROUP BY ALL),
pit_fact AS (
  SELECT transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key,
         TRY_CAST(rev_amount AS DECIMAL(9,2)) AS rev_amount
  FROM pit_grouped WHERE abs(rev_amount) < 10000000)"""

FACT_POINT_IN_TIME_SQL = HISTORY_CTES + _PIT_FACT + "\nSELECT * FROM pit_fact"

PRICE_VERSION_REVENUE_SQL = HISTORY_CTES + _PIT_FACT + """
SELECT h.product_key, h.product_id, h.product_name, h.sales_product_price, h.dv_from, h.dv_until,
       count(DISTINCT f.transaction_id) AS transactions, count(DISTINCT f.calendar_key) AS selling_days,
       coalesce(sum(f.rev_amount), 0)::DECIMAL(19,2) AS revenue
FROM product_history h LEFT JOIN pit_fact f ON f.product_key = h.product_key
WHERE h.product_type = 'SalesProduct' GROUP BY ALL"""

CHECK_FACT_AMOUNTS_SQL = HISTORY_CTES + _PIT_FACT + """,
a AS (SELECT f.transaction_id, f.revenue_type, p.product_id, f.rev_amount
      FROM revenue_fact f JOIN dim_product p ON f.product_key = p.product_key),
b AS (SELECT f.transaction_id, f.revenue_type, p.product_id, f.rev_amount
      FROM pit_fact f JOIN product_history p ON f.product_key = p.product_key)
SELECT coalesce(a.transaction_id, b.transaction_id) AS transaction_id,
       coalesce(a.revenue_type, b.revenue_type) AS revenue_type,
       coalesce(a.product_id, b.product_id) AS product_id,
       a.rev_amount AS fact_amount, b.rev_amount AS expected_amount,
       (a.rev_amount - b.rev_amount)::DECIMAL(10,2) AS difference
FROM a FULL OUTER JOIN b ON a.transaction_id = b.transaction_id
  AND a.revenue_type = b.revenue_type AND a.product_id = b.product_id
WHERE a.rev_amount IS DISTINCT FROM b.rev_amount"""

CHECK_JOIN_CARDINALITY_SQL = HISTORY_CTES + f""",
lines AS (
  SELECT l.tid, 'sales' AS revenue_type, 'SalesProduct' AS product_type, l.productid AS product_id,
         h.customerid AS customer_id, h.storeid AS store_id, h.tdate AS calendar_date
  FROM (SELECT DISTINCT * FROM sold_lines) l JOIN sales_transactions h ON l.tid = h.tid
  JOIN products p ON l.productid = p.productid
  UNION ALL
  SELECT l.tid, CASE l.rentaltype WHEN 'D' THEN 'rentals, daily' ELSE 'rentals, weekly' END,
         'RentalProduct', l.productid, h.customerid, h.storeid, h.tdate
  FROM (SELECT DISTINCT * FROM rented_lines) l JOIN rental_transactions h ON l.tid = h.tid
  JOIN rental_products p ON l.productid = p.productid WHERE l.rentaltype IN ('D', 'W')),
counted AS (
  SELECT l.tid, l.revenue_type, l.product_id,
         (SELECT count(*) FROM customer_history c WHERE c.customer_id = l.customer_id)
           AS customer_matches,
         (SELECT count(*) FROM product_history p WHERE p.product_id = l.product_id
            AND p.product_type = l.product_type) AS product_matches,
         (SELECT count(*) FROM product_history p WHERE p.product_id = l.product_id
            AND p.product_type = l.product_type
            AND l.calendar_date BETWEEN p.dv_from AND p.dv_until) AS product_matches_on_date,
         (SELECT count(*) FROM dim_store s WHERE s.store_id = l.store_id) AS store_matches,
         CASE WHEN l.calendar_date >= {_START} AND l.calendar_date < {_START} + {CALENDAR_DAYS}
              THEN 1 ELSE 0 END::BIGINT AS calendar_matches
  FROM lines l)
SELECT * FROM counted
WHERE customer_matches <> 1 OR product_matches <> 1 OR store_matches <> 1
   OR calendar_matches <> 1"""

ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH headers AS (
  SELECT customerid, entered_at FROM sales_transactions UNION ALL SELECT customerid, entered_at FROM rental_transactions),
x AS (SELECT max(entered_at) - INTERVAL 3 YEAR AS since FROM headers),
inactive AS (
  SELECT customerid FROM customers WHERE created_at < (SELECT since FROM x) AND customerid NOT IN (
    SELECT customerid FROM headers WHERE entered_at >= (SELECT since FROM x) AND customerid IS NOT NULL))
SELECT cust_key, customer_id, CASE WHEN customerid IS NULL THEN customer_name END AS customer_name,
       CASE WHEN customerid IS NULL THEN customer_zip ELSE left(customer_zip, 2) END AS customer_zip,
       dv_from, dv_until, current_status
FROM ({SCD2_CUSTOMERS_HISTORY_SQL}) h LEFT JOIN inactive ON customer_id = customerid"""
