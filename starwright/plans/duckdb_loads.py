"""The loads' results stated in plain SQL for DuckDB, for tests.

The default schedule of the load jobs is restated here: the previous load P
is the end of the UTC day two weeks before the latest business date, and the
run E the end of the UTC day of the latest recorded row.  Each statement then
writes the load's result directly (which rows a nightly or late load adds,
what a rollback leaves) from the source tables, without the staging
machinery the Spark jobs go through.
"""

from __future__ import annotations

from ..functions.columns import CALENDAR_DAYS, CALENDAR_START
from .duckdb_sql import DAILY_STORE_SNAPSHOT_SQL, STAR_CTES

_START = f"DATE '{CALENDAR_START.isoformat()}'"
_IN_CALENDAR = f"h.tdate >= {_START} AND h.tdate < {_START} + {CALENDAR_DAYS}"

#: P, E and their dates, derived from the tables as the jobs derive them.
TIMES = """
t0 AS (
  SELECT (SELECT max(tdate) FROM (SELECT tdate FROM sales_transactions
                                 UNION ALL SELECT tdate FROM rental_transactions)) - 14 AS p_day,
         (SELECT max(s)::DATE FROM (
            SELECT entered_at AS s FROM sales_transactions UNION ALL
            SELECT entered_at FROM sold_lines UNION ALL
            SELECT entered_at FROM rental_transactions UNION ALL
            SELECT entered_at FROM rented_lines UNION ALL
            SELECT created_at FROM customers UNION ALL SELECT created_at FROM stores UNION ALL
            SELECT created_at FROM products UNION ALL SELECT created_at FROM rental_products))
           AS e_day),
t AS (
  SELECT p_day, e_day,
         (p_day + 1)::TIMESTAMPTZ - INTERVAL 1 MICROSECOND AS p_ts,
         (e_day + 1)::TIMESTAMPTZ - INTERVAL 1 MICROSECOND AS e_ts
  FROM t0)"""


def dims(p: str, members: str) -> str:
    """Dimensions over members entered up to ``members`` (an SQL timestamp expression)."""
    return f"""
{p}_dim_customer AS (
  SELECT row_number() OVER (ORDER BY customerid) AS cust_key, customerid AS customer_id,
         customername AS customer_name, customerzip AS customer_zip
  FROM customers WHERE created_at <= {members}),
{p}_dim_store AS (
  SELECT row_number() OVER (ORDER BY s.storeid) AS store_key, s.storeid AS store_id,
         s.storezip AS store_zip, s.regionid AS region_id, r.regionname AS region_name
  FROM stores s JOIN regions r ON s.regionid = r.regionid WHERE s.created_at <= {members}),
{p}_products AS (
  SELECT p.productid AS product_id, p.productname AS product_name, p.categoryid AS category_id,
         c.categoryname AS category_name, p.vendorid AS vendor_id, v.vendorname AS vendor_name,
         'SalesProduct' AS product_type, p.productprice AS sales_product_price,
         NULL::DECIMAL(7,2) AS rental_product_price_daily,
         NULL::DECIMAL(7,2) AS rental_product_price_weekly
  FROM products p JOIN product_vendors v ON p.vendorid = v.vendorid
  JOIN product_categories c ON p.categoryid = c.categoryid WHERE p.created_at <= {members}
  UNION ALL
  SELECT p.productid, p.productname, p.categoryid, c.categoryname, p.vendorid, v.vendorname,
         'RentalProduct', NULL::DECIMAL(7,2), p.productpricedaily, p.productpriceweekly
  FROM rental_products p JOIN product_vendors v ON p.vendorid = v.vendorid
  JOIN product_categories c ON p.categoryid = c.categoryid WHERE p.created_at <= {members}),
{p}_dim_product AS (
  SELECT row_number() OVER (ORDER BY CASE product_type WHEN 'SalesProduct' THEN 0 ELSE 1 END,
                                     product_id) AS product_key, *
  FROM {p}_products)"""


def fact(p: str, dims_of: str, rows: str, header_filter: str = "TRUE") -> str:
    """Fact rows of lines and headers entered up to ``rows``, resolved against ``dims_of``."""
    return f"""
{p}_lines AS (
  SELECT 'sales' AS kind, tid, productid AS product_id, 'SalesProduct' AS product_type,
         'sales' AS revenue_type, noofitems AS quantity
  FROM (SELECT DISTINCT * FROM sold_lines WHERE entered_at <= {rows}) s
  UNION ALL
  SELECT 'rental', tid, productid, 'RentalProduct',
         CASE WHEN rentaltype = 'D' THEN 'rentals, daily' ELSE 'rentals, weekly' END, duration
  FROM (SELECT DISTINCT * FROM rented_lines WHERE entered_at <= {rows}) r
  WHERE rentaltype IN ('D', 'W')),
{p}_heads AS (
  SELECT 'sales' AS kind, tid, customerid, storeid, tdate FROM sales_transactions
  WHERE entered_at <= {rows}
  UNION ALL
  SELECT 'rental', tid, customerid, storeid, tdate FROM rental_transactions
  WHERE entered_at <= {rows}),
{p}_grouped AS (
  SELECT l.tid AS transaction_id, l.revenue_type, p.product_key, c.cust_key, s.store_key,
         (datediff('day', {_START}, h.tdate) + 1)::INTEGER AS calendar_key,
         sum(l.quantity * CASE l.revenue_type WHEN 'sales' THEN p.sales_product_price
                                              WHEN 'rentals, daily' THEN p.rental_product_price_daily
                                              ELSE p.rental_product_price_weekly END) AS rev_amount
  FROM {p}_lines l
  JOIN {p}_heads h ON l.kind = h.kind AND l.tid = h.tid
  JOIN {dims_of}_dim_customer c ON h.customerid = c.customer_id
  JOIN {dims_of}_dim_store s ON h.storeid = s.store_id
  JOIN {dims_of}_dim_product p ON l.product_id = p.product_id AND l.product_type = p.product_type
  WHERE {_IN_CALENDAR} AND ({header_filter})
    AND l.quantity * CASE l.revenue_type WHEN 'sales' THEN p.sales_product_price
                                         WHEN 'rentals, daily' THEN p.rental_product_price_daily
                                         ELSE p.rental_product_price_weekly END IS NOT NULL
  GROUP BY ALL),
{p}_fact AS (
  SELECT transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key,
         TRY_CAST(rev_amount AS DECIMAL(9,2)) AS rev_amount
  FROM {p}_grouped WHERE abs(rev_amount) < 10000000)"""


def extended(dim: str, key: str, natural: str, order: str) -> str:
    """The dimension of P with the members entered since, their keys after its highest."""
    return f"""
x_{dim} AS (
  SELECT * FROM p_{dim} UNION ALL
  SELECT (SELECT max({key}) FROM p_{dim}) + row_number() OVER (ORDER BY {order}), * EXCLUDE ({key})
  FROM e_{dim} WHERE ({natural}) NOT IN (SELECT ({natural}) FROM p_{dim}))"""


def lacking(rows: str, known: str) -> str:
    return f"""SELECT n.* FROM {rows} n ANTI JOIN {known} k
    ON k.transaction_id = n.transaction_id AND k.revenue_type = n.revenue_type
       AND k.product_key = n.product_key"""


FACT_COLS = "transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key, rev_amount"

#: The initial load at P, then the nightly load at E: the staged rows each adds.
LOADS_CTES = f"""
WITH {TIMES},
{dims("p", "(SELECT p_ts FROM t)")},
{fact("init", "p", "(SELECT p_ts FROM t)")},
{fact("night", "p", "(SELECT e_ts FROM t)", "h.tdate > (SELECT p_day FROM t)")},
added_daily AS (
  SELECT n.* FROM night_fact n WHERE NOT EXISTS (
    SELECT 1 FROM init_fact i WHERE i.transaction_id = n.transaction_id
      AND i.revenue_type = n.revenue_type AND i.product_key = n.product_key)),
{fact("all", "p", "(SELECT e_ts FROM t)")},
after_daily AS (SELECT * FROM init_fact UNION ALL SELECT * FROM added_daily),
added_late AS (
  SELECT a.* FROM all_fact a JOIN p_dim_product ap ON a.product_key = ap.product_key
  WHERE NOT EXISTS (
    SELECT 1 FROM after_daily k JOIN p_dim_product kp ON k.product_key = kp.product_key
    WHERE k.transaction_id = a.transaction_id AND k.revenue_type = a.revenue_type
      AND kp.product_id = ap.product_id AND kp.product_type = ap.product_type))"""

INITIAL_LOAD_SQL = f"""
WITH {TIMES},
{dims("e", "(SELECT e_ts FROM t)")},
{fact("e", "e", "(SELECT e_ts FROM t)")}
SELECT {FACT_COLS}, (SELECT e_ts FROM t) AS extraction_ts, TRUE AS loaded FROM e_fact"""

DAILY_REFRESH_SQL = LOADS_CTES + f"""
SELECT {FACT_COLS}, (SELECT e_ts FROM t) AS extraction_ts, TRUE AS loaded FROM added_daily"""

LATE_REFRESH_SQL = LOADS_CTES + f"""
SELECT {FACT_COLS}, (SELECT e_ts FROM t) AS extraction_ts, TRUE AS loaded FROM added_late"""

ROLLBACK_DAY_SQL = LOADS_CTES + f"""
SELECT {FACT_COLS}, (SELECT p_ts FROM t) AS extraction_ts, TRUE AS loaded FROM init_fact
WHERE calendar_key <> (SELECT datediff('day', {_START}, p_day) + 1 FROM t)"""

REWIND_EXTRACTION_SQL = LOADS_CTES + f"""
SELECT {FACT_COLS},
       CASE WHEN calendar_key = (SELECT datediff('day', {_START}, p_day) + 2 FROM t)
            THEN extraction_ts - INTERVAL 2 DAY ELSE extraction_ts END AS extraction_ts,
       TRUE AS loaded
FROM (SELECT *, (SELECT p_ts FROM t) AS extraction_ts FROM init_fact
      UNION ALL SELECT *, (SELECT e_ts FROM t) FROM added_daily)"""

RETENTION_RELOAD_SQL = f"""
WITH {TIMES},
{dims("e", "(SELECT e_ts FROM t)")},
{fact("e", "e", "(SELECT e_ts FROM t)")}
SELECT {FACT_COLS} FROM e_fact
WHERE {_START} + (calendar_key - 1) >= (SELECT e_day - 365 FROM t)"""


def _new_members(dim: str, key: str, natural: str) -> str:
    return f"""
WITH {TIMES},
{dims("p", "(SELECT p_ts FROM t)")},
{dims("e", "(SELECT e_ts FROM t)")},
fresh AS (
  SELECT e.* EXCLUDE ({key}) FROM e_{dim} e WHERE NOT EXISTS (
    SELECT 1 FROM p_{dim} p WHERE {" AND ".join(f"p.{c} = e.{c}" for c in natural.split(", "))}))
SELECT (SELECT coalesce(max({key}), 0) FROM p_{dim})
       + row_number() OVER (ORDER BY {{order}}) AS {key}, * FROM fresh"""


NEW_CUSTOMERS_SQL = _new_members("dim_customer", "cust_key", "customer_id").format(
    order="customer_id").replace(
    "* FROM fresh", "customer_id, customer_name, customer_zip, DATE '2013-01-01' AS dv_from, "
                    "DATE '2040-01-01' AS dv_until, 'C' AS current_status FROM fresh")

NEW_STORES_SQL = _new_members("dim_store", "store_key", "store_id").format(order="store_id")

NEW_PRODUCTS_SQL = _new_members("dim_product", "product_key", "product_id, product_type").format(
    order="CASE product_type WHEN 'SalesProduct' THEN 0 ELSE 1 END, product_id").replace(
    "* FROM fresh", "*, DATE '2013-01-01' AS dv_from, DATE '2040-01-01' AS dv_until, "
                    "'C' AS current_status FROM fresh")

RECONCILE_LAYERS_SQL = LOADS_CTES + f""",
p_dim_category AS (SELECT DISTINCT category_id FROM p_dim_product)
SELECT 'fact' AS table_name, (SELECT count(*) FROM after_daily) AS staged_rows,
       (SELECT count(*) FROM init_fact) AS warehouse_rows,
       (SELECT count(*) FROM added_daily) AS difference
UNION ALL SELECT 'product', (SELECT count(*) FROM p_dim_product),
       (SELECT count(*) FROM p_dim_product), 0
UNION ALL SELECT 'customer', (SELECT count(*) FROM p_dim_customer),
       (SELECT count(*) FROM p_dim_customer), 0
UNION ALL SELECT 'store', (SELECT count(*) FROM p_dim_store), (SELECT count(*) FROM p_dim_store), 0
UNION ALL SELECT 'calendar', {CALENDAR_DAYS}, {CALENDAR_DAYS}, 0"""

INCREMENTAL_EXTRACT_SQL = f"""
WITH {TIMES}
SELECT (l.noofitems * p.productprice)::DECIMAL(18,2) AS rev_amount, l.tid, 'sales' AS revenue_type,
       h.customerid AS customer_id, h.storeid AS store_id, l.productid AS product_id,
       h.tdate AS calendar_date
FROM sold_lines l JOIN sales_transactions h ON l.tid = h.tid
JOIN products p ON l.productid = p.productid
WHERE l.entered_at <= (SELECT e_ts FROM t) AND h.entered_at <= (SELECT e_ts FROM t)
  AND h.tdate > (SELECT p_day FROM t)
UNION ALL
SELECT (l.duration * CASE l.rentaltype WHEN 'D' THEN p.productpricedaily
                                       ELSE p.productpriceweekly END)::DECIMAL(18,2),
       l.tid, CASE l.rentaltype WHEN 'D' THEN 'rentals, daily' ELSE 'rentals, weekly' END,
       h.customerid, h.storeid, l.productid, h.tdate
FROM rented_lines l JOIN rental_transactions h ON l.tid = h.tid
JOIN rental_products p ON l.productid = p.productid
WHERE l.rentaltype IN ('D', 'W') AND l.entered_at <= (SELECT e_ts FROM t)
  AND h.entered_at <= (SELECT e_ts FROM t) AND h.tdate > (SELECT p_day FROM t)"""

#: The snapshot over the fact after the nightly and late loads, with the dimensions of P.
REFRESH_MARTS_SQL = LOADS_CTES + """,
revenue_fact AS (SELECT * FROM after_daily UNION ALL SELECT * FROM added_late),
dim_product AS (SELECT * FROM p_dim_product),
dim_store AS (SELECT * FROM p_dim_store),
dim_customer AS (SELECT * FROM p_dim_customer)""" + DAILY_STORE_SNAPSHOT_SQL[len(STAR_CTES):]

#: Initial load at the end of day S-1 (= P), then one nightly load per day S..S+6,
#: in closed form: a group is added by the first run d with max(arrival, S) <= d <= min(tdate, T).
DAILY_REFRESH_SERIES_SQL = f"""
WITH {TIMES},
{dims("p", "(SELECT p_ts FROM t)")},
{fact("init", "p", "(SELECT p_ts FROM t)")},
w AS (SELECT p_day + 1 AS s_day, p_day + 7 AS t_day FROM t),
series_lines AS (
  SELECT 'sales' AS kind, tid, productid AS product_id, 'SalesProduct' AS product_type,
         'sales' AS revenue_type, noofitems AS quantity, entered_at
  FROM (SELECT DISTINCT * FROM sold_lines) s
  UNION ALL
  SELECT 'rental', tid, productid, 'RentalProduct',
         CASE WHEN rentaltype = 'D' THEN 'rentals, daily' ELSE 'rentals, weekly' END, duration,
         entered_at
  FROM (SELECT DISTINCT * FROM rented_lines) r WHERE rentaltype IN ('D', 'W')),
series_heads AS (
  SELECT 'sales' AS kind, tid, customerid, storeid, tdate, entered_at FROM sales_transactions
  UNION ALL
  SELECT 'rental', tid, customerid, storeid, tdate, entered_at FROM rental_transactions),
keyed AS (
  SELECT l.tid AS transaction_id, l.revenue_type, p.product_key, c.cust_key, s.store_key,
         (datediff('day', {_START}, h.tdate) + 1)::INTEGER AS calendar_key, h.tdate,
         greatest(l.entered_at::DATE, h.entered_at::DATE) AS arrival,
         l.quantity * CASE l.revenue_type WHEN 'sales' THEN p.sales_product_price
                                          WHEN 'rentals, daily' THEN p.rental_product_price_daily
                                          ELSE p.rental_product_price_weekly END AS amount
  FROM series_lines l
  JOIN series_heads h ON l.kind = h.kind AND l.tid = h.tid
  JOIN p_dim_customer c ON h.customerid = c.customer_id
  JOIN p_dim_store s ON h.storeid = s.store_id
  JOIN p_dim_product p ON l.product_id = p.product_id AND l.product_type = p.product_type
  WHERE {_IN_CALENDAR}),
firsts AS (
  SELECT transaction_id, revenue_type, product_key,
         min(greatest(arrival, (SELECT s_day FROM w))) AS first_day
  FROM keyed
  WHERE amount IS NOT NULL
    AND greatest(arrival, (SELECT s_day FROM w)) <= least(tdate, (SELECT t_day FROM w))
  GROUP BY ALL),
added AS (
  SELECT k.transaction_id, k.revenue_type, k.product_key, k.cust_key, k.store_key,
         k.calendar_key, sum(k.amount) AS rev_amount, f.first_day
  FROM keyed k JOIN firsts f USING (transaction_id, revenue_type, product_key)
  WHERE k.amount IS NOT NULL AND k.arrival <= f.first_day
  GROUP BY ALL)
SELECT {FACT_COLS}, (SELECT p_ts FROM t) AS extraction_ts, TRUE AS loaded FROM init_fact
UNION ALL
SELECT transaction_id, revenue_type, product_key, cust_key, store_key, calendar_key,
       TRY_CAST(rev_amount AS DECIMAL(9,2)),
       (first_day + 1)::TIMESTAMPTZ - INTERVAL 1 MICROSECOND, TRUE
FROM added a
WHERE abs(rev_amount) < 10000000 AND NOT EXISTS (
  SELECT 1 FROM init_fact i WHERE i.transaction_id = a.transaction_id
    AND i.revenue_type = a.revenue_type AND i.product_key = a.product_key)"""

#: The latest recorded row, and 90 days before it.
_LATE_TIMES = """
t AS (
  SELECT (e_ts - INTERVAL 90 DAY)::DATE AS p_day, e_ts::DATE AS e_day,
         e_ts - INTERVAL 90 DAY AS p_ts, e_ts
  FROM (SELECT max(s) AS e_ts FROM (
          SELECT entered_at AS s FROM sales_transactions UNION ALL SELECT entered_at FROM sold_lines
          UNION ALL SELECT entered_at FROM rental_transactions
          UNION ALL SELECT entered_at FROM rented_lines)))"""

LATE_REFRESH_SINCE_SQL = LOADS_CTES.replace(TIMES, _LATE_TIMES) + f"""
SELECT {_START} + (s.calendar_key - 1) AS since_date,
       (SELECT count(*) FROM after_daily f WHERE f.calendar_key >= s.calendar_key) AS compared_rows,
       (SELECT count(*) FROM added_late l WHERE l.calendar_key >= s.calendar_key) AS added_rows,
       (SELECT count(*) FROM added_late l WHERE l.calendar_key < s.calendar_key) AS missed_rows,
       coalesce((SELECT sum(rev_amount) FROM added_late l WHERE l.calendar_key < s.calendar_key),
                0)::DECIMAL(19,2) AS missed_amount
FROM (SELECT DISTINCT calendar_key FROM added_late) s"""

#: A load 90 days before the latest row (P) and one at that row (B), facts kept from five years before B.
_QUARTER_TIMES = """
t0 AS (
  SELECT max(s) AS b_ts FROM (
    SELECT entered_at AS s FROM sales_transactions UNION ALL SELECT entered_at FROM sold_lines UNION ALL
    SELECT entered_at FROM rental_transactions UNION ALL SELECT entered_at FROM rented_lines)),
t AS (
  SELECT b_ts, b_ts - INTERVAL 90 DAY AS p_ts, (b_ts - INTERVAL 90 DAY)::DATE AS p_day,
         (b_ts::DATE - INTERVAL 5 YEAR)::DATE AS since FROM t0)"""
_P, _B = "(SELECT p_ts FROM t)", "(SELECT b_ts FROM t)"

RETENTION_NIGHTLY_SQL = f"""
WITH {_QUARTER_TIMES},
{dims("p", _P)},
{dims("e", _B)},
{extended("dim_customer", "cust_key", "customer_id", "customer_id")},
{extended("dim_store", "store_key", "store_id", "store_id")},
{extended("dim_product", "product_key", "product_id, product_type",
          "CASE product_type WHEN 'SalesProduct' THEN 0 ELSE 1 END, product_id")},
{fact("init", "p", _P)},
{fact("last", "x", _B)}
SELECT * FROM (
  SELECT {FACT_COLS}, {_P} AS extraction_ts, TRUE AS loaded FROM init_fact
  UNION ALL SELECT {FACT_COLS}, {_B}, TRUE FROM ({lacking("last_fact", "init_fact")}))
WHERE {_START} + calendar_key - 1 >= (SELECT since FROM t)"""

MONTH_REPAIR_SQL = f"""
WITH {_QUARTER_TIMES},
{dims("p", _P)},
{fact("init", "p", _P)},
{fact("night", "p", _B, "h.tdate > (SELECT p_day FROM t)")},
{fact("expected", "p", _B)},
loaded AS (SELECT * FROM init_fact UNION ALL {lacking("night_fact", "init_fact")}),
both_sides AS (
  SELECT {_START} + coalesce(l.calendar_key, e.calendar_key) - 1 AS day, l.rev_amount AS ours, e.rev_amount AS theirs
  FROM loaded l FULL JOIN expected_fact e USING (transaction_id, revenue_type, product_key))
SELECT year(day)::INTEGER AS calendar_year, month(day)::INTEGER AS calendar_month,
       count(ours) AS loaded_rows, count(theirs) AS expected_rows,
       count(*) FILTER (ours IS NULL) AS missing_rows, count(*) FILTER (theirs IS NULL) AS extra_rows,
       count(*) FILTER (ours <> theirs) AS changed_rows,
       coalesce(sum(theirs), 0) - coalesce(sum(ours), 0) AS amount_difference,
       count(*) FILTER (ours IS DISTINCT FROM theirs) > 0 AS reloaded
FROM both_sides GROUP BY 1, 2"""
