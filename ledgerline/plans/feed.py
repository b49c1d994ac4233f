"""Order feed reports: typed, tagged, valid, rejected and deduplicated rows and
the per-date audit, plus analyses of timing, repeats, customers and revenue.

Each report reads ``order_rows`` from ``data_dir``. The ``*_SQL`` constants
state the same results in plain SQL over the input tables (registered as views
under their names); the tests run them with DuckDB and compare.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit as audit_ops
from ledgerline.operators import dedup, feed, marts, sales, validate
from ledgerline.plans.defaults import EXAMPLE_LOAD_TIME
from ledgerline.plans.store_sql import store_codes_sql
from ledgerline.sources import tables

# --- Expected-result SQL building blocks -------------------------------------------------

_DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _double_sql(cell: str) -> str:
    return (
        f"CASE WHEN {cell} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {cell} = 'Inf' THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {cell} = '-Inf' THEN CAST('-Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match({cell}, '{_DECIMAL_TEXT}') THEN TRY_CAST({cell} AS DOUBLE) END"
    )


TYPED_ORDERS_SQL = f"""
SELECT
  nullif(order_id, '') AS order_id,
  nullif(order_ts, '') AS order_ts,
  nullif(product_id, '') AS product_id,
  nullif(product_name, '') AS product_name,
  CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
  {_double_sql('unit_price')} AS unit_price,
  {_double_sql('amount')} AS amount,
  nullif(customer_email, '') AS customer_email,
  folder_date AS date
FROM order_rows
"""

TAGGED_ORDERS_SQL = f"""
SELECT *, concat_ws('; ',
  CASE WHEN order_id IS NULL THEN 'missing order_id' END,
  CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad amount' END,
  CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad quantity' END,
  CASE WHEN customer_email IS NOT NULL
        AND NOT regexp_full_match(customer_email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN 'invalid email' END
) AS reject_reason
FROM ({TYPED_ORDERS_SQL}) AS typed
"""

VALID_ORDERS_SQL = f"""
SELECT order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email, date
FROM ({TAGGED_ORDERS_SQL}) AS tagged WHERE reject_reason = ''
"""

DEDUP_VALID_ORDERS_SQL = f"""
SELECT order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email, date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY date, order_id
    ORDER BY order_ts ASC NULLS FIRST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
             quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, amount ASC NULLS FIRST,
             customer_email ASC NULLS FIRST) AS rn
  FROM ({VALID_ORDERS_SQL}) AS valid
) AS ranked WHERE rn = 1
"""

TYPED_ORDER_ROWS_SQL = TYPED_ORDERS_SQL
TAG_REJECT_REASONS_SQL = TAGGED_ORDERS_SQL
VALID_ORDER_ROWS_SQL = VALID_ORDERS_SQL
REJECTED_ORDER_ROWS_SQL = f"SELECT * FROM ({TAGGED_ORDERS_SQL}) AS tagged WHERE reject_reason <> ''"

ORDER_AUDIT_BY_DATE_SQL = f"""
SELECT date, count(*) AS total,
       count(DISTINCT CASE WHEN reject_reason = '' THEN order_id END) AS clean,
       count(*) FILTER (WHERE reject_reason <> '') AS rejected,
       count(*) - count(DISTINCT CASE WHEN reject_reason = '' THEN order_id END)
         - count(*) FILTER (WHERE reject_reason <> '') AS duplicates_removed
FROM ({TAGGED_ORDERS_SQL}) AS tagged GROUP BY date
"""

REJECT_RATE_GATE_SQL = f"""
SELECT date, total, rejected, rejected::DOUBLE / total AS reject_rate, rejected::DOUBLE / total <= 0.05 AS passes
FROM ({ORDER_AUDIT_BY_DATE_SQL}) AS audit
"""

REJECT_REASON_BREAKDOWN_SQL = f"""
SELECT date, reason, count(*) AS rows
FROM (SELECT date, unnest(string_split(reject_reason, '; ')) AS reason
      FROM ({TAGGED_ORDERS_SQL}) AS tagged WHERE reject_reason <> '') AS r
GROUP BY date, reason
"""

_ORDER_TS_PARSED_SQL = (
    "CASE WHEN regexp_full_match(order_ts, "
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') "
    r"THEN TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END"
)

OFF_DATE_ORDER_ROWS_SQL = f"""
SELECT folder_date AS date, count(*) AS total,
       count(*) FILTER (WHERE d < folder_date) AS earlier,
       count(*) FILTER (WHERE d > folder_date) AS later,
       count(*) FILTER (WHERE d IS NULL) AS missing
FROM (SELECT folder_date, CAST({_ORDER_TS_PARSED_SQL} AS DATE) AS d FROM order_rows) AS r
GROUP BY folder_date
"""

CROSS_DATE_ORDER_IDS_SQL = """
SELECT order_id, count(DISTINCT folder_date) AS dates, min(folder_date) AS first_date,
       max(folder_date) AS last_date, count(*) AS rows
FROM order_rows WHERE order_id IS NOT NULL AND order_id <> ''
GROUP BY order_id HAVING count(DISTINCT folder_date) >= 2
"""

REPEATED_ORDER_IDS_SQL = f"""
SELECT date, order_id, CAST(sum(n) AS BIGINT) AS valid_rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT date, order_id, count(*) AS n FROM ({VALID_ORDERS_SQL}) AS v
      GROUP BY ALL_COLUMNS_PLACEHOLDER) AS versions
GROUP BY date, order_id HAVING sum(n) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "order_id, order_ts, product_id, product_name, quantity, unit_price, amount, customer_email, date",
)

CUSTOMER_ORDER_ACTIVITY_SQL = f"""
SELECT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS customer,
       count(DISTINCT order_id) AS orders, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM ({VALID_ORDERS_SQL}) AS v WHERE customer_email IS NOT NULL
GROUP BY 1
"""

REVENUE_BY_PRODUCT_RAW_SQL = f"""
SELECT nullif(product_name, '') AS product_name, sum({_double_sql('amount')}) AS revenue
FROM order_rows GROUP BY 1
"""

CLEAN_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS revenue
FROM ({DEDUP_VALID_ORDERS_SQL}) AS c GROUP BY product_id
"""

_CENTS = "CAST(CAST({x} AS VARCHAR) AS DECIMAL(20,2))"
_FINITE = "({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"

FEED_VS_STAGED_REVENUE_SQL = f"""
SELECT date, CAST(sum(rep) AS DECIMAL(31,2)) AS reported, CAST(sum(comp) AS DECIMAL(31,2)) AS computed,
       CAST(CAST(sum(rep) AS DECIMAL(31,2)) - CAST(sum(comp) AS DECIMAL(31,2)) AS DECIMAL(32,2)) AS difference,
       count(*) FILTER (WHERE price IS NULL OR (rep IS NOT NULL AND rep <> comp)) AS mismatched_orders,
       count(*) FILTER (WHERE rep IS NULL AND amount IS NOT NULL) AS skipped
FROM (
  SELECT date, amount,
         CASE WHEN {_FINITE.format(x='amount')} THEN {_CENTS.format(x='amount')} END AS rep,
         CASE WHEN {_FINITE.format(x='unit_price')} THEN {_CENTS.format(x='unit_price')} END AS price,
         quantity * CASE WHEN {_FINITE.format(x='unit_price')} THEN {_CENTS.format(x='unit_price')} END AS comp
  FROM ({DEDUP_VALID_ORDERS_SQL}) AS c
) AS r GROUP BY date
"""

def _shaped_sql(extra: str = "") -> str:
    stores = store_codes_sql(f"SELECT order_id FROM ({DEDUP_VALID_ORDERS_SQL}) AS c")
    return f"""
SELECT c.order_id, s.store_id, c.product_id, c.quantity, c.unit_price, c.order_ts,
       TIMESTAMP '{EXAMPLE_LOAD_TIME}' AS processed_at{extra}
FROM ({DEDUP_VALID_ORDERS_SQL}) AS c JOIN ({stores}) AS s ON s.order_id = c.order_id
"""


SHAPE_SALES_ROWS_SQL = _shaped_sql()

SALES_BY_RUN_DATE_SQL = _shaped_sql(", c.date AS run_date")

_STAGED_FEED_SQL = f"""
SELECT order_id, store_id, quantity, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS price,
       CAST({_ORDER_TS_PARSED_SQL} AS DATE) AS order_date
FROM ({SHAPE_SALES_ROWS_SQL}) AS shaped
"""

ORDERS_FEED_DAILY_STORE_SALES_SQL = f"""
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * price) AS DECIMAL(31,2)) AS revenue
FROM ({_STAGED_FEED_SQL}) AS s GROUP BY order_date, store_id
"""

# --- Reports -----------------------------------------------------------------------


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_rows(spark, data_dir)


def typed_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed order row typed with the fixed eight-column order schema."""
    return validate.typed_orders(_rows(spark, data_dir))


def tag_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed order row with the validation rules it breaks."""
    return validate.tagged_orders(_rows(spark, data_dir))


def valid_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows that break no rule, repeats kept."""
    return validate.valid_rows(validate.tagged_orders(_rows(spark, data_dir)))


def rejected_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows that break at least one rule, with their reasons."""
    return validate.rejected_rows(validate.tagged_orders(_rows(spark, data_dir)))


def clean_orders(rows: DataFrame) -> DataFrame:
    """One valid row per (date, order_id) with a stable survivor, for any set of dates."""
    return dedup.keep_one_per_order(validate.valid_rows(validate.tagged_orders(rows)))


def dedup_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per (folder date, order id), the smallest row surviving."""
    return clean_orders(_rows(spark, data_dir))


def clean_orders_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every folder date cleaned at once without the reject-rate gate."""
    return clean_orders(_rows(spark, data_dir))


def order_audit_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, clean, rejected and removed duplicate rows per folder date."""
    return audit_ops.audit_by_date(validate.tagged_orders(_rows(spark, data_dir)))


def reject_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder date, the reject rate and whether it is small enough to publish."""
    return audit_ops.reject_rate_gate(audit_ops.audit_by_date(validate.tagged_orders(_rows(spark, data_dir))))


def reject_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per folder date and broken rule."""
    return feed.reject_reason_breakdown(validate.rejected_rows(validate.tagged_orders(_rows(spark, data_dir))))


def reject_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder dates whose reject rate stands out against the preceding week."""
    return feed.reject_rate_anomalies(reject_rate_gate(spark, data_dir))


def off_date_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder date, rows whose order time falls on another day or is missing."""
    return feed.off_date_order_rows(_rows(spark, data_dir))


def cross_date_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found under more than one folder date."""
    return feed.cross_date_order_ids(_rows(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids repeated among a date's valid rows, and whether the copies disagree."""
    return feed.repeated_order_ids(valid_order_rows(spark, data_dir))


def customer_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer email: distinct valid orders and first and last order dates."""
    return feed.customer_order_activity(valid_order_rows(spark, data_dir))


def revenue_by_product_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc revenue per product name over all raw rows, before cleaning."""
    return feed.revenue_by_product_raw(_rows(spark, data_dir))


def clean_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported revenue per product id over clean orders of all dates."""
    return feed.clean_revenue_by_product(dedup_valid_orders(spark, data_dir))


def feed_vs_staged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the feed's reported amounts against quantity times rounded price."""
    return feed.feed_vs_staged_revenue(dedup_valid_orders(spark, data_dir))


def shape_sales_rows(spark: SparkSession, data_dir: str, load_time=EXAMPLE_LOAD_TIME) -> DataFrame:
    """Clean orders of all dates in the seven-column sales contract, with a hashed store."""
    return sales.shape_sales(dedup_valid_orders(spark, data_dir), load_time)


def orders_feed_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily store mart built straight from the order feed, without the warehouse."""
    return marts.daily_store_sales(sales.stage_sales(shape_sales_rows(spark, data_dir)))


REJECTS_BY_FILE_SQL = f"""
SELECT file_name, date AS folder_date, count(*) AS rows, count(*) FILTER (WHERE reject_reason <> '') AS rejected,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_order_id,
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS bad_amount,
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS bad_quantity,
       count(*) FILTER (WHERE reject_reason LIKE '%invalid email%') AS invalid_email,
       (count(*) FILTER (WHERE reject_reason <> ''))::DOUBLE / count(*) AS reject_rate
FROM ({TAGGED_ORDERS_SQL.replace("folder_date AS date", "folder_date AS date, file_name")}) AS t
GROUP BY file_name, date
"""


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rejects and broken rules per landed order file."""
    return feed.rejects_by_file(_rows(spark, data_dir))


REJECTS_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS total, count(*) FILTER (WHERE reject_reason <> '') AS rejected,
       (count(*) FILTER (WHERE reject_reason <> ''))::DOUBLE / count(*) AS reject_rate
FROM ({TAGGED_ORDERS_SQL}) AS t GROUP BY product_id
"""

ORDERS_LOST_TO_REJECTS_SQL = f"""
SELECT order_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rejected_rows,
       list_filter(['bad amount', 'bad quantity', 'invalid email'],
                   lambda label: contains(string_agg(reject_reason, '; '), label)) AS reasons
FROM ({TAGGED_ORDERS_SQL}) AS t WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) FILTER (WHERE reject_reason = '') = 0
"""

CUSTOMER_WEEKLY_RETENTION_SQL = f"""
WITH orders AS (
  SELECT DISTINCT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS customer,
         CAST(date_trunc('week', date) AS DATE) AS week
  FROM ({VALID_ORDERS_SQL}) AS v WHERE customer_email IS NOT NULL
), firsts AS (SELECT customer, min(week) AS cohort_week FROM orders GROUP BY customer),
cohorts AS (SELECT cohort_week, count(*) AS customers FROM firsts GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, customers,
         CAST(unnest(range(0, (SELECT max(week) FROM orders) - cohort_week + 1, 7)) / 7 AS INTEGER) AS weeks_later
  FROM cohorts
)
SELECT g.cohort_week, g.weeks_later, g.customers, count(o.customer) AS active,
       count(o.customer)::DOUBLE / g.customers AS retention
FROM grid g LEFT JOIN (orders o JOIN firsts f ON f.customer = o.customer)
  ON f.cohort_week = g.cohort_week AND o.week = g.cohort_week + 7 * g.weeks_later
GROUP BY g.cohort_week, g.weeks_later, g.customers
"""


def rejects_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject rate per product id over all dates, to find catalogue entries whose rows are often broken."""
    return feed.rejects_by_product(validate.tagged_orders(_rows(spark, data_dir)))


def orders_lost_to_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that only ever arrived as rejected rows, so no sale was recorded, with what to correct."""
    return feed.orders_lost_to_rejects(validate.typed_orders(_rows(spark, data_dir)))


def customer_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order week order again in every later week."""
    return feed.customer_weekly_retention(valid_order_rows(spark, data_dir))
