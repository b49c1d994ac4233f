"""Reports over the warehouse sales table: staging, marts, checks and freshness.

Each report reads ``warehouse_sales`` from ``data_dir``. The ``*_SQL`` constants
state the same results in plain SQL over the input tables; the tests run them
with DuckDB and compare.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession


from ledgerline.operators import marts, quality, sales
from ledgerline.operators import warehouse as warehouse_ops
from ledgerline.plans.daily import Warehouse, test_mart
from ledgerline.plans.defaults import EXAMPLE_NOW, EXAMPLE_RUN_DATE
from ledgerline.sources import warehouse
from ledgerline.sources import tables

# --- Expected-result SQL -----------------------------------------------------------------

_PRICE_SQL = "CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))"
_ORDERED_AT_SQL = r"CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP)"

STAGE_SALES_SQL = f"""
SELECT order_id, store_id, product_id, quantity, {_PRICE_SQL} AS unit_price,
       CAST(quantity * {_PRICE_SQL} AS DECIMAL(21,2)) AS line_amount,
       {_ORDERED_AT_SQL} AS ordered_at, CAST({_ORDERED_AT_SQL} AS DATE) AS order_date
FROM warehouse_sales
"""

DAILY_STORE_SALES_SQL = f"""
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
FROM ({STAGE_SALES_SQL}) AS s GROUP BY order_date, store_id
"""

WEEKLY_STORE_SALES_SQL = f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, store_id, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
FROM ({STAGE_SALES_SQL}) AS s GROUP BY 1, 2
"""

PRODUCT_DAILY_SALES_SQL = f"""
SELECT order_date, product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
FROM ({STAGE_SALES_SQL}) AS s GROUP BY 1, 2
"""

STORE_SALES_ROLLUP_SQL = f"""
SELECT store_id, false AS is_total, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
FROM ({STAGE_SALES_SQL}) AS s GROUP BY store_id
UNION ALL
SELECT NULL, true, count(DISTINCT order_id), CAST(sum(quantity) AS BIGINT), CAST(sum(line_amount) AS DECIMAL(31,2))
FROM ({STAGE_SALES_SQL}) AS s
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, product_id) AS INTEGER) AS rank, product_id, units_sold, revenue
FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue
      FROM ({STAGE_SALES_SQL}) AS s WHERE product_id IS NOT NULL GROUP BY product_id) AS p
ORDER BY units_sold DESC, product_id LIMIT 10
"""

MART_PREVIEW_SQL = f"""
SELECT * FROM ({DAILY_STORE_SALES_SQL}) AS m ORDER BY order_date NULLS FIRST, store_id NULLS FIRST LIMIT 20
"""

NEGATIVE_REVENUE_ROWS_SQL = f"SELECT * FROM ({DAILY_STORE_SALES_SQL}) AS m WHERE revenue < 0"

MART_CHECKS_SQL = f"""
SELECT check_name, failing_rows, failing_rows = 0 AS passed FROM (
  SELECT 'not_null_stg_order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failing_rows FROM ({STAGE_SALES_SQL}) s
  UNION ALL SELECT 'not_null_stg_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM ({STAGE_SALES_SQL}) s
  UNION ALL SELECT 'not_null_mart_revenue', count(*) FILTER (WHERE revenue IS NULL) FROM ({DAILY_STORE_SALES_SQL}) m
  UNION ALL SELECT 'not_null_mart_store_id', count(*) FILTER (WHERE store_id IS NULL) FROM ({DAILY_STORE_SALES_SQL}) m
  UNION ALL SELECT 'no_negative_revenue', count(*) FILTER (WHERE revenue < 0) FROM ({DAILY_STORE_SALES_SQL}) m
) AS c
"""

SOURCE_FRESHNESS_SQL = f"""
SELECT newest AS newest_processed_at,
       epoch_us(TIMESTAMP '{EXAMPLE_NOW}' - newest) / 3600000000.0 AS age_hours,
       CASE WHEN newest IS NULL OR newest < TIMESTAMP '{EXAMPLE_NOW}' - INTERVAL 26 HOURS THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(processed_at) AS newest FROM warehouse_sales) AS n
"""

SALES_ROWS_ON_DATE_SQL = f"""
SELECT * FROM warehouse_sales
WHERE CAST(TRY_CAST(regexp_replace(order_ts, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP) AS DATE) = DATE '{EXAMPLE_RUN_DATE}'
"""

WAREHOUSE_RERUN_COPIES_SQL = """
SELECT order_id, store_id, product_id, quantity, unit_price, order_ts, count(*) AS copies,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM warehouse_sales GROUP BY order_id, store_id, product_id, quantity, unit_price, order_ts
HAVING count(*) >= 2
"""

WAREHOUSE_LOAD_BATCHES_SQL = f"""
SELECT processed_at, count(*) AS rows, count(DISTINCT d) AS order_dates, min(d) AS first_order_date,
       max(d) AS last_order_date, count(*) FILTER (WHERE order_ts IS NULL) AS undated
FROM (SELECT processed_at, order_ts, CAST({_ORDERED_AT_SQL} AS DATE) AS d FROM warehouse_sales) AS w
GROUP BY processed_at
"""

# --- Reports -----------------------------------------------------------------------


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.stage_sales(tables.warehouse_sales(spark, data_dir))


def stage_sales(spark: SparkSession, data_dir: str, view: str = "stg_sales") -> DataFrame:
    """Typed order lines of the warehouse sales, published as a view."""
    result = staged(spark, data_dir)
    result.createOrReplaceTempView(view)
    return spark.table(view)


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_store_sales(staged(spark, data_dir))


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily per-store mart, published as a table and checked.

    The mart is written once as a table in a fresh warehouse namespace, the
    five data tests run against the stored table, and a failed test raises
    after publishing.
    """
    wh = Warehouse.fresh(spark)
    stage_sales(spark, data_dir)
    warehouse.replace_table(spark, marts.daily_store_sales(spark.table("stg_sales")), wh.mart)
    mart = spark.table(wh.mart)
    test_mart(spark, "stg_sales", mart)
    return mart


def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per-store sales, weeks starting Monday."""
    return marts.weekly_store_sales(staged(spark, data_dir))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and day."""
    return marts.product_daily_sales(staged(spark, data_dir))


def store_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store totals over the whole history plus a grand total row."""
    return marts.store_sales_rollup(staged(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most units sold."""
    return marts.top_products_by_units(staged(spark, data_dir))


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty mart rows in date and store order."""
    return marts.mart_preview(daily_mart(spark, data_dir))


def negative_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with negative revenue; any row is a test failure."""
    return marts.negative_revenue_rows(daily_mart(spark, data_dir))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five data tests with their failing row counts, run against the mart as published.

    A failed test is warned of by name; the mart and the counts stay available.
    """
    lines, wh = staged(spark, data_dir), Warehouse.fresh(spark)
    warehouse.replace_table(spark, marts.daily_store_sales(lines), wh.mart)
    checks = quality.mart_checks(lines, spark.table(wh.mart))
    results = checks.collect()  # five rows
    failed = [row["check_name"] for row in results if not row["passed"]]
    if failed:
        warnings.warn(f"data tests failed: {', '.join(failed)}")
    return spark.createDataFrame(results, checks.schema)


def source_freshness(spark: SparkSession, data_dir: str, now=EXAMPLE_NOW) -> DataFrame:
    """Freshness of the newest warehouse load at ``now``; warns past 26 hours."""
    return quality.source_freshness(tables.warehouse_sales(spark, data_dir), now)


def sales_rows_on_date(spark: SparkSession, data_dir: str, day=EXAMPLE_RUN_DATE) -> DataFrame:
    """Warehouse rows whose order time falls on ``day``."""
    return sales.rows_on_date(tables.warehouse_sales(spark, data_dir), day)


def warehouse_rerun_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows multiplied by reruns: equal in every column but load time."""
    return warehouse_ops.warehouse_rerun_copies(tables.warehouse_sales(spark, data_dir))


def warehouse_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and covered order dates per load batch."""
    return warehouse_ops.warehouse_load_batches(tables.warehouse_sales(spark, data_dir))




STORE_DAILY_REVENUE_CHANGE_SQL = f"""
SELECT store_id, order_date, revenue, previous_date, previous_revenue,
       CAST(revenue - previous_revenue AS DECIMAL(32,2)) AS change,
       previous_revenue > 0 AND revenue < previous_revenue * 0.5 AS dropped
FROM (SELECT store_id, order_date, revenue,
             lag(order_date) OVER (PARTITION BY store_id ORDER BY order_date) AS previous_date,
             lag(revenue) OVER (PARTITION BY store_id ORDER BY order_date) AS previous_revenue
      FROM ({DAILY_STORE_SALES_SQL}) AS m WHERE order_date IS NOT NULL) AS w
"""


def store_daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day revenue change per store from the daily mart, flagging large drops."""
    return marts.store_daily_revenue_change(daily_mart(spark, data_dir))
