"""Reports over the sample store sales lines (``sample_sales``)."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sample
from ledgerline.sources import tables

_PRICE_SQL = "CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))"
_AMOUNT_SQL = "CAST(CAST(line_amount AS VARCHAR) AS DECIMAL(20,2))"

SAMPLE_DAILY_STORE_SALES_SQL = f"""
SELECT order_date, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * {_PRICE_SQL}) AS DECIMAL(31,2)) AS revenue
FROM sample_sales GROUP BY order_date, store_id
"""

SAMPLE_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', ordered_at) AS hour, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS revenue
FROM sample_sales GROUP BY 1
"""

SAMPLE_LINE_AMOUNT_CHECK_SQL = """
SELECT order_id, store_id, product_id, quantity, unit_price, line_amount, CAST(expected AS DOUBLE) AS expected,
       ordered_at, order_date
FROM (SELECT *, round(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(28,8)), 2) AS expected FROM sample_sales) AS s
WHERE abs(CAST(CAST(line_amount AS VARCHAR) AS DECIMAL(28,8)) - expected) > 0.005
   OR order_date <> CAST(ordered_at AS DATE)
"""

SAMPLE_ORDER_SUMMARY_SQL = f"""
SELECT order_id, count(*) AS lines, count(DISTINCT store_id) AS stores, count(DISTINCT ordered_at) AS times,
       min(ordered_at) AS first_at, CAST(sum({_AMOUNT_SQL}) AS DECIMAL(31,2)) AS total,
       count(DISTINCT store_id) > 1 OR count(DISTINCT ordered_at) > 1 AS shared
FROM sample_sales GROUP BY order_id
"""

SAMPLE_STORE_SHARE_BY_WEEK_SQL = """
SELECT week_start, store_id, revenue, revenue / sum(revenue) OVER (PARTITION BY week_start) AS share,
       CAST(dense_rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, store_id, sum(line_amount) AS revenue
      FROM sample_sales GROUP BY 1, 2) AS w
"""


def sample_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-store mart of the sample lines."""
    return sample.sample_daily_store_sales(tables.sample_sales(spark, data_dir))


def sample_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly units and revenue across stores."""
    return sample.sample_hourly_sales(tables.sample_sales(spark, data_dir))


def sample_line_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines whose stored amount or date disagrees with their price and time."""
    return sample.sample_line_amount_check(tables.sample_sales(spark, data_dir))


def sample_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample order id: lines, stores, times, total and whether the id is shared."""
    return sample.sample_order_summary(tables.sample_sales(spark, data_dir))


def sample_store_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's share and rank of weekly sample revenue."""
    return sample.sample_store_share_by_week(tables.sample_sales(spark, data_dir))
