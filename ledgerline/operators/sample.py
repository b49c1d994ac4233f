"""Marts and checks over the sample store sales lines.

Sample lines carry numeric store and product ids and a precomputed line
amount. Money is summed exactly: each double is turned into a decimal from its
shortest decimal form before summing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import money
from ledgerline.functions.timestamps import hour_start, week_start
from ledgerline.operators.marts import orders_units_revenue
from ledgerline.schemas import REVENUE_TYPE

# Exact decimal form of a stored line amount or price with up to 8 decimals.
EXACT_TYPE = "decimal(28,8)"


def sample_daily_store_sales(lines: DataFrame) -> DataFrame:
    """Per date and store: distinct orders, units and quantity times rounded price."""
    priced = lines.withColumn(
        "_line", F.col("quantity").cast("decimal(20,0)") * money(F.col("unit_price"))
    )
    return orders_units_revenue(priced, ["order_date", "store_id"], revenue_col="_line").select(
        "order_date", "store_id", "orders", "units_sold", "revenue"
    )


def sample_hourly_sales(lines: DataFrame) -> DataFrame:
    """Per hour across stores: lines, distinct orders, units and exact revenue."""
    hourly = lines.select(
        hour_start(F.col("ordered_at")).alias("hour"),
        "order_id",
        "quantity",
        money(F.col("line_amount"), 20, 2).alias("_amount"),
    )
    per_order = hourly.groupBy("hour", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("_amount").alias("_revenue")
    )
    return per_order.groupBy("hour").agg(
        F.sum("_lines").alias("lines"),
        F.count("order_id").alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


def sample_line_amount_check(lines: DataFrame) -> DataFrame:
    """Lines whose amount is off quantity times price by more than half a cent, or
    whose order date is not the date of their order time."""
    # The widest types whose product Spark keeps in full.
    exact = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(27,16)")
    expected = F.round(exact, 2)
    off = F.abs(F.col("line_amount").cast(EXACT_TYPE) - expected) > F.lit(0.005).cast("decimal(10,3)")
    wrong_date = F.col("order_date") != F.col("ordered_at").cast("date")
    return lines.where(off | wrong_date).select(
        "order_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_amount",
        expected.cast("double").alias("expected"),
        "ordered_at",
        "order_date",
    )


def sample_order_summary(lines: DataFrame) -> DataFrame:
    """Per order id: lines, distinct stores and times, first time, exact total, shared flag."""
    summary = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("ordered_at").alias("times"),
        F.min("ordered_at").alias("first_at"),
        F.sum(money(F.col("line_amount"), 20, 2)).cast(REVENUE_TYPE).alias("total"),
    )
    return summary.withColumn("shared", (F.col("stores") > 1) | (F.col("times") > 1))


def sample_store_share_by_week(lines: DataFrame) -> DataFrame:
    """Each store's revenue share and dense rank within its Monday-started week.

    Windows run over the aggregated (week, store) rows, partitioned by week.
    """
    weekly = lines.groupBy(week_start(F.col("order_date")).alias("week_start"), "store_id").agg(
        F.sum("line_amount").alias("revenue"), F.sum(F.col("line_amount").cast(EXACT_TYPE)).alias("_exact")
    )
    week = Window.partitionBy("week_start")
    # A sum of doubles depends on the order of rows, which could swap equal stores.
    ranked = Window.partitionBy("week_start").orderBy(F.col("_exact").desc())
    return weekly.select(
        "week_start",
        "store_id",
        "revenue",
        (F.col("revenue") / F.sum("revenue").over(week)).alias("share"),
        F.dense_rank().over(ranked).cast("int").alias("rank"),
    )
