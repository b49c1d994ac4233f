"""Reports over the warehouse sales table as loads left it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timestamps import parse_order_ts_strict
from ledgerline.operators.sales import stage_sales
from ledgerline.schemas import REVENUE_TYPE, SALES_COLUMNS


def warehouse_rerun_copies(sales: DataFrame) -> DataFrame:
    """Rows equal in every column but load time, found more than once."""
    keys = [c for c in SALES_COLUMNS if c != "processed_at"]
    copies = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    return copies.where(F.col("copies") >= 2)


def warehouse_load_batches(sales: DataFrame) -> DataFrame:
    """Per load time: rows, distinct order dates and their span, rows without an order time."""
    dated = sales.select("processed_at", parse_order_ts_strict(F.col("order_ts")).cast("date").alias("_day"))
    per_day = dated.groupBy("processed_at", "_day").agg(F.count(F.lit(1)).alias("_rows"))
    return per_day.groupBy("processed_at").agg(
        F.sum("_rows").alias("rows"),
        F.count("_day").alias("order_dates"),
        F.min("_day").alias("first_order_date"),
        F.max("_day").alias("last_order_date"),
        F.sum(F.when(F.col("_day").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("undated"),
    )


def merge_rerun_copies(sales: DataFrame) -> DataFrame:
    """One row per sale, with its newest load time and the number of ``copies`` that reruns left.

    Copies are equal in every column but load time; NULLs are equal.
    Bookkeeping columns are those of the newest copy.
    """
    keys = [c for c in SALES_COLUMNS if c != "processed_at"]
    other = [c for c in sales.columns if c not in SALES_COLUMNS]
    merged = sales.groupBy(*keys).agg(
        F.max(F.struct("processed_at", *other)).alias("_newest"), F.count(F.lit(1)).alias("copies")
    )
    return merged.select(*keys, "_newest.*", "copies")


def overstated_sales(merged: DataFrame) -> DataFrame:
    """Per order date and store: the copies beyond the first of each sale, and their exact revenue."""
    extra = F.col("copies") - 1
    staged = stage_sales(merged.where(F.col("copies") > 1), keep=("copies",))
    return staged.groupBy("order_date", "store_id").agg(
        F.sum(extra).alias("removed_rows"),
        F.sum(F.coalesce("line_amount", F.lit(0)) * extra.cast("decimal(10,0)")).cast(REVENUE_TYPE).alias("removed_revenue"),
    )
