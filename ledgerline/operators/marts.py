"""Sales marts: distinct orders, units and exact revenue per group.

A distinct count next to sums would make Spark expand every row once per
aggregate. Instead rows are first reduced per (group, order_id), summing units
and revenue there, and then per group, counting the non-NULL order ids. Both
steps aggregate partially before their shuffle, so a hot group or order id is
collapsed in every input partition. Sums of exact decimals stay exact; a group
whose line amounts are all NULL gets NULL revenue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timestamps import week_start
from ledgerline.schemas import MART_COLUMNS, REVENUE_TYPE


def orders_units_revenue(
    lines: DataFrame,
    keys: list[str],
    order_col: str = "order_id",
    units_col: str = "quantity",
    revenue_col: str = "line_amount",
    units_name: str = "units_sold",
) -> DataFrame:
    """Per group: distinct non-NULL orders, summed units and exact summed revenue."""
    per_order = lines.groupBy(*keys, order_col).agg(
        F.sum(units_col).alias("_units"), F.sum(revenue_col).alias("_revenue")
    )
    return per_order.groupBy(*keys).agg(
        F.count(order_col).alias("orders"),
        F.sum("_units").cast("long").alias(units_name),
        F.sum("_revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


def daily_store_sales(staged: DataFrame) -> DataFrame:
    """The daily per-store mart; NULL date or store form their own groups."""
    return orders_units_revenue(staged, ["order_date", "store_id"]).select(*MART_COLUMNS)


def weekly_store_sales(staged: DataFrame) -> DataFrame:
    """Per-store sales by week starting Monday."""
    weekly = staged.withColumn("week_start", week_start(F.col("order_date")))
    return orders_units_revenue(weekly, ["week_start", "store_id"]).select(
        "week_start", "store_id", "orders", "units_sold", "revenue"
    )


def product_daily_sales(staged: DataFrame) -> DataFrame:
    """Lines, units and revenue per product and day."""
    return staged.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("line_amount").cast(REVENUE_TYPE).alias("revenue"),
    )


def store_sales_rollup(staged: DataFrame) -> DataFrame:
    """Per-store totals plus one grand-total row (store NULL, is_total true)."""
    rolled = staged.rollup("store_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("line_amount").cast(REVENUE_TYPE).alias("revenue"),
        F.grouping("store_id").alias("_level"),
    )
    return rolled.select(
        "store_id", (F.col("_level") == 1).alias("is_total"), "orders", "units_sold", "revenue"
    )


def top_products_by_units(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units, ties by product id; rank 1..k.

    Ordering with a limit runs as a per-partition top-k merged on one task, so
    only ``k`` rows per partition move.
    """
    per_product = (
        staged.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("long").alias("units_sold"),
            F.sum("line_amount").cast(REVENUE_TYPE).alias("revenue"),
        )
    )
    top = per_product.orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "product_id", "units_sold", "revenue")


def mart_preview(mart: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` mart rows by date, then store, NULL first."""
    return mart.orderBy(F.col("order_date").asc_nulls_first(), F.col("store_id").asc_nulls_first()).limit(n)


def negative_revenue_rows(mart: DataFrame) -> DataFrame:
    """Mart rows with revenue below zero; zero and NULL pass."""
    return mart.where(F.col("revenue") < 0)


def store_daily_revenue_change(mart: DataFrame, drop_share: float = 0.5) -> DataFrame:
    """Day-over-day revenue change per store, against the store's previous present date.

    ``dropped`` flags a fall of more than ``drop_share`` of the previous
    revenue. The window is partitioned by store, so each task holds one store's
    dates (one row per date).
    """
    dated = mart.where(F.col("order_date").isNotNull())
    by_store = Window.partitionBy("store_id").orderBy("order_date")
    previous = F.lag("revenue").over(by_store)
    change = (F.col("revenue") - F.col("previous_revenue")).cast("decimal(32,2)")
    with_previous = dated.select(
        "store_id",
        "order_date",
        "revenue",
        F.lag("order_date").over(by_store).alias("previous_date"),
        previous.alias("previous_revenue"),
    )
    return with_previous.select(
        "store_id",
        "order_date",
        "revenue",
        "previous_date",
        "previous_revenue",
        change.alias("change"),
        (
            (F.col("previous_revenue") > 0)
            & (F.col("revenue") < F.col("previous_revenue") * F.lit(1 - drop_share))
        ).alias("dropped"),
    )
