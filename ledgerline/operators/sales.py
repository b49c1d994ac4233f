"""Warehouse sales rows: shaping clean orders to the load contract and staging them.

Shaping keeps the order id, product, quantity, price and order time text,
assigns a store from the order id and stamps one load time on the batch.
Staging types the rows: the price becomes exact money, the line amount is
quantity times the rounded price, and the order time is parsed without zone
conversion. Staging filters nothing; a price too large for its type or order
time text that does not parse fails the query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money
from ledgerline.functions.stores import store_code
from ledgerline.functions.timestamps import ntz_literal, parse_order_ts, parse_order_ts_strict
from ledgerline.schemas import STAGED_COLUMNS


def shape_sales(clean: DataFrame, load_time, keep: tuple = ()) -> DataFrame:
    """Project clean orders to the seven-column sales contract (plus columns in ``keep``)."""
    return clean.select(
        F.col("order_id").cast("string").alias("order_id"),
        store_code(F.col("order_id")).alias("store_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("order_ts").cast("string").alias("order_ts"),
        ntz_literal(load_time).alias("processed_at"),
        *keep,
    )


def stage_sales(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines: exact price and line amount, parsed order time and date (plus columns in ``keep``)."""
    price = money(F.col("unit_price"))
    quantity = F.col("quantity").cast("int")
    ordered_at = parse_order_ts_strict(F.col("order_ts"))
    staged = sales.select(
        "order_id",
        "store_id",
        "product_id",
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).alias("line_amount"),
        ordered_at.alias("ordered_at"),
        *keep,
    )
    return staged.withColumn("order_date", F.col("ordered_at").cast("date")).select(*STAGED_COLUMNS, *keep)


def event_date(order_ts: Column) -> Column:
    """Calendar date of order-time text; NULL for NULL or unparsable text."""
    return parse_order_ts(order_ts).cast("date")


def rows_on_date(sales: DataFrame, day) -> DataFrame:
    """Sales rows whose order time falls on ``day``; a NULL time never matches."""
    return sales.where(event_date(F.col("order_ts")) == F.lit(str(day)).cast("date"))
