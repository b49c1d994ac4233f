"""Column lists and schemas shared by the jobs."""

from pyspark.sql import types as T

# The eight columns of a landed order file, in file order.
ORDER_COLUMNS = [
    "order_id",
    "order_ts",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "amount",
    "customer_email",
]

# Fixed schema the cleaning job reads order files with.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("order_ts", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("customer_email", T.StringType(), True),
    ]
)

# Every order column read as untyped text, as the files hold it.
ORDER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])

# Order columns other than the key, in the order that picks a stable survivor.
ORDER_PAYLOAD = ORDER_COLUMNS[1:]

# Typed order rows carry their folder date as ``date``.
TYPED_ORDER_COLUMNS = ORDER_COLUMNS + ["date"]

# The seven-column contract of the warehouse sales table.
SALES_COLUMNS = [
    "order_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_ts",
    "processed_at",
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("store_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("order_ts", T.StringType(), True),
        T.StructField("processed_at", T.TimestampNTZType(), True),
    ]
)

STAGED_COLUMNS = [
    "order_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "line_amount",
    "ordered_at",
    "order_date",
]

MART_COLUMNS = ["order_date", "store_id", "orders", "units_sold", "revenue"]

# Exact money types: a staged price, a staged line and a summed revenue.
PRICE_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(31,2)"

# Typed order rows with their folder date, and quarantined rows with their reasons.
TYPED_ORDER_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField("date", T.DateType(), True)])
QUARANTINE_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields
    + [T.StructField("reject_reason", T.StringType(), True), T.StructField("date", T.DateType(), True)]
)
