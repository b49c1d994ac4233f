"""Warehouse tables in the Spark catalog.

The sales table is a Parquet table partitioned by ``event_date``, the calendar
date of a row's order time (NULL when the time is missing or unparsable), and
``run_date``, the run that loaded the row (NULL for a bulk load). Both are
bookkeeping outside the seven-column sales contract. A load writes only
partitions of its own run date and drops those that it replaces, so it never
reads or rewrites rows of other runs, and finding what an earlier load of the
same date wrote is a catalog listing.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.sales import event_date
from ledgerline.schemas import SALES_COLUMNS, SALES_SCHEMA

EVENT_DATE = "event_date"
RUN_DATE = "run_date"
# Columns the warehouse keeps for its own loads, not part of the sales contract.
BOOKKEEPING = [EVENT_DATE, RUN_DATE]

ACTION_KEPT = "kept"
ACTION_RECREATED = "recreated"
ACTION_CREATED = "created"


class SchemaMismatch(RuntimeError):
    """The target table's columns differ from the load contract."""


def ensure_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def table_columns(spark: SparkSession, table: str) -> list[str]:
    """The table's column names in table order, without the load bookkeeping of a partitioned sales table."""
    own = BOOKKEEPING if EVENT_DATE in partition_columns(spark, table) else []
    return [c for c in spark.table(table).columns if c not in own]


def create_sales_table(spark: SparkSession, table: str) -> None:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}, {EVENT_DATE} date, {RUN_DATE} date) "
        f"USING parquet PARTITIONED BY ({', '.join(BOOKKEEPING)})"
    )


def partition_by_date(spark: SparkSession, table: str) -> str:
    """Give a sales table of another layout the date partitions, keeping its rows."""
    return replace_sales(spark, table, spark.table(table))


def replace_sales(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Replace all rows of a sales table; ``rows`` may be read from the table itself.

    The rows are written to a new table, which then takes the name. The old table
    stays under the returned name until its owner drops it.
    """
    suffix = uuid.uuid4().hex[:12]
    copy, old = f"{table}_by_date_{suffix}", f"{table}_before_{suffix}"
    create_sales_table(spark, copy)
    load_sales_rows(spark, copy, rows, F.col(RUN_DATE) if RUN_DATE in rows.columns else None)
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {copy} RENAME TO {table}")
    return old


def reconcile_sales_schema(spark: SparkSession, table: str, on_mismatch: str = "recreate") -> tuple[list[str], str]:
    """Keep the table when its column names equal the contract as a set, else recreate it.

    Types and column order are ignored, and so are the load bookkeeping
    columns. A kept table without the date partitions is converted to them
    once. With ``on_mismatch="fail"`` a mismatch raises instead of dropping
    the table and its rows.
    """
    if not table_exists(spark, table):
        create_sales_table(spark, table)
        return [], ACTION_CREATED
    existing = table_columns(spark, table)
    if set(existing) == set(SALES_COLUMNS):
        if partition_columns(spark, table) != BOOKKEEPING:
            partition_by_date(spark, table)
        return existing, ACTION_KEPT
    if on_mismatch != "recreate":
        raise SchemaMismatch(f"{table} has columns {existing}, expected {SALES_COLUMNS}")
    spark.sql(f"DROP TABLE {table}")
    create_sales_table(spark, table)
    return existing, ACTION_RECREATED


def with_bookkeeping(sales: DataFrame, run_date: Column | None = None) -> DataFrame:
    """Sales rows in table order, with the date of their order time and the run that loaded them."""
    return sales.select(
        *[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields],
        event_date(F.col("order_ts")).alias(EVENT_DATE),
        (F.lit(None) if run_date is None else run_date).cast("date").alias(RUN_DATE),
    )


def on_dates(column: str, dates: list) -> Column:
    """Whether a date column holds one of ``dates``; ``None`` stands for NULL."""
    found = F.coalesce(F.col(column).isin([F.lit(d).cast("date") for d in dates if d is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in dates else found


def overwrite_partitions(rows: DataFrame, table: str, *clustered_by: str) -> None:
    """Replace the table's partitions that ``rows`` has, in one commit; other partitions stay."""
    spark = rows.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.hint("rebalance", *clustered_by).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def partitions(spark: SparkSession, table: str) -> set[tuple[str | None, ...]]:
    """The values of every partition in the catalog; ``None`` stands for NULL."""
    names = [row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    values = [[part.split("=", 1)[1] for part in name.split("/")] for name in names]
    return {tuple(None if v in ("__HIVE_DEFAULT_PARTITION__", "null") else v for v in row) for row in values}


def drop_partitions(spark: SparkSession, table: str, dropped: set[tuple[str | None, ...]]) -> None:
    if dropped:
        columns = partition_columns(spark, table)
        literal = lambda v: "NULL" if v is None else f"DATE'{v}'"
        specs = [", ".join(f"{c} = {literal(v)}" for c, v in zip(columns, values, strict=True)) for values in dropped]
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs))


def load_sales_rows(spark: SparkSession, table: str, rows: DataFrame, run_date: Column | None = None) -> None:
    """Append sales rows to their partitions (bulk load, by default without a run date)."""
    with_bookkeeping(rows, run_date).hint("rebalance", EVENT_DATE).write.insertInto(table)


def replace_order_dates(spark: SparkSession, table: str, batch: DataFrame, days: list) -> list:
    """Replace the sales of ``days`` with ``batch``, whose ``run_date`` column names each row's run.

    The result is that of loading one day after the other, in order: a day's load
    deletes all rows whose order time falls on it and all rows that an earlier
    load of the day wrote, then adds its own. Rows with another order date, or
    none, are kept beside those of other runs.

    New partitions are written, in one commit, before replaced ones are dropped.
    A load that stops in between loses nothing, and loading again completes it.
    Returns the event dates whose rows changed (``None`` for rows without one).
    """
    days = {str(day) for day in days}
    rows = with_bookkeeping(batch, F.col(RUN_DATE))
    # A later day's load of the same range would delete these.
    rows = rows.where(~(on_dates(EVENT_DATE, sorted(days)) & F.coalesce(F.col(EVENT_DATE) > F.col(RUN_DATE), F.lit(False))))
    written = {
        tuple(None if value is None else str(value) for value in row)
        for row in rows.select(*BOOKKEEPING).distinct().collect()
    }
    overwrite_partitions(rows, table, *BOOKKEEPING)
    replaced = {p for p in partitions(spark, table) if days.intersection(p)} - written
    drop_partitions(spark, table, replaced)
    return sorted(days.union(p[0] for p in written | replaced), key=lambda d: (d is None, d or ""))


def replace_order_date(spark: SparkSession, table: str, batch: DataFrame, day) -> list:
    """Replace the sales of one day; see ``replace_order_dates``."""
    return replace_order_dates(spark, table, batch.withColumn(RUN_DATE, F.lit(str(day)).cast("date")), [day])


def read_sales(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*SALES_COLUMNS)


def read_sales_on(spark: SparkSession, table: str, event_dates: list) -> DataFrame:
    """Sales rows of the given event dates only; the filter prunes partitions."""
    return spark.table(table).where(on_dates(EVENT_DATE, event_dates)).select(*SALES_COLUMNS)


def replace_table(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace a table, schema included, with ``rows`` in one operation."""
    rows.write.mode("overwrite").format("parquet").saveAsTable(table)
