"""The input tables: one Parquet dataset per table name under a data folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_rows")


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_files")


def warehouse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_sales")


def sample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_sales")


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_calendar")
