"""Date-partitioned Parquet outputs of the cleaning job.

Outputs live under a root folder with one ``date=YYYY-MM-DD`` folder per date,
so a reader of the root gets ``date`` back as a partition column and a filter
on it prunes folders. Writing one date replaces only that date's folder;
writing many dates at once uses dynamic partition overwrite, which replaces
exactly the dates present in the written rows in one job commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "date"


def partition_path(root: str, day) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={day}"


def overwrite_date(rows: DataFrame, root: str, day) -> None:
    """Replace one date's folder with ``rows`` (an empty frame leaves an empty partition)."""
    body = rows.drop(PARTITION) if PARTITION in rows.columns else rows
    body.write.mode("overwrite").parquet(partition_path(root, day))


def overwrite_dates(rows: DataFrame, root: str, partition: str = PARTITION) -> None:
    """Replace the folders of every date present in ``rows``; other dates stay.

    Rows are clustered by date with a rebalance, so each date is written by
    few tasks instead of every task writing a small file into every date, and
    adaptive execution splits a date holding a large share of the rows across
    several tasks instead of one.
    """
    write_dates(rows.hint("rebalance", partition), root, partition)


def write_dates(rows: DataFrame, root: str, partition: str = PARTITION) -> None:
    """Like ``overwrite_dates`` for rows that are already gathered by date: each task writes the dates it holds."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(root)
    )


def read_date(spark: SparkSession, root: str, day) -> DataFrame:
    """Read back one date's stored rows, with ``date`` as a column."""
    return spark.read.parquet(partition_path(root, day)).withColumn(PARTITION, F.lit(str(day)).cast("date"))


def read_dates(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole date-partitioned output; with ``schema``, no rows when nothing was written yet."""
    if schema is not None and not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema is not None else reader).parquet(root)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def date_exists(spark: SparkSession, root: str, day) -> bool:
    """Whether the date's folder exists, without listing other dates."""
    return path_exists(spark, partition_path(root, day))


def empty_dates(template: DataFrame, root: str, days) -> None:
    """Leave no rows for ``days`` under ``root``, writing only where a date folder exists.

    Dynamic partition overwrite cannot empty a partition, so each existing
    date gets an overwrite with no rows; absent dates need nothing.
    """
    spark = template.sparkSession
    empty = template.where(F.lit(False))
    for day in days:
        if date_exists(spark, root, day):
            overwrite_date(empty, root, day)
