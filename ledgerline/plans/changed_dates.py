"""Backfills that clean only the folder dates whose order rows changed.

After every pass the job stores a digest of each date's rows: how many there are, and sums of two hashes of each
row's eight cells. A sum does not depend on the order of rows or on how they are divided into files, and repeated rows
count as often as they occur. The next pass compares digests in one aggregate over the feed and cleans the dates
that differ, so an unchanged history costs a scan but no rewrite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import daily
from ledgerline.schemas import ORDER_COLUMNS

DIGEST_SCHEMA = "date date, rows bigint, digest_1 decimal(38,0), digest_2 decimal(38,0)"
PASS_SCHEMA = "date date, total bigint, clean bigint, rejected bigint, verdict string"


def date_digests(rows: DataFrame) -> DataFrame:
    """One row per folder date that is equal for two sets of rows if they hold the same rows equally often."""
    # NULL and empty cells differ, and a hash of a struct tells ('ab', 'c') from ('a', 'bc').
    cells = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ORDER_COLUMNS]
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)"))
    return rows.groupBy(F.col("folder_date").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), digest(1).cast("decimal(38,0)").alias("digest_1"), digest(2).cast("decimal(38,0)").alias("digest_2")
    )


def clean_changed_dates(spark: SparkSession, rows: DataFrame, lake_paths: daily.OrderLake, seen: str | None, record: str) -> DataFrame:
    """Clean the dates whose rows differ from those in the digests at ``seen``; one verdict row for each.

    ``record`` gets the digests of all dates, for the next pass. It is written last, so a pass that stops midway is
    made up for by the next one. A date whose rows are all gone has nothing to clean and keeps its partitions.
    """
    digests = f"{record}-new"
    date_digests(rows).write.parquet(digests)
    current = spark.read.parquet(digests)
    known = spark.read.parquet(seen) if seen else spark.createDataFrame([], DIGEST_SCHEMA)
    changed = current.exceptAll(known.select(*current.columns)).select(F.col("date").alias("run_date"))
    if changed.isEmpty():
        verdicts = spark.createDataFrame([], PASS_SCHEMA)
    else:
        verdicts = daily.backfill(spark, rows, changed, lake_paths)
    current.write.parquet(record)
    return verdicts
