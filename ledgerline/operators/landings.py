"""Order file landings against the run calendar.

The run calendar has one row per scheduled date, so joins against it are small
on one side; Spark's planner broadcasts it when its measured size is under the
broadcast threshold and shuffles otherwise. Landings are aggregated per date or
file name before any join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timestamps import hours_between, parse_order_ts
from ledgerline.operators import audit
from ledgerline.operators.validate import REASON_COLUMN


def late_file_landings(files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Landings after their run stopped waiting, with fractional hours late."""
    joined = files.join(calendar, files["folder_date"] == calendar["run_date"], "inner")
    late = joined.where(F.col("landed_at") > F.col("wait_until"))
    return late.select(
        "file_name",
        "folder_date",
        "landed_at",
        hours_between(F.col("wait_until"), F.col("landed_at")).alias("hours_late"),
    )


def first_landings(files: DataFrame) -> DataFrame:
    return files.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def missing_input_dates(calendar: DataFrame, files: DataFrame) -> DataFrame:
    """Run dates with no landing at or before their waiting deadline."""
    firsts = first_landings(files)
    joined = calendar.join(firsts, calendar["run_date"] == firsts["folder_date"], "left")
    missing = joined.where(
        F.col("first_landed_at").isNull() | (F.col("first_landed_at") > F.col("wait_until"))
    )
    return missing.select("run_date", "first_landed_at")


def file_arrivals(firsts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per folder date (from :func:`first_landings`): landings, first and last landing,
    and whether the first beat the run's deadline (NULL for a date off the calendar)."""
    joined = firsts.join(calendar, firsts["folder_date"] == calendar["run_date"], "left")
    return joined.select(
        "folder_date",
        "landings",
        "first_landed_at",
        "last_landed_at",
        F.when(F.col("run_date").isNotNull(), F.col("first_landed_at") <= F.col("wait_until")).alias("on_time"),
    )


def rewritten_files(files: DataFrame) -> DataFrame:
    """File names written more than once, with their landing span and distinct contents."""
    per_version = files.groupBy("file_name", "etag").agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")
    )
    per_name = per_version.groupBy("file_name").agg(
        F.sum("_n").alias("landings"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
        F.count("etag").alias("contents"),
    )
    return per_name.where(F.col("landings") >= 2)


def order_rows_by_file(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Data rows and landings per landed file name; header-only files count 0 rows."""
    names = files.groupBy("file_name").agg(
        F.min("folder_date").alias("folder_date"), F.count(F.lit(1)).alias("landings")
    )
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    joined = names.join(counts, "file_name", "left")
    return joined.select(
        "file_name", "folder_date", F.coalesce(F.col("data_rows"), F.lit(0)).alias("data_rows"), "landings"
    )


def empty_input_gate(calendar: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run date, the order rows to process and whether there are any."""
    counts = rows.groupBy("folder_date").agg(F.count(F.lit(1)).alias("_total"))
    joined = calendar.join(counts, calendar["run_date"] == counts["folder_date"], "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    return joined.select("run_date", total.alias("total"), (total > 0).alias("has_input"))


def order_landing_latency(valid: DataFrame, files: DataFrame) -> DataFrame:
    """Per folder date: valid rows, how many have both an order time and a landed file, and the
    mean, smallest and largest hours from order time to the first landing of the carrying file.

    Landings are reduced to one row per file before the join, so the joined
    side grows with the number of files, not rows.
    """
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("_landed"))
    timed = valid.join(first, "file_name", "left").select(
        "date", hours_between(parse_order_ts(F.col("order_ts")), F.col("_landed")).alias("_hours")
    )
    return timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count("_hours").alias("timed_rows"),
        F.avg("_hours").alias("mean_hours"),
        F.min("_hours").alias("min_hours"),
        F.max("_hours").alias("max_hours"),
    )


def nightly_run_replay(tagged: DataFrame, files: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each scheduled run decided on the files landed when it started, and the orders it missed.

    A run starts when due if the date has a file by then, else at the date's
    first landing within its waiting time. ``tagged`` has the ``file_name`` of
    every row; a file without a landing record counts as landed in time.
    """
    landed = files.groupBy("file_name").agg(F.min("landed_at").alias("_landed"))
    row_files = tagged.select("file_name", F.col("date").alias("folder_date")).distinct()
    unrecorded = row_files.join(landed, "file_name", "left_anti").select("folder_date", F.lit(True).alias("_early"))
    firsts = (
        files.select("folder_date", "landed_at", F.lit(False).alias("_early"))
        .unionByName(unrecorded, allowMissingColumns=True)
        .groupBy("folder_date")
        .agg(F.min("landed_at").alias("_first"), F.bool_or("_early").alias("_early"))
    )
    starts = calendar.join(firsts, calendar["run_date"] == firsts["folder_date"], "left").select(
        "run_date",
        F.when(F.col("_early") | (F.col("_first") <= F.col("due_at")), F.col("due_at"))
        .when(F.col("_first") <= F.col("wait_until"), F.col("_first"))
        .alias("started_at"),
    )

    rejected = F.col(REASON_COLUMN) != ""
    timed = tagged.join(landed, "file_name", "left").join(starts.withColumnRenamed("run_date", "date"), "date")
    in_time = F.coalesce(F.coalesce("_landed", "started_at") <= F.col("started_at"), F.lit(False))
    per_id = timed.groupBy("date", F.when(~rejected, F.col("order_id")).alias("_valid_id")).agg(
        F.count_if(in_time).alias("_rows"), F.count_if(in_time & rejected).alias("_rejected")
    )
    per_date = per_id.groupBy("date").agg(
        F.sum("_rows").alias("_total"),
        F.count(F.when(F.col("_rows") > 0, F.col("_valid_id"))).alias("_clean"),
        F.sum("_rejected").alias("_rejected"),
        F.count("_valid_id").alias("_orders"),
    )
    runs = starts.join(per_date, starts["run_date"] == per_date["date"], "left").na.fill(0)
    verdict = F.when(F.col("started_at").isNull(), F.lit("timed_out")).otherwise(
        audit.verdict(F.col("_total"), F.col("_rejected"))
    )
    published = F.when(F.col("verdict") == audit.VERDICT_OK, F.col("_clean")).otherwise(0)
    return runs.withColumn("verdict", verdict).select(
        "run_date",
        "started_at",
        "verdict",
        F.col("_total").alias("total"),
        F.col("_clean").alias("clean"),
        F.col("_rejected").alias("rejected"),
        (F.col("_orders") - published).alias("missed_orders"),
    )
