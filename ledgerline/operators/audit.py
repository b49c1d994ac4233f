"""Per-date audit counts and the publishing gates.

``clean`` is the number of distinct order ids among a date's valid rows. It is
computed by first grouping on (date, valid id) and then on date, which avoids
the row expansion of a distinct aggregate next to plain counts. Rejected rows
share the NULL id of their date; partial aggregation collapses that group in
every input partition before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.validate import REASON_COLUMN

DEFAULT_REJECT_THRESHOLD = 0.05

# Verdicts of a date's run.
VERDICT_OK = "ok"
VERDICT_NO_INPUT = "no_input"
VERDICT_REJECT_RATE = "reject_rate"


def audit_by_date(tagged: DataFrame, date_col: str = "date") -> DataFrame:
    """total, clean, rejected and duplicates_removed per date of tagged rows."""
    rejected = F.col(REASON_COLUMN) != ""
    keyed = tagged.select(
        F.col(date_col).alias("date"),
        F.when(~rejected, F.col("order_id")).alias("_valid_id"),
        rejected.cast("long").alias("_rejected"),
    )
    per_id = keyed.groupBy("date", "_valid_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_rejected").alias("_rejected")
    )
    per_date = per_id.groupBy("date").agg(
        F.sum("_rows").alias("total"),
        F.count("_valid_id").alias("clean"),
        F.sum("_rejected").alias("rejected"),
    )
    return per_date.select(
        "date",
        "total",
        "clean",
        "rejected",
        (F.col("total") - F.col("clean") - F.col("rejected")).alias("duplicates_removed"),
    )


def reject_rate_gate(audit: DataFrame, threshold: float = DEFAULT_REJECT_THRESHOLD) -> DataFrame:
    """reject_rate = rejected / total; a date passes when the rate is at most ``threshold``."""
    rate = F.col("rejected").cast("double") / F.col("total").cast("double")
    return audit.select(
        "date",
        "total",
        "rejected",
        rate.alias("reject_rate"),
        (rate <= F.lit(threshold)).alias("passes"),
    )


def verdict(total: Column, rejected: Column, threshold: float = DEFAULT_REJECT_THRESHOLD) -> Column:
    """'no_input' for an empty date, 'reject_rate' above the threshold, else 'ok'."""
    total = F.coalesce(total, F.lit(0))
    return (
        F.when(total == 0, F.lit(VERDICT_NO_INPUT))
        .when(F.coalesce(rejected, F.lit(0)).cast("double") / total > F.lit(threshold), F.lit(VERDICT_REJECT_RATE))
        .otherwise(F.lit(VERDICT_OK))
    )
