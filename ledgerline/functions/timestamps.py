"""Order time parsing and calendar helpers.

Order times are ISO text with a 'T' or a space between date and time, optional
fractional seconds and an optional zone suffix. The suffix is dropped without
converting, so the result is the wall-clock time as written
(``timestamp_ntz``). Nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

MICROS_PER_HOUR = 3_600_000_000


def parse_order_ts(text: Column) -> Column:
    """Zoneless timestamp of ISO order-time text; NULL for NULL or unparsable text."""
    return F.when(
        text.rlike(ISO_TIMESTAMP),
        F.regexp_replace(text, ZONE_SUFFIX, "").try_cast("timestamp_ntz"),
    )


def parse_order_ts_strict(text: Column) -> Column:
    """As :func:`parse_order_ts`, but text that does not parse fails the query."""
    parsed = parse_order_ts(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("order_ts is not an ISO timestamp: "), text)),
    ).otherwise(parsed)


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a ``datetime`` or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` for zoneless timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_HOUR)


def hour_start(ts: Column) -> Column:
    """The zoneless timestamp truncated to its hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")
