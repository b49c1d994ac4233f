"""Exact money.

A double price is turned into a decimal from its shortest round-trip decimal
form and rounded half away from zero, so 1.005 becomes 1.01. This is what a
Spark cast from double to decimal does. A value that does not fit the decimal
type fails the query instead of turning into NULL, whatever the session's ANSI
setting; NaN becomes NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(value: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal of a double amount, rounded to ``scale`` places; overflow raises."""
    target = f"decimal({precision},{scale})"
    rounded = value.try_cast(target)
    return F.when(
        value.isNotNull() & ~F.isnan(value) & rounded.isNull(),
        F.raise_error(F.concat(F.lit(f"value does not fit {target}: "), value.cast("string"))),
    ).otherwise(rounded)


def money_from_text_form(value: Column, precision: int = 20, scale: int = 2) -> Column:
    """Decimal of a finite double rounded half away from zero; NULL for NULL, NaN and infinities."""
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value.try_cast(f"decimal({precision},{scale})"))
