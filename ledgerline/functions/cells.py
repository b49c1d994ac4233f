"""Typing of order file cells.

Landed order files carry every cell as text. These expressions give a cell the
type of the fixed order schema the way a PERMISSIVE CSV read with that schema
does: an empty or missing cell is NULL, and a cell that does not parse becomes
NULL while its row survives to be judged by the validation rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text with an optional sign; the value must also fit 32 bits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Decimal text with an optional sign and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of the special double values in order files: not-a-number,
# positive infinity and negative infinity.
NAN_TEXT = "NaN"
POSITIVE_INF_TEXT = "Inf"
NEGATIVE_INF_TEXT = "-Inf"


def text_cell(cell: Column) -> Column:
    """Text as landed, with an empty cell read as NULL."""
    return F.when(cell != "", cell)


def int_cell(cell: Column) -> Column:
    """32-bit integer of whole-number text, else NULL ('2.0', 'two' and overflow give NULL)."""
    return F.when(cell.rlike(WHOLE_NUMBER), cell.try_cast("int"))


def double_cell(cell: Column) -> Column:
    """Double of decimal text, NaN and infinities by their file spelling, else NULL."""
    return (
        F.when(cell == NAN_TEXT, F.lit(float("nan")))
        .when(cell == POSITIVE_INF_TEXT, F.lit(float("inf")))
        .when(cell == NEGATIVE_INF_TEXT, F.lit(float("-inf")))
        .when(cell.rlike(DECIMAL_NUMBER), cell.try_cast("double"))
    )
