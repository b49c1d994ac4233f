"""Keep one valid row per order id.

The survivor of a (date, order_id) group is its smallest row, compared column
by column in file order with NULL first and text by code point, so the result
does not depend on partitioning or reruns. It is the first row of a window over
the key ordered by those columns; Spark plans the ``row_number() = 1`` filter
as a group limit that already runs in every input partition before the
shuffle, so a key holding a large share of the rows is reduced to one row per
partition before it moves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import ORDER_PAYLOAD, TYPED_ORDER_COLUMNS

RANK = "_survivor_rank"


def keep_one_per_order(valid: DataFrame, keys: tuple[str, ...] = ("date", "order_id")) -> DataFrame:
    """One row per key among valid rows: the smallest by the payload columns."""
    payload = [c for c in ORDER_PAYLOAD if c not in keys and c in valid.columns]
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in payload])
    ranked = valid.withColumn(RANK, F.row_number().over(order))
    columns = [c for c in TYPED_ORDER_COLUMNS if c in valid.columns]
    return ranked.where(F.col(RANK) == 1).select(*columns)
