"""Assign global row numbers without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.runtime import materialise

# monotonically_increasing_id stores the row index in these low bits and the partition id in the bits above.
_ROW_BITS = 33


def with_sort_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Add increasing, non-consecutive ids in global sort order. The ids are only stable once materialised."""
    return df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())


def numbered(df: DataFrame, id_column: str, *order_by: str) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers using a distributed sort, and return the result with its row count."""
    sorted_df = materialise(with_sort_id(df, id_column, *order_by), "numbered")
    partition_id = F.shiftright(id_column, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return (
        sorted_df.withColumn(
            id_column, partition_offset + F.col(id_column) % (1 << _ROW_BITS)
        ),
        offsets[-1],
    )
