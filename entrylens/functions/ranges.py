"""Range filters that use Parquet predicate pushdown to skip files and pages with no matching lookup keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16


def build_range_filter(
    lookup_df: DataFrame, column: str, *bucket_cols: Column
) -> Column:
    """Build a predicate of at most `MAX_RANGES` ranges covering every value of an integer column in `lookup_df`.

    Each bucket's min and max are collected to the driver, so the number of buckets must be bounded. The widest gaps
    between buckets are excluded.
    """
    ranges = sorted(
        row[-2:]
        for row in lookup_df.groupBy(*bucket_cols)
        .agg(F.min(column), F.max(column))
        .dropna()
        .collect()
    )
    if not ranges:
        return F.lit(False)
    gaps, running_max = [], ranges[0][1]
    for low, high in ranges:
        if low > running_max:
            gaps.append((running_max, low))
        running_max = max(running_max, high)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [ranges[0][0], running_max, *(bound for gap in widest_gaps for bound in gap)]
    )
    return reduce(or_, map(F.col(column).between, bounds[::2], bounds[1::2]))
