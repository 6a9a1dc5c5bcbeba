"""Bounded top-k selection from a count table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the rows whose `count` exceeds the lowest threshold that keeps at most `limit` rows.

    Only the distinct counts are collected to the driver. If the counts sum to n, there are fewer than sqrt(2n).
    """
    cumulative_rows = 0
    for count, num_rows in sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts_df.filter(F.col("count") > count)
    return counts_df
