"""Skew-resistant ordered window functions.

A window partitioned by visitor or session sorts all of a key's rows in one task, which stalls when a relay assigns
one id to a large share of the traffic. This module splits such skewed keys into time slices. Windows run within each
slice, and only the boundary rows are shuffled together to propagate values between slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from entrylens.functions.times import MICROS_PER_MINUTE, floor_to_multiple


@dataclass(frozen=True)
class Timeline:
    """Window operations over rows partitioned by `keys` and sorted by `order`.

    The first `order` column must be a non-null integer timestamp. Rows must be unique on `order` within each key:
    deduplicate first, which also keeps large numbers of duplicates out of the windows.

    If the input has an `is_heavy` column, which must be constant per key, only heavy keys are sliced and the rest
    use a regular window. Without that column, every key is treated as heavy.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_width: int = MICROS_PER_MINUTE

    def with_neighbours(self, df: DataFrame, value_column: str) -> DataFrame:
        """Add `previous` and `following`: the column's lag and lead within each key, null at either end."""
        neighbours = {
            "previous": F.lag(value_column).over(self._whole()),
            "following": F.lead(value_column).over(self._whole()),
        }
        return _apply_with_skew_split(
            df,
            neighbours,
            lambda heavy_df: self._sliced_neighbours(heavy_df, value_column),
        )

    def with_running_sum(
        self, df: DataFrame, value: Column, output_column: str, total: str | None = None
    ) -> DataFrame:
        """Add the inclusive running sum of a non-null value and, optionally, the per-key sum in the column `total`."""
        window_columns = {
            output_column: F.sum(value).over(_cumulative_window(self._whole()))
        }
        sliced_columns = [
            F.coalesce(F.col("_carried") + F.col("_own"), "_own").alias(output_column)
        ]
        if total:
            window_columns[total] = F.sum(value).over(Window.partitionBy(*self.keys))
            sliced_columns.append(F.col("_total").alias(total))

        def compute_by_slice(heavy_df: DataFrame) -> DataFrame:
            return self._across_slices(
                self._within_slices(heavy_df, F.sum(value)), F.sum
            ).select(*df.columns, *sliced_columns)

        return _apply_with_skew_split(df, window_columns, compute_by_slice)

    def as_of(
        self, df: DataFrame, record: Column, output_column: str, wanted: Column
    ) -> DataFrame:
        """Return the `wanted` rows with the running maximum of the non-null records (the latest, if timestamped).

        This is an as-of self-join within each key. Other rows are dropped once their slice has been aggregated.
        """

        def compute_by_slice(heavy_df: DataFrame) -> DataFrame:
            filtered_df = self._within_slices(heavy_df, F.max(record)).filter(
                wanted | F.col("_closes")
            )
            return self._across_slices(filtered_df, F.max).select(
                *df.columns, F.greatest("_carried", "_own").alias(output_column)
            )

        return _apply_with_skew_split(
            df,
            {output_column: F.max(record).over(_cumulative_window(self._whole()))},
            compute_by_slice,
        ).filter(wanted)

    def _sliced_neighbours(self, df: DataFrame, value_column: str) -> DataFrame:
        slice_window = self._inside_slice()
        df = self._by_slice(df).withColumns(
            {
                "previous": F.lag(value_column).over(slice_window),
                "following": F.lead(value_column).over(slice_window),
                "_opens": F.lag(self.order[0]).over(slice_window).isNull(),
                "_closes": F.lead(self.order[0]).over(slice_window).isNull(),
            }
        )
        is_slice_start = F.col("_opens")
        is_slice_end = F.col("_closes")
        boundary_window = self._among(is_slice_start | is_slice_end)
        return df.withColumns(
            {
                "previous": F.when(
                    is_slice_start, F.lag(value_column).over(boundary_window)
                ).otherwise(F.col("previous")),
                "following": F.when(
                    is_slice_end, F.lead(value_column).over(boundary_window)
                ).otherwise(F.col("following")),
            }
        ).drop("_opens", "_closes")

    def _within_slices(self, df: DataFrame, aggregate: Column) -> DataFrame:
        """Add `_own`, the running aggregate within the slice, and `_closes`, which marks the slice's last row."""
        slice_window = self._inside_slice()
        return self._by_slice(df).withColumns(
            {
                "_own": aggregate.over(_cumulative_window(slice_window)),
                "_closes": F.lead(self.order[0]).over(slice_window).isNull(),
            }
        )

    def _across_slices(
        self, df: DataFrame, aggregate_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate earlier slices (`_carried`) and all slices (`_total`) on each slice's last row, then fill the rest."""
        cross_slice_aggregate = aggregate_fn(F.when(F.col("_closes"), F.col("_own")))
        boundary_window = self._among(F.col("_closes"))
        window_frames = {
            "_carried": boundary_window.rowsBetween(Window.unboundedPreceding, -1),
            "_total": boundary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        slice_window = Window.partitionBy(*self.keys, self._slice())
        df = df.withColumns(
            {
                name: cross_slice_aggregate.over(frame)
                for name, frame in window_frames.items()
            }
        )
        return df.withColumns(
            {name: F.max(name).over(slice_window) for name in window_frames}
        )

    def _slice(self) -> Column:
        return floor_to_multiple(F.col(self.order[0]), self.slice_width)

    def _by_slice(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice. Spark would otherwise reuse a partitioning by key alone, e.g. after a join."""
        return df.repartition(*self.keys, self._slice())

    def _whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, self._slice()).orderBy(*self.order)

    def _among(self, is_boundary: Column) -> WindowSpec:
        """Return a window that puts a key's boundary rows in one partition and partitions all other rows by slice."""
        return Window.partitionBy(
            *self.keys, F.when(~is_boundary, self._slice())
        ).orderBy(*self.order)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _apply_with_skew_split(
    df: DataFrame,
    window_columns: dict[str, Column],
    compute_by_slice: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if "is_heavy" not in df.columns:
        return compute_by_slice(df)
    return (
        df.filter("NOT is_heavy")
        .withColumns(window_columns)
        .unionByName(compute_by_slice(df.filter("is_heavy")))
    )
