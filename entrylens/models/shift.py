"""Attribute day-over-day conversion rate changes to traffic segments."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import session_counts, sum_columns
from entrylens.runtime import materialise

DIMENSIONS = [
    "entry_page",
    "id_tracking",
    "univers_affichage",
    "demande_intention",
    "device",
]

# Replaces missing dimension values, since null means that a segment does not filter on the dimension.
NULL_PLACEHOLDER = "(none)"

_DAY_COUNT_COLUMNS = ["sessions", "converted_sessions"]
_COUNT_COLUMNS = [
    "previous_sessions",
    "previous_converted_sessions",
    *_DAY_COUNT_COLUMNS,
]


def explain_shifts(
    sessions: DataFrame, top_n: int = 3, max_conditions: int = 3, min_sessions: int = 20
) -> DataFrame:
    """Return up to `top_n` segments per day that best explain its change in conversion rate.

    Days are skipped if the previous day has no sessions.

    A segment filters on up to `max_conditions` dimensions. Its excess conversions are those above what the previous
    day's overall rate predicts. Its `contribution`, in percentage points, is that excess divided by the day's total
    sessions, minus the same figure for the previous day. Contributions of disjoint segments covering all sessions sum
    to the day's `rate_change`. Each decomposes into a `mix_effect` (change in traffic share) and a `rate_effect`
    (change in the segment's conversion rate).

    Selection is greedy: the segment whose contribution has the highest `z_score` in the direction of the change ranks
    first, and its sessions are excluded before the next is selected. Many segments are tested, so a score below about
    4 may be due to chance.
    """
    counts = materialise(_build_day_over_day_counts(sessions), "cells")
    daily_totals = materialise(_compute_daily_totals(counts), "days")
    results = []
    for rank in range(1, top_n + 1):
        # Daily totals and top segments have one row per day, so both are safe to broadcast.
        segments = _aggregate_segments(counts, max_conditions).join(
            F.broadcast(daily_totals), "event_date"
        )
        eligible = segments.filter(
            F.col("sessions") + F.col("previous_sessions") >= min_sessions
        )
        top_segments = materialise(
            _get_top_segment_per_day(_with_effects(eligible)), "segments"
        )
        results.append(
            top_segments.select("event_date", F.lit(rank).alias("place"), "pick.*")
        )
        mismatches = [
            F.col("pick")[name].isNotNull() & (F.col("pick")[name] != F.col(name))
            for name in DIMENSIONS
        ]
        counts = (
            counts.join(F.broadcast(top_segments), "event_date")
            .filter(reduce(or_, mismatches))
            .drop("pick")
        )
    return reduce(DataFrame.unionByName, results).orderBy("event_date", "place")


def _build_day_over_day_counts(sessions: DataFrame) -> DataFrame:
    """Count sessions per dimension combination, emitting one row for the day and one as the next day's baseline."""
    counts = (
        sessions.fillna(NULL_PLACEHOLDER, DIMENSIONS)
        .groupBy("event_date", *DIMENSIONS)
        .agg(*session_counts())
    )
    lag = F.col("lag")
    return counts.withColumn("lag", F.explode(F.lit([0, 1]))).select(
        F.date_add("event_date", lag).alias("event_date"),
        *DIMENSIONS,
        *((F.col(name) * lag).alias(f"previous_{name}") for name in _DAY_COUNT_COLUMNS),
        *((F.col(name) * (1 - lag)).alias(name) for name in _DAY_COUNT_COLUMNS),
    )


def _compute_daily_totals(counts: DataFrame) -> DataFrame:
    totals = (
        counts.groupBy("event_date")
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .filter("sessions > 0 AND previous_sessions > 0")
    )
    return totals.selectExpr(
        "event_date",
        "double(sessions) AS size",
        "double(previous_sessions) AS previous_size",
        "converted_sessions / sessions AS rate",
        "previous_converted_sessions / previous_sessions AS previous_rate",
    )


def _aggregate_segments(counts: DataFrame, max_conditions: int) -> DataFrame:
    grouping_sets = [
        ["event_date", *dims]
        for n in range(1, max_conditions + 1)
        for dims in combinations(DIMENSIONS, n)
    ]
    return counts.groupingSets(grouping_sets, "event_date", *DIMENSIONS).agg(
        *sum_columns(*_COUNT_COLUMNS)
    )


def _with_effects(segments: DataFrame) -> DataFrame:
    baseline = F.col("previous_rate")
    rate_change = F.col("rate") - F.col("previous_rate")

    def compute_excess_rate(prefix: str) -> tuple[Column, Column]:
        """Return one day's excess conversion rate and its variance, floored at the variance under the day's rate."""
        sessions, converted, total, rate = (
            F.col(prefix + name) for name in (*_DAY_COUNT_COLUMNS, "size", "rate")
        )
        sum_squares = (
            converted * (1 - baseline) ** 2 + (sessions - converted) * baseline**2
        )
        return (converted - baseline * sessions) / total, F.greatest(
            sum_squares, sessions * rate * (1 - rate)
        ) / total**2

    (current, current_var), (previous, previous_var) = compute_excess_rate(
        ""
    ), compute_excess_rate("previous_")
    # A new segment has no previous rate, so its entire contribution is mix effect.
    segment_rates = (
        F.try_divide(f"{prefix}converted_sessions", f"{prefix}sessions")
        for prefix in ("previous_", "")
    )
    segment_baseline = F.coalesce(*segment_rates)
    mix = (
        F.col("sessions") / F.col("size")
        - F.col("previous_sessions") / F.col("previous_size")
    ) * (segment_baseline - baseline)
    return segments.select(
        "event_date",
        F.concat_ws(
            " and ", *(F.concat(F.lit(f"{name} = "), name) for name in DIMENSIONS)
        ).alias("segment"),
        *DIMENSIONS,
        *_COUNT_COLUMNS,
        (100 * rate_change).alias("rate_change"),
        (100 * (current - previous)).alias("contribution"),
        (100 * mix).alias("mix_effect"),
        (100 * (current - previous - mix)).alias("rate_effect"),
        F.try_divide(
            F.signum(rate_change) * (current - previous),
            F.sqrt(current_var + previous_var),
        ).alias("z_score"),
    )


def _get_top_segment_per_day(segments: DataFrame) -> DataFrame:
    """Return the segment with the highest positive z-score per day, breaking ties by fewest conditions."""
    num_conditions = sum(F.col(name).isNotNull().cast("int") for name in DIMENSIONS)
    top_segment = F.min_by(
        F.struct(*segments.columns[1:]),
        F.struct(-F.col("z_score"), num_conditions, *DIMENSIONS),
    )
    return (
        segments.filter(F.col("z_score") > 0)
        .groupBy("event_date")
        .agg(top_segment.alias("pick"))
    )
