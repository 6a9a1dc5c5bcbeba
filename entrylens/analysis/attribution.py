"""Cross-session attribution of conversions to the tracking codes that preceded them.

A conversion's touches are the visitor's distinct tracking hits within the lookback window. Joining conversions to
touches would be quadratic for a heavy visitor. Instead, each visitor's touches are numbered, each conversion maps to
a range of touch numbers, and a running sum over the range boundaries computes the credit for each touch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import (
    purchase_time,
    sum_columns,
    timestamped_struct,
)
from entrylens.functions.times import MICROS_PER_DAY
from entrylens.operators.heavy_visitors import (
    HeavyVisitorLookup,
    any_heavy,
    with_is_heavy,
)
from entrylens.operators.sessions import SESSION_KEYS
from entrylens.operators.timeline import Timeline
from entrylens.runtime import materialise

TOUCHES_PER_SLICE = 10_000

# Sort order for equal timestamps: window start, touch, window end, because both lookback bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = 0, 1, 2
_CREDIT_COLUMNS = ["first_touch", "last_touch", "linear_credit"]


def touch_credits(
    hits: DataFrame,
    heavy_lookup: HeavyVisitorLookup = None,
    lookback: int = 7 * MICROS_PER_DAY,
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per tracking code.

    Conversions with no touches are attributed to a null code. The lookback window spans multiple days, so
    `heavy_lookup` must be computed across all days.
    """
    hits = with_is_heavy(
        hits.filter(F.col("user_pseudo_id").isNotNull()), heavy_lookup, by_day=False
    )
    is_touch = F.col("kind") == _TOUCH
    has_touches = F.col("first") <= F.col("last")
    timeline = Timeline(["user_pseudo_id"], ["event_timestamp", "kind", "id_tracking"])
    events = materialise(
        timeline.with_running_sum(
            _build_attribution_events(hits, lookback), is_touch.cast("bigint"), "number"
        ),
        "touches",
    )
    ranges = _get_touch_ranges(events.filter(~is_touch), lookback)
    attributed = _assign_touch_credits(
        events.filter(is_touch), ranges.filter(has_touches)
    )
    unattributed = ranges.filter(~has_touches).select(
        *(F.col("conversions").alias(name) for name in _CREDIT_COLUMNS)
    )
    return (
        attributed.unionByName(unattributed, allowMissingColumns=True)
        .groupBy("id_tracking")
        .agg(*sum_columns(*_CREDIT_COLUMNS))
    )


def _build_attribution_events(hits: DataFrame, lookback: int) -> DataFrame:
    """Return each visitor's distinct touches and the start and end events of each conversion's lookback window."""
    # Compute both in one aggregation: each hit is grouped by session, and tracking hits are also grouped by touch.
    as_touch = F.col("as_touch")
    touch_flags = F.when(F.col("is_tracking"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    touch = timestamped_struct(as_touch, "user_pseudo_id", "id_tracking").alias("touch")
    touches_and_sessions = (
        hits.withColumn("as_touch", F.explode(touch_flags))
        .filter(as_touch | F.col("session_key").isNotNull())
        .groupBy(touch, F.when(~as_touch, F.struct(*SESSION_KEYS)))
        .agg(
            F.min("user_pseudo_id").alias("user_pseudo_id"),
            purchase_time(),
            any_heavy(),
        )
    )
    timestamps_by_kind = F.array(
        F.col("purchase_time") - lookback, "touch.event_timestamp", "purchase_time"
    )
    return (
        touches_and_sessions.select(
            "*",
            "touch.id_tracking",
            F.posexplode(timestamps_by_kind).alias("kind", "event_timestamp"),
        )
        .filter(F.col("event_timestamp").isNotNull())
        .groupBy("user_pseudo_id", "event_timestamp", "kind", "id_tracking")
        .agg(F.count("*").alias("copies"), any_heavy())
    )


def _get_touch_ranges(boundary_events: DataFrame, lookback: int) -> DataFrame:
    """Return the conversion count and the `first` and `last` touch numbers per visitor and purchase time."""
    purchase_timestamp = F.col("event_timestamp") + F.when(
        F.col("kind") == _CLOSES, 0
    ).otherwise(lookback)
    return boundary_events.groupBy(
        "user_pseudo_id", purchase_timestamp.alias("purchase_time")
    ).agg(
        (F.min("number") + 1).alias("first"),
        F.max("number").alias("last"),
        F.max("copies").alias("conversions"),
        any_heavy(),
    )


def _assign_touch_credits(touches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return first-touch, last-touch and linear credit for each touch covered by at least one range."""

    def build_boundary(
        number: Column,
        first: Column | int = 0,
        last: Column | int = 0,
        delta: Column | int = 0,
    ) -> Column:
        fields = {
            "number": number,
            "first_touch": first,
            "last_touch": last,
            "change": delta,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    conversions = F.col("conversions")
    # Add each share at the start of its range and subtract it after the end; decimals make the two cancel exactly.
    share = (conversions / (F.col("last") - F.col("first") + 1)).cast("decimal(38,18)")
    boundaries = F.array(
        build_boundary(F.col("first"), first=conversions, delta=share),
        build_boundary(F.col("last"), last=conversions),
        build_boundary(F.col("last") + 1, delta=-share),
    )
    credit_deltas = (
        ranges.select("user_pseudo_id", "is_heavy", F.inline(boundaries))
        .unionByName(
            touches.select("user_pseudo_id", "is_heavy", "number", "id_tracking"),
            allowMissingColumns=True,
        )
        .groupBy("user_pseudo_id", "number")
        .agg(
            F.max("id_tracking").alias("id_tracking"),
            *sum_columns("first_touch", "last_touch", "change"),
            any_heavy(),
        )
        .fillna(0)
    )
    return (
        Timeline(["user_pseudo_id"], ["number"], TOUCHES_PER_SLICE)
        .with_running_sum(credit_deltas, F.col("change"), "linear_credit")
        .filter(F.col("linear_credit") > 0)
        .select(
            "id_tracking",
            "first_touch",
            "last_touch",
            F.col("linear_credit").cast("double"),
        )
    )
