"""Data quality checks for the funnels: late-arriving hits, missing session ids, sessions split at midnight and bots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns, timestamped_struct
from entrylens.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_to_multiple,
    utc_micros,
)
from entrylens.operators.duplicates import repeat_rows
from entrylens.operators.funnels import start_funnel, tracked_funnel
from entrylens.operators.heavy_visitors import (
    HeavyVisitorLookup,
    any_heavy,
    with_is_heavy,
)
from entrylens.operators.hits import FLAT_COLUMNS
from entrylens.operators.joins import SaltedLookup, align_by_key
from entrylens.operators.report import REPORT_KEYS, with_variant
from entrylens.operators.start_sessions import start_sessions
from entrylens.operators.timeline import Timeline
from entrylens.operators.tracked_sessions import tracked_sessions
from entrylens.runtime import materialise
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.schemas import REPORT_SCHEMA, REPORT_MEASURES_SCHEMA

_FUNNEL_INPUT_COLUMNS = [
    *FLAT_COLUMNS,
    "device",
    "is_page_view",
    "is_start",
    "is_tracked_event",
    "is_test",
    "states_intent",
]


def late_arrivals(hits: DataFrame, load_hour: int = 4) -> DataFrame:
    """Summarise, per day, the late data a job misses if it reads the shard once, at `load_hour` UTC the next day."""
    received_micros = utc_micros(F.col("received_at"))
    is_late = (
        received_micros
        >= (F.unix_date("event_date") + 1) * F.lit(MICROS_PER_DAY)
        + load_hour * MICROS_PER_HOUR
    )
    sessions = hits.groupBy("event_date", "session_key").agg(
        F.count("*").alias("hits"),
        F.count_if(is_late).alias("late_hits"),
        F.min(F.when(F.col("is_converting"), is_late)).alias("converts_only_late"),
        F.max(received_micros - F.col("event_timestamp")).alias("delay"),
    )
    has_session_key = F.col("session_key").isNotNull()
    return sessions.groupBy("event_date").agg(
        *sum_columns("hits", "late_hits"),
        F.count_if(has_session_key & (F.col("late_hits") > 0)).alias("late_sessions"),
        F.count_if(has_session_key & F.col("converts_only_late")).alias(
            "missed_conversions"
        ),
        F.max("delay").alias("max_delay_micros"),
    )


def repaired_sessions(
    hits: DataFrame,
    heavy_lookup: HeavyVisitorLookup = None,
    lookback: int = 30 * MICROS_PER_MINUTE,
    keep: Sequence[str] = ("event_name", "is_converting"),
) -> DataFrame:
    """Return hits that have a visitor but no session id, with the visitor's latest session key in the lookback window.

    The window can cross midnight, so `heavy_lookup` must be computed across all days.
    """
    is_orphan = F.col("session_key").isNull()
    event_time = F.col("event_timestamp")
    # Hits with a session key have a null `orphan`, so they collapse to one row per timestamp that sorts before orphans.
    orphan = F.when(is_orphan, F.struct(*keep)).alias("orphan")
    grouped_hits = (
        with_is_heavy(
            hits.filter(F.col("user_pseudo_id").isNotNull()), heavy_lookup, by_day=False
        )
        .groupBy("user_pseudo_id", "event_timestamp", orphan)
        .agg(
            F.max("session_key").alias("session_key"),
            F.count("*").alias("copies"),
            any_heavy(),
        )
    )
    timeline = Timeline(["user_pseudo_id"], ["event_timestamp", "orphan"])
    orphans = timeline.as_of(
        grouped_hits,
        timestamped_struct(~is_orphan, "session_key"),
        "latest",
        wanted=is_orphan,
    )
    repaired_key = F.when(
        F.col("latest.event_timestamp") >= event_time - lookback,
        F.col("latest.session_key"),
    )
    return repeat_rows(orphans, "copies").select(
        "user_pseudo_id",
        "event_timestamp",
        "orphan.*",
        repaired_key.alias("repaired_session_key"),
    )


def funnels_after_repair(
    hits: DataFrame, heavy_lookup: SaltedLookup, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare both funnels' measures before (`published_*`) and after (`repaired_*`) recovering missing session keys."""
    passthrough_columns = [
        name
        for name in _FUNNEL_INPUT_COLUMNS
        if name not in ("user_pseudo_id", "event_timestamp", "session_key")
    ]
    recovered = repaired_sessions(
        hits, heavy_lookup, keep=passthrough_columns
    ).withColumnRenamed("repaired_session_key", "session_key")
    recovered = materialise(
        recovered.filter(F.col("session_key").isNotNull()), "recovered"
    )

    def build_funnels(input_hits: DataFrame) -> DataFrame:
        start_report = start_funnel(start_sessions(input_hits), settings).to(
            REPORT_SCHEMA
        )
        return with_variant(
            start_report.unionByName(
                tracked_funnel(tracked_sessions(input_hits, heavy_lookup), settings)
            )
        )

    reports = {
        "published": build_funnels(hits),
        "repaired": build_funnels(hits[_FUNNEL_INPUT_COLUMNS].unionByName(recovered)),
    }
    measures = (
        F.col(version)[name].alias(f"{version}_{name}")
        for name in REPORT_MEASURES_SCHEMA.names
        for version in reports
    )
    return align_by_key(REPORT_KEYS, REPORT_MEASURES_SCHEMA.names, **reports).select(
        *REPORT_KEYS, *measures
    )


def midnight_splits(sessions: DataFrame) -> DataFrame:
    """Find session keys that span multiple days, and count conversions that lose an earlier day's tracking code."""
    event_date = F.col("event_date")
    is_tracked = F.col("id_tracking").isNotNull()
    first_tracked_date = F.min(F.when(is_tracked, event_date)).over(
        Window.partitionBy("session_key")
    )
    return (
        sessions.withColumn(
            "is_orphaned",
            F.col("is_converted") & ~is_tracked & (first_tracked_date < event_date),
        )
        .groupBy("session_key")
        .agg(
            F.min(event_date).alias("first_date"),
            F.max(event_date).alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("hits").alias("hits"),
            F.max("is_converted").alias("is_converted"),
            F.count_if("is_orphaned").alias("orphaned_conversions"),
        )
        .filter(F.col("day_count") > 1)
    )


def robots(
    hits: DataFrame, min_burst: int = 20, window_micros: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Detect bots: visitor-days with at least `min_burst` distinct page views in less than `window_micros`.

    The sliding-window count is a running sum: +1 for each view and -1 when it expires. Time is split into buckets, and
    views still active at the start of a bucket are carried over into it, so each bucket can be summed independently.
    """
    visitor_day_keys = ["user_pseudo_id", "event_date"]
    bucket_width = 2 * window_micros
    views = hits.filter("is_page_view AND user_pseudo_id IS NOT NULL")
    views = views.select(
        *visitor_day_keys, "event_timestamp", "page_location", "page"
    ).distinct()
    start = F.col("event_timestamp")
    end = start + window_micros
    boundary = floor_to_multiple(end, bucket_width)
    deltas = F.array(
        F.struct(
            start.alias("time"), F.lit(1).alias("change"), F.lit(True).alias("is_view")
        ),
        F.struct(
            F.when(start < boundary, boundary).alias("time"),
            F.lit(1).alias("change"),
            F.lit(False).alias("is_view"),
        ),
        F.struct(
            end.alias("time"), F.lit(-1).alias("change"), F.lit(False).alias("is_view")
        ),
    )
    bucket_window = Window.partitionBy(
        *visitor_day_keys, floor_to_multiple(F.col("time"), bucket_width)
    ).orderBy("time")
    return (
        views.select(*visitor_day_keys, "page", F.inline(deltas))
        .filter(F.col("time").isNotNull())
        .withColumn("page", F.when(F.col("is_view"), F.col("page")))
        .withColumn("burst", F.sum("change").over(bucket_window))
        .filter("is_view")
        .groupBy(*visitor_day_keys)
        .agg(
            F.max("burst").alias("peak_views"),
            F.count("*").alias("page_views"),
            F.count_distinct("page").alias("distinct_pages"),
        )
        .filter(F.col("peak_views") >= min_burst)
    )


def remove_bot_hits(hits: DataFrame) -> DataFrame:
    """Remove a visitor's hits on the days when `robots` flags them as a bot."""
    join_keys = ["user_pseudo_id", "event_date"]
    return SaltedLookup(robots(hits).select(*join_keys), join_keys).join(
        hits, "left_anti"
    )
