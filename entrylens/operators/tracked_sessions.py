"""Sessions for the tracked funnel: the entry is the first in-scope hit, and page depth is measured up to the purchase.

Two metrics have no fixed-size partial aggregate: distinct URLs and page views up to the first purchase. For visitors
known to have few hits, a single aggregation collects both for the *whole* session. That would put all hits from a
relay or crawler in one task, so the same aggregation splits other sessions into partial aggregates (partials):

* one *summary*, with the earliest records and the flags;
* one *moment* per timestamp with a page view or a purchase;
* one *url* per distinct URL viewed.

Partials are merged per minute and then per session, so a session's *moment* rows are processed one minute at a time.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns, timestamped_struct
from entrylens.functions.times import MICROS_PER_MINUTE, floor_to_multiple
from entrylens.operators.heavy_visitors import HeavyVisitorLookup, with_is_heavy
from entrylens.operators.sessions import (
    SESSION_KEYS,
    UNIVERSE_COLUMNS,
    filter_session_hits,
)

NUM_URL_BUCKETS = 1024

_PARTIAL_KEYS = [*SESSION_KEYS, "moment", "url"]


def tracked_sessions(
    hits: DataFrame, heavy_visitors: HeavyVisitorLookup = None
) -> DataFrame:
    """Return one row per session with a tracking hit and an in-scope hit among its tracking, page and purchase events.

    The tracking code and intent may come from out-of-scope hits. A stated intent takes precedence over an earlier
    unstated one. The entry, flags and page counts use in-scope hits only. Test visitors are included.

    Only sessions of `heavy_visitors` are split. Pass a lookup built from the nested hits to avoid flattening twice.
    """
    return _to_session_table(
        _aggregate_sessions(hits.filter("is_tracked_event"), heavy_visitors)
    )


def enriched_tracked_sessions(
    hits: DataFrame, heavy_visitors: HeavyVisitorLookup = None
) -> DataFrame:
    """Return tracked sessions with `states_intent` and the first non-null `device` from any event."""
    states_intent = F.col("intent.is_unstated").eqNullSafe(False).alias("states_intent")
    return _to_session_table(
        _aggregate_sessions(hits, heavy_visitors),
        F.col("first_device.device"),
        states_intent,
    )


def build_session_partials(hits: DataFrame) -> DataFrame:
    """Build the partials that a streaming job stores for a batch, including sessions that do not qualify yet."""
    return (
        _explode_hit_partials(hits.withColumn("is_heavy", F.lit(True)))
        .groupBy(*_PARTIAL_KEYS)
        .agg(*_merge_aggregates())
    )


def merge_session_partials(partials: DataFrame) -> DataFrame:
    """Merge the `build_session_partials` output of all batches into tracked sessions."""
    # Partials with the same key share a slice, so one shuffle covers both the per-key and the per-slice merge.
    merged = (
        _with_slice(partials)
        .repartition(*SESSION_KEYS, "slice")
        .groupBy(*_PARTIAL_KEYS, "slice")
        .agg(*_merge_aggregates())
    )
    return _to_session_table(_merge_in_two_stages(_with_view_metrics(merged)))


def _aggregate_sessions(
    hits: DataFrame, heavy_visitors: HeavyVisitorLookup
) -> DataFrame:
    partials = (
        _explode_hit_partials(with_is_heavy(hits, heavy_visitors))
        .groupBy(*_PARTIAL_KEYS)
        .agg(*_merge_aggregates(), *_view_metric_aggregates())
    )
    # Both branches reuse this aggregation's shuffle.
    heavy_sessions = _merge_in_two_stages(_with_slice(partials.filter("is_heavy")))
    return heavy_sessions.unionByName(
        partials.filter("NOT is_heavy").select(*heavy_sessions.columns)
    )


def _explode_hit_partials(hits: DataFrame) -> DataFrame:
    kinds, columns = _hit_partial_columns()
    exploded_hits = (
        filter_session_hits(hits)
        .withColumn("kind", F.explode(kinds))
        .filter(F.col("kind").isNotNull())
    )
    return exploded_hits.select(*SESSION_KEYS, "is_heavy", *columns)


@cache
def _hit_partial_columns() -> tuple[Column, list[Column]]:
    """Return the array of partial kinds that a hit produces, and the column expressions for a partial of one `kind`."""
    is_tracked_in_scope = F.col("is_tracked_event") & F.col("in_scope")
    is_view = F.col("is_page_view") & F.col("in_scope")
    partial_kinds = F.array(
        F.lit("summary"),
        F.when(is_view | F.col("is_converting"), "moment"),
        F.when(is_view & F.col("page_location").isNotNull(), "url"),
    )
    kind = F.col("kind")
    timestamp = F.col("event_timestamp")
    is_unsplit = ~F.col("is_heavy")
    is_summary = is_unsplit | (kind == "summary")
    is_moment = is_unsplit | (kind == "moment")
    has_intent = F.col("is_tracked_event") & F.col("demande_intention").isNotNull()
    intent = F.struct(
        (~F.col("states_intent")).alias("is_unstated"), timestamp, "demande_intention"
    )
    return F.when(is_unsplit, F.lit(["whole"])).otherwise(partial_kinds), [
        F.when(kind == "moment", timestamp).alias("moment"),
        F.when(kind == "url", F.col("page_location")).alias("url"),
        timestamped_struct(
            is_summary & is_tracked_in_scope, "page", *UNIVERSE_COLUMNS, "type_page"
        ).alias("entry"),
        timestamped_struct(
            is_summary & F.col("is_tracking"), "id_tracking", "page"
        ).alias("tracking"),
        timestamped_struct(is_summary & F.col("device").isNotNull(), "device").alias(
            "first_device"
        ),
        F.when(is_summary & has_intent, intent).alias("intent"),
        F.when(is_moment & F.col("is_converting"), timestamp).alias("purchase_time"),
        (is_tracked_in_scope & F.col("is_logged")).alias("is_user_logged"),
        (is_tracked_in_scope & F.col("is_progress")).alias("is_progressed"),
        (is_moment & is_view).cast("bigint").alias("page_views"),
        F.when(is_unsplit & is_view, timestamp).alias("view_time"),
        F.when(is_unsplit & is_view, F.col("page_location")).alias("view_url"),
    ]


@cache
def _merge_aggregates() -> list[Column]:
    return [
        *(
            F.min(name).alias(name)
            for name in ("entry", "tracking", "first_device", "intent", "purchase_time")
        ),
        *(F.max(name).alias(name) for name in ("is_user_logged", "is_progressed")),
        *sum_columns("page_views"),
    ]


def _with_view_metrics(partials: DataFrame) -> DataFrame:
    """Add each partial's distinct URL count and `early_views`, its page views at or before its first purchase."""
    return partials.selectExpr(
        "*", "bigint(url IS NOT NULL) AS unique_page_views", "page_views AS early_views"
    )


@cache
def _view_metric_aggregates() -> list[Column]:
    """Return the `_with_view_metrics` columns as aggregates that also support unsplit sessions.

    The collected arrays are empty for the partials of split sessions.
    """
    first_purchase_time = F.min("purchase_time")
    timestamps_desc = F.sort_array(
        F.array_append(F.collect_list("view_time"), first_purchase_time), asc=False
    )
    views_after_purchase = F.coalesce(
        F.array_position(timestamps_desc, first_purchase_time) - 1, F.lit(0)
    )
    return [
        F.max("is_heavy").alias("is_heavy"),
        (
            F.col("url").isNotNull().cast("bigint") + F.size(F.collect_set("view_url"))
        ).alias("unique_page_views"),
        (F.sum("page_views") - views_after_purchase).alias("early_views"),
    ]


def _with_slice(partials: DataFrame) -> DataFrame:
    slice_key = F.coalesce(
        floor_to_multiple(F.col("moment"), MICROS_PER_MINUTE),
        F.pmod(F.xxhash64("url"), F.lit(NUM_URL_BUCKETS)),
    )
    return partials.withColumn("slice", slice_key)


def _merge_in_two_stages(sliced_partials: DataFrame) -> DataFrame:
    return _merge_partials(
        _merge_partials(sliced_partials, [*SESSION_KEYS, "slice"]), SESSION_KEYS
    )


def _merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partials that do not overlap in time. Those starting after the first purchase add no `early_views`."""
    first_purchase_time = F.min("purchase_time").over(Window.partitionBy(*keys))
    early_views = F.when(F.col("moment") > first_purchase_time, 0).otherwise(
        F.col("early_views")
    )
    return (
        partials.withColumn("early_views", early_views)
        .groupBy(*keys)
        .agg(
            *_merge_aggregates(),
            F.min("moment").alias("moment"),
            *sum_columns("unique_page_views", "early_views"),
        )
    )


def _to_session_table(sessions: DataFrame, *extra_columns: Column) -> DataFrame:
    is_converted = F.col("purchase_time").isNotNull()
    return sessions.filter("entry IS NOT NULL AND tracking IS NOT NULL").select(
        *SESSION_KEYS,
        F.col("entry.page").alias("entry_page"),
        "entry.univers_affichage",
        "entry.sous_univers",
        "entry.type_page",
        "tracking.id_tracking",
        F.col("tracking.page").alias("id_tracking_page"),
        "intent.demande_intention",
        "is_user_logged",
        "is_progressed",
        is_converted.alias("is_converted"),
        "page_views",
        "unique_page_views",
        F.when(is_converted, F.col("early_views"))
        .otherwise(0)
        .alias("pages_before_purchase"),
        *extra_columns,
    )
