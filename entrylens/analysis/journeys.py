"""Within-session analyses: hit sequences, page type order and intent changes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import (
    first_value,
    last_value,
    purchase_time,
    session_counts,
    sum_columns,
)
from entrylens.functions.ratios import percent
from entrylens.functions.times import MICROS_PER_MINUTE, floor_to_multiple
from entrylens.operators.duplicates import repeat_rows
from entrylens.operators.heavy_visitors import (
    HeavyVisitorLookup,
    any_heavy,
    with_is_heavy,
)
from entrylens.operators.joins import SaltedGroups, semi_join
from entrylens.operators.sessions import (
    SESSION_KEYS,
    group_by_session,
    filter_session_hits,
)
from entrylens.operators.timeline import Timeline
from entrylens.runtime import materialise


def converted_trails(
    hits: DataFrame, heavy_lookup: HeavyVisitorLookup = None
) -> DataFrame:
    """Return all hits of converted sessions, numbered in order, with the session's entry page.

    Duplicate hits are collapsed into one row with a count and expanded again after numbering, so heavy duplication is
    cheap. The join to the session summary is salted by minute to spread long sessions across tasks.
    """
    order_columns = ["event_timestamp", "event_name", "page"]
    minute_salt = floor_to_multiple(F.col("event_timestamp"), MICROS_PER_MINUTE)
    entry_page = first_value(
        F.col("is_page_view") & F.col("page").isNotNull(), "page"
    ).alias("entry_page")
    summaries = SaltedGroups(
        filter_session_hits(hits), SESSION_KEYS, minute_salt
    ).aggregate(entry_page, purchase_time())
    converted = materialise(
        summaries.filter(F.col("purchase_time").isNotNull()), "converted"
    )
    flagged_hits = with_is_heavy(filter_session_hits(hits), heavy_lookup)
    distinct_hits = (
        SaltedGroups(
            flagged_hits.groupBy(*SESSION_KEYS, *order_columns).agg(
                F.count("*").alias("copies"), any_heavy()
            ),
            SESSION_KEYS,
            minute_salt,
        )
        .join(converted)
        .withColumn(
            "up_to_purchase", F.col("event_timestamp") <= F.col("purchase_time")
        )
    )
    numbered_hits = Timeline(SESSION_KEYS, order_columns).with_running_sum(
        distinct_hits, F.col("copies"), "last_number"
    )
    hit_number = (F.col("last_number") - F.col("copies") + F.col("copy")).alias(
        "hit_number"
    )
    return repeat_rows(numbered_hits, "copies").select(
        *SESSION_KEYS, hit_number, *order_columns, "entry_page", "up_to_purchase"
    )


def journeys(hits: DataFrame) -> DataFrame:
    """Return each session's distinct page types, ordered by first view.

    Views are first reduced to one row per page type, so array size is bounded by the number of page types rather than
    by session length.
    """
    viewed_type = F.when(F.col("is_page_view"), F.col("type_page"))
    first_views = group_by_session(
        hits.filter(viewed_type.isNotNull() | F.col("is_converting")),
        viewed_type.alias("type_page"),
    ).agg(
        F.min("event_timestamp").alias("time"),
        F.max("is_converting").alias("is_converted"),
    )
    view = F.when(F.col("type_page").isNotNull(), F.struct("time", "type_page"))
    return (
        first_views.groupBy(*SESSION_KEYS)
        .agg(
            F.sort_array(F.collect_list(view))["type_page"].alias("journey"),
            F.count("type_page").cast("int").alias("journey_length"),
            F.max("is_converted").alias("is_converted"),
        )
        .filter(F.col("journey_length") > 0)
    )


def converting_sequences(
    session_journeys: DataFrame, min_support_percent: int = 5, max_length: int = 5
) -> DataFrame:
    """Mine sequential patterns of two or more page types (gaps allowed) that are frequent among converted sessions.

    As in PrefixSpan (Pei et al., 2001), each iteration extends patterns by one page type and keeps the suffixes of the
    matching journeys. Identical suffixes are merged with their counts summed, and only frequent patterns are extended.
    """
    count_columns = ["converted_sessions", "sessions"]
    suffixes = materialise(
        session_journeys.groupBy(F.col("journey").alias("rest")).agg(*session_counts()),
        "journeys",
    )
    total_conversions = suffixes.agg(F.sum("converted_sessions")).first()[0] or 0
    is_frequent = F.col("converted_sessions") * 100 >= max(
        total_conversions * min_support_percent, 1
    )
    suffixes = suffixes.withColumn("pattern", F.array().cast("array<string>"))
    frequent_patterns = []
    for _ in range(max_length):
        candidates = materialise(
            suffixes.select("*", F.posexplode("rest").alias("index", "type_page"))
            .groupBy(
                F.array_append("pattern", F.col("type_page")).alias("pattern"),
                F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            )
            .agg(*sum_columns(*count_columns)),
            "patterns",
        )
        frequent_patterns.append(
            candidates.groupBy("pattern")
            .agg(*sum_columns(*count_columns))
            .filter(is_frequent)
        )
        suffixes = semi_join(candidates, frequent_patterns[-1], "pattern")
    return reduce(DataFrame.unionByName, frequent_patterns[1:]).withColumn(
        "conversion_rate", percent(*count_columns)
    )


def intent_paths(hits: DataFrame) -> DataFrame:
    """Count sessions by first non-null intent and by first and last valid intent."""
    has_intent = F.col("demande_intention").isNotNull()
    has_valid_intent = F.col("states_intent")
    sessions = group_by_session(hits.filter("is_tracked_event")).agg(
        first_value(has_intent, "demande_intention").alias("first_intent"),
        first_value(has_valid_intent, "demande_intention").alias("first_valid_intent"),
        last_value(has_valid_intent, "demande_intention").alias("last_valid_intent"),
        F.max("is_converting").alias("is_converted"),
    )
    return (
        sessions.filter(F.col("first_intent").isNotNull())
        .groupBy("first_intent", "first_valid_intent", "last_valid_intent")
        .agg(*session_counts())
    )
