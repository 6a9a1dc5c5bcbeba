"""Session aggregation. A session consists of the hits that share a session key and event date."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from entrylens.functions.aggregates import first_hit, first_value, purchase_time

SESSION_KEYS = ["session_key", "event_date"]
UNIVERSE_COLUMNS = ["univers_affichage", "sous_univers"]


def filter_session_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a non-null session key."""
    return hits.filter(F.col("session_key").isNotNull())


def group_by_session(hits: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group hits by session, excluding those without a session key."""
    return filter_session_hits(hits).groupBy(*SESSION_KEYS, *extra_keys)


def all_sessions(hits: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per session, including the untracked, out-of-scope and test sessions that the funnels exclude.

    The entry page comes from the first page view with a URL. A single aggregation computes all columns, and Spark
    prunes the unused ones. Any `extra_aggregates` over the hits are computed in the same shuffle.
    """
    universe = first_hit(F.col("in_scope"), *UNIVERSE_COLUMNS)
    return group_by_session(hits).agg(
        F.min("user_pseudo_id").alias("user_pseudo_id"),
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        F.count("*").alias("hits"),
        F.count_if("is_page_view").alias("page_views"),
        first_value(F.col("is_page_view") & F.col("page").isNotNull(), "page").alias(
            "entry_page"
        ),
        first_value(F.col("is_tracking"), "id_tracking").alias("id_tracking"),
        *(universe[name].alias(name) for name in UNIVERSE_COLUMNS),
        first_value(F.col("device").isNotNull(), "device").alias("device"),
        F.max("is_logged").alias("is_user_logged"),
        F.max("is_progress").alias("is_progressed"),
        F.max("is_converting").alias("is_converted"),
        purchase_time(),
        *extra_aggregates,
    )


def first_in_scope_hits(hits: DataFrame) -> DataFrame:
    """Return the timestamp, universe and intent of each session's first in-scope hit, excluding test visitors."""
    earliest_hit = first_hit(F.lit(True), *UNIVERSE_COLUMNS, "demande_intention")
    return (
        group_by_session(hits.filter("in_scope AND NOT is_test"))
        .agg(earliest_hit.alias("first"))
        .select(*SESSION_KEYS, "first.*")
    )
