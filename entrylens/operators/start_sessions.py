"""Sessions for the start funnel: the entry is the start event, and flags are aggregated over all hits.

Session summaries are fixed-size, mergeable partial aggregates. Sessions of any length can therefore be reduced
before the shuffle, and a streaming job can merge new hits into stored summaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import timestamped_struct
from entrylens.operators.sessions import (
    SESSION_KEYS,
    UNIVERSE_COLUMNS,
    filter_session_hits,
)


def start_sessions(hits: DataFrame) -> DataFrame:
    """Return one row per session with a start event and an in-scope hit, excluding test visitors.

    The entry is the first start event, even if it has no URL. `page_views` counts the page views with a URL. It is
    null for sessions with no page views, which excludes them from averages.
    """
    return finalise_summaries(summarise_sessions(hits.filter(~F.col("is_test"))))


def summarise_sessions(hits: DataFrame) -> DataFrame:
    """Aggregate hits into one summary per session, including sessions that do not yet qualify for the funnel."""
    hit_summaries = filter_session_hits(hits).select(
        *SESSION_KEYS,
        timestamped_struct(F.col("is_start"), "page", "page_location").alias("start"),
        timestamped_struct(F.col("is_tracking"), "id_tracking").alias("tracking"),
        timestamped_struct(F.col("in_scope"), *UNIVERSE_COLUMNS).alias("universe"),
        "is_test",
        F.col("is_logged").alias("is_user_logged"),
        F.col("is_progress").alias("is_progressed"),
        F.col("is_converting").alias("is_converted"),
        F.when(
            F.col("is_page_view"), F.col("page_location").isNotNull().cast("bigint")
        ).alias("page_views"),
    )
    return merge_summaries(hit_summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per session."""
    return summaries.groupBy(*SESSION_KEYS).agg(
        *(F.min(name).alias(name) for name in ("start", "tracking", "universe")),
        *(
            F.max(name).alias(name)
            for name in ("is_test", "is_user_logged", "is_progressed", "is_converted")
        ),
        F.sum("page_views").alias("page_views"),
    )


def session_columns() -> list[Column | str]:
    """Return the columns that project a summary onto the session table schema."""
    return [
        *SESSION_KEYS,
        F.col("start.event_timestamp").alias("entry_time"),
        F.col("start.page").alias("entry_page"),
        F.col("start.page_location").alias("entry_url"),
        "tracking.id_tracking",
        "universe.univers_affichage",
        "universe.sous_univers",
        "is_user_logged",
        "is_progressed",
        "is_converted",
        "page_views",
    ]


def finalise_summaries(summaries: DataFrame) -> DataFrame:
    """Build the session table from the summaries that qualify for the funnel."""
    return summaries.filter(
        "start IS NOT NULL AND universe IS NOT NULL AND NOT is_test"
    ).select(*session_columns())
