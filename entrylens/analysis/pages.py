"""Page-level metrics across whole sessions: transitions, engagement and conversion lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import first_value, purchase_time, sum_columns
from entrylens.functions.times import MICROS_PER_SECOND
from entrylens.operators.heavy_visitors import (
    HeavyVisitorLookup,
    any_heavy,
    with_is_heavy,
)
from entrylens.operators.joins import join_lookup
from entrylens.operators.sessions import (
    SESSION_KEYS,
    group_by_session,
    filter_session_hits,
)
from entrylens.operators.timeline import Timeline
from entrylens.runtime import materialise

VIEW_ORDER = Timeline(SESSION_KEYS, ["event_timestamp", "page"])


def deduplicate_page_views(
    hits: DataFrame, heavy: HeavyVisitorLookup = None
) -> DataFrame:
    """Deduplicate page views by session, timestamp and page, dropping those with no session or page."""
    page_views = filter_session_hits(hits).filter("is_page_view AND page IS NOT NULL")
    return (
        with_is_heavy(page_views, heavy)
        .groupBy(*SESSION_KEYS, "event_timestamp", "page")
        .agg(any_heavy())
    )


def moves(hits: DataFrame, heavy: HeavyVisitorLookup = None) -> DataFrame:
    """Return one row per transition between different pages in a session, with the source view's timestamp.

    Rows keep the visitor's `is_heavy` flag, so downstream window operations split only skewed sessions.
    """
    return (
        VIEW_ORDER.with_neighbours(deduplicate_page_views(hits, heavy), "page")
        .filter(F.col("page") != F.col("following"))
        .selectExpr(
            *SESSION_KEYS,
            "event_timestamp",
            "page AS from_page",
            "following AS to_page",
            "is_heavy"
        )
    )


def transitions(hits: DataFrame, heavy: HeavyVisitorLookup = None) -> DataFrame:
    """Build the navigation graph's edges, with transition and session counts and the share of outgoing transitions."""
    per_session = (
        moves(hits, heavy)
        .groupBy("from_page", "to_page", *SESSION_KEYS)
        .agg(F.count("*").alias("moves"))
    )
    edges = per_session.groupBy("from_page", "to_page").agg(
        *sum_columns("moves"), F.count("*").alias("sessions")
    )
    return with_transition_shares(materialise(edges, "transitions"))


def with_transition_shares(edges: DataFrame) -> DataFrame:
    """Add each edge's `share` of its source page's outgoing transitions."""
    totals = edges.groupBy("from_page").agg(F.sum("moves").alias("moves_out"))
    share = (F.col("moves") / F.col("moves_out")).alias("share")
    # Every edge has a match, but an inner join would let Spark broadcast the edges, which hold two URLs per row.
    return join_lookup(edges, totals, "from_page", "left").select(*edges.columns, share)


def engagement(hits: DataFrame, heavy: HeavyVisitorLookup = None) -> DataFrame:
    """Compute views, entrances, exits, bounces and the mean time until the next view for each page."""
    is_entrance = F.col("previous").isNull()
    is_exit = F.col("following").isNull()
    return (
        VIEW_ORDER.with_neighbours(
            deduplicate_page_views(hits, heavy), "event_timestamp"
        )
        .groupBy("page")
        .agg(
            F.count("*").alias("page_views"),
            F.count_if(is_entrance).alias("entrances"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entrance & is_exit).alias("bounces"),
            (
                F.avg(F.col("following") - F.col("event_timestamp")) / MICROS_PER_SECOND
            ).alias("avg_seconds"),
        )
    )


def conversion_lift(hits: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Compute each page's session conversion rate relative to the overall rate, ignoring post-purchase views."""
    has_page = F.col("page").isNotNull()
    # One row per session and page viewed, and one with a null page for the session's other hits.
    viewed = group_by_session(
        hits, F.when(F.col("is_page_view"), F.col("page")).alias("page")
    ).agg(F.min("event_timestamp").alias("event_timestamp"), purchase_time())
    viewed = materialise(viewed, "seen")
    sessions = viewed.groupBy(*SESSION_KEYS).agg(
        first_value(has_page, "page").alias("entry_page"),
        F.min("purchase_time").alias("purchase_time"),
    )
    is_converted = F.col("purchase_time").isNotNull()
    baseline_rate = sessions.agg(F.avg(is_converted.cast("int"))).scalar()
    return (
        join_lookup(
            viewed.filter(has_page).drop("purchase_time"),
            sessions.filter(is_converted),
            SESSION_KEYS,
            "left",
        )
        .filter(~is_converted | (F.col("event_timestamp") <= F.col("purchase_time")))
        .groupBy("page")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_converted).alias("converted_sessions"),
            F.count_if(F.col("entry_page") != F.col("page")).alias("assisted_sessions"),
        )
        .filter(F.col("sessions") >= min_sessions)
        .withColumn(
            "lift",
            F.try_divide(
                F.col("converted_sessions") / F.col("sessions"), baseline_rate
            ),
        )
    )
