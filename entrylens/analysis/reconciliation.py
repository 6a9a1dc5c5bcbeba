"""Reconciliation of the two funnel reports with each other and with total traffic, including excluded sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import session_counts, sum_columns
from entrylens.operators.funnels import (
    START_DIMENSIONS,
    conversion_measures,
    traffic_measures,
)
from entrylens.operators.sessions import SESSION_KEYS, UNIVERSE_COLUMNS
from entrylens.operators.start_sessions import session_columns, summarise_sessions
from entrylens.settings import DEFAULT_SETTINGS, Settings


def traffic_rollup(start_sessions: DataFrame) -> DataFrame:
    """Aggregate all start funnel traffic, including logged-out sessions and small, untracked or unconverted groups."""
    return start_sessions.groupBy(*START_DIMENSIONS).agg(*traffic_measures())


def conversion_rollup(start_sessions: DataFrame) -> DataFrame:
    """Aggregate start funnel conversions across all dates, split by login status, with no minimum group size."""
    converted = start_sessions.filter("is_converted")
    return converted.groupBy("entry_page", "id_tracking", *UNIVERSE_COLUMNS).agg(
        *conversion_measures("page_views")
    )


def exclusion_reasons(
    hits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily sessions and conversions by start funnel exclusion reason, or 'reported' if not excluded."""
    session_reason = (
        F.when(F.col("is_test"), "test_visitor")
        .when(F.col("entry_time").isNull(), "no_start")
        .when(F.col("univers_affichage").isNull(), "out_of_scope")
        .when(F.col("entry_page").isNull(), "no_entry_page")
        .when(F.col("id_tracking").isNull(), "untracked")
    )
    group_reason = (
        F.when(F.col("sessions") < settings.start_min_sessions, "small_group")
        .when(
            (F.col("converted_sessions") == 0)
            & F.lit(not settings.keep_unconverted_groups),
            "no_conversion",
        )
        .otherwise("reported")
    )
    return (
        summarise_sessions(hits)
        .select(*session_columns(), "is_test")
        .groupBy(*START_DIMENSIONS, session_reason.alias("own_reason"))
        .agg(*session_counts())
        .groupBy("event_date", F.coalesce("own_reason", group_reason).alias("reason"))
        .agg(*sum_columns("sessions", "converted_sessions"))
    )


def compare_variants(
    start_sessions: DataFrame, tracked_sessions: DataFrame
) -> DataFrame:
    """Count, per day, the sessions found in only one funnel and the field mismatches among sessions in both."""
    diff_cols = {
        "entry_page": "entry_page_differs",
        "is_user_logged": "logged_differs",
        "is_progressed": "progressed_differs",
        "page_views": "page_views_differ",
    }
    start, tracked = F.col("start"), F.col("tracked")
    in_both = start.isNotNull() & tracked.isNotNull()

    def is_mismatch(field: str) -> Column:
        return ~start[field].eqNullSafe(tracked[field])

    return (
        start_sessions.select(*SESSION_KEYS, F.struct(*diff_cols).alias("start"))
        .join(
            tracked_sessions.select(
                *SESSION_KEYS, F.struct(*diff_cols).alias("tracked")
            ),
            SESSION_KEYS,
            "full",
        )
        .groupBy("event_date")
        .agg(
            F.count_if(in_both).alias("shared_sessions"),
            F.count_if(tracked.isNull()).alias("start_only"),
            F.count_if(start.isNull()).alias("tracked_only"),
            *(
                F.count_if(in_both & is_mismatch(field)).alias(alias)
                for field, alias in diff_cols.items()
            ),
        )
    )
