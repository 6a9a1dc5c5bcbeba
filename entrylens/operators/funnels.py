"""Aggregate sessions into daily progression and conversion rates for the two entry-page funnels."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns
from entrylens.functions.ratios import percent, rounded_mean, rounded_ratio
from entrylens.operators.heavy_visitors import heavy_visitors
from entrylens.operators.hits import dated_hits
from entrylens.operators.sessions import UNIVERSE_COLUMNS
from entrylens.operators.start_sessions import start_sessions
from entrylens.operators.tracked_sessions import tracked_sessions
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.schemas import REPORT_SCHEMA, REPORT_DIMENSIONS_SCHEMA

START_DIMENSIONS = ["entry_page", "event_date", *UNIVERSE_COLUMNS, "id_tracking"]
TRACKED_ONLY_COLUMNS = [
    "type_page",
    "id_tracking_page",
    "demande_intention",
    "average_unique_pages_per_session",
]
START_COLUMNS = [
    name for name in REPORT_SCHEMA.names if name not in TRACKED_ONLY_COLUMNS
]


def start_funnel(
    sessions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate `start_sessions` by entry page, date, universe and tracking code.

    Groups must have a tracking code, meet the minimum session count and, unless `keep_unconverted_groups` is set,
    have a conversion. Pages to conversion counts all page views in a converted session. Rates have one decimal place.
    """
    groups = (
        sessions.filter("entry_page IS NOT NULL AND id_tracking IS NOT NULL")
        .groupBy(*START_DIMENSIONS)
        .agg(*traffic_measures(), *conversion_measures("page_views"))
        .filter(F.col("total_sessions") >= settings.start_min_sessions)
    )
    if not settings.keep_unconverted_groups:
        groups = groups.filter(F.col("converted_sessions") > 0)
    return _with_rates(groups, digits=1).select(*START_COLUMNS)


def tracked_funnel(
    sessions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate `tracked_sessions` by all eight report dimensions, treating null as a distinct value.

    Groups without conversions are kept. Pages to conversion counts page views up to the first purchase. Rates have
    two decimal places.
    """
    groups = (
        sessions.filter(F.col("entry_page").isNotNull())
        .groupBy(*REPORT_DIMENSIONS_SCHEMA.names)
        .agg(
            *traffic_measures(),
            *conversion_measures("pages_before_purchase"),
            rounded_mean(F.col("unique_page_views")).alias(
                "average_unique_pages_per_session"
            ),
        )
        .filter(F.col("total_sessions") >= settings.tracked_min_sessions)
    )
    return _with_rates(groups, digits=2).select(*REPORT_SCHEMA.names)


def compute_funnel_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the per-group deltas from replacing old tracked sessions with their new versions.

    Sessions are also grouped by their flags and pages before purchase, so that min and max values can be retracted.
    """
    keys = [
        *REPORT_DIMENSIONS_SCHEMA.names,
        "is_user_logged",
        "is_progressed",
        "is_converted",
        "pages_before_purchase",
    ]
    measures = {
        "sessions": F.lit(1),
        "page_views": F.col("page_views"),
        "unique_page_views": F.col("unique_page_views"),
    }

    def to_deltas(sessions: DataFrame, sign: int) -> DataFrame:
        with_entry = sessions.filter(F.col("entry_page").isNotNull())
        return with_entry.select(
            *keys, *((sign * measure).alias(name) for name, measure in measures.items())
        )

    deltas = (
        to_deltas(old, -1)
        .union(to_deltas(new, 1))
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in measures))


def build_funnel_from_deltas(
    deltas: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the `tracked_funnel` report from accumulated `compute_funnel_deltas` output."""
    is_logged = F.col("is_user_logged")
    is_converted = F.col("is_converted")
    pages = F.when(is_converted, F.col("pages_before_purchase"))

    def count_sessions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sessions")).otherwise(0))

    groups = (
        deltas.groupBy(
            *REPORT_DIMENSIONS_SCHEMA.names,
            is_logged,
            "is_progressed",
            is_converted,
            "pages_before_purchase",
        )
        .agg(*sum_columns("sessions", "page_views", "unique_page_views"))
        .filter(F.col("sessions") > 0)
        .groupBy(*REPORT_DIMENSIONS_SCHEMA.names)
        .agg(
            F.sum("sessions").alias("total_sessions"),
            count_sessions(is_logged).alias("logged_sessions"),
            count_sessions(F.col("is_progressed")).alias("progressed_sessions"),
            count_sessions(is_converted).alias("converted_sessions"),
            count_sessions(is_converted & is_logged).alias("logged_converted_sessions"),
            rounded_ratio(F.sum("page_views"), F.sum("sessions")).alias(
                "average_pages_per_session"
            ),
            rounded_ratio(F.sum("unique_page_views"), F.sum("sessions")).alias(
                "average_unique_pages_per_session"
            ),
            F.min(pages).alias("min_pages_to_conversion"),
            F.max(pages).alias("max_pages_to_conversion"),
            rounded_ratio(
                F.sum(pages * F.col("sessions")), count_sessions(is_converted)
            ).alias("avg_pages_to_conversion"),
        )
        .filter(F.col("total_sessions") >= settings.tracked_min_sessions)
    )
    return _with_rates(groups, digits=2).select(*REPORT_SCHEMA.names)


@cache
def traffic_measures() -> list[Column]:
    """Return aggregates over all sessions in a group. With one row per session, distinct counts are unnecessary."""
    return [
        F.count("*").alias("total_sessions"),
        F.count_if("is_user_logged").alias("logged_sessions"),
        F.count_if(~F.col("is_user_logged")).alias("unlogged_sessions"),
        F.count_if("is_progressed").alias("progressed_sessions"),
        rounded_mean(F.col("page_views")).alias("average_pages_per_session"),
    ]


@cache
def conversion_measures(pages_column: str) -> list[Column]:
    """Return aggregates over the converted sessions in a group."""
    is_converted = F.col("is_converted")
    is_logged = F.col("is_user_logged")
    pages = F.when(is_converted, F.col(pages_column))
    return [
        F.count_if(is_converted).alias("converted_sessions"),
        F.count_if(is_converted & is_logged).alias("logged_converted_sessions"),
        F.count_if(is_converted & ~is_logged).alias("unlogged_converted_sessions"),
        F.min(pages).alias("min_pages_to_conversion"),
        F.max(pages).alias("max_pages_to_conversion"),
        rounded_mean(pages).alias("avg_pages_to_conversion"),
    ]


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by date, then by session count descending."""
    return report.orderBy("event_date", F.desc("total_sessions"))


def _with_rates(groups: DataFrame, digits: int) -> DataFrame:
    return groups.withColumns(
        {
            "progression_rate": percent(
                "progressed_sessions", "total_sessions", digits
            ),
            "conversion_rate": percent("converted_sessions", "total_sessions", digits),
        }
    )


@dataclass(frozen=True)
class Funnel:
    """A funnel definition used by the jobs. Days are independent, so any set of days can be processed together."""

    name: str
    sessions: Callable[
        [DataFrame, Settings], DataFrame
    ]  # Builds sessions from nested hits.
    rollup: Callable[[DataFrame, Settings], DataFrame]
    columns: list[str]

    def report(
        self, raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Build the funnel from nested hits in the shared report schema, filling missing columns with null."""
        return self.rollup(self.sessions(raw, settings), settings).to(REPORT_SCHEMA)


START = Funnel(
    name="start",
    sessions=lambda raw, settings: start_sessions(dated_hits(raw, settings)),
    rollup=start_funnel,
    columns=START_COLUMNS,
)
TRACKED = Funnel(
    name="tracked",
    sessions=lambda raw, settings: tracked_sessions(
        dated_hits(raw, settings), heavy_visitors(raw)
    ),
    rollup=tracked_funnel,
    columns=REPORT_SCHEMA.names,
)
FUNNELS = {funnel.name: funnel for funnel in (START, TRACKED)}


def build_tracked_funnel(*raw_dfs: DataFrame) -> Funnel:
    """Return a `TRACKED` funnel that reuses one heavy-visitor lookup across runs over any of these nested hits.

    A visitor who is heavy in a subset is also heavy in the union, and flagging extra visitors does not change results.
    """
    lookup = heavy_visitors(
        reduce(
            DataFrame.union,
            (raw.select("user_pseudo_id", "event_date") for raw in raw_dfs),
        )
    )
    return replace(
        TRACKED,
        sessions=lambda raw, settings: tracked_sessions(
            dated_hits(raw, settings), lookup
        ),
    )
