"""Incrementally maintained visitor profiles.

Visitor summaries can be merged in any order, so each load writes only the summaries for its own days and does no work
for inactive visitors. Summaries are merged on read, and `compact_visitors` persists the merged result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns
from entrylens.operators.hits import dated_hits
from entrylens.operators.sessions import all_sessions
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import Export, as_export
from entrylens.sources.schemas import DATE, INTEGER, TEXT, build_schema
from entrylens.sources.table import Table, day_markers, unfinished_days

# The first entry page and last tracking code are stored with their timestamps, so loads can run in any order.
STORED_VISITOR_SCHEMA = build_schema(
    user_pseudo_id=TEXT,
    first_date=DATE,
    last_date=DATE,
    sessions=INTEGER,
    converted_sessions=INTEGER,
    page_views=INTEGER,
    first_entry=build_schema(start_time=INTEGER, entry_page=TEXT),
    last_tracking=build_schema(start_time=INTEGER, id_tracking=TEXT),
    load=DATE,
)


def visitor_table(spark: SparkSession, path: str) -> Table:
    """Open the table of visitor summaries, partitioned by the first day of each load."""
    return Table(spark, path, STORED_VISITOR_SCHEMA, "load")


def load_visitors(
    spark: SparkSession,
    source: str | Export,
    target: str,
    start_date: date = date.min,
    end_date: date = date.max,
    settings: Settings = DEFAULT_SETTINGS,
) -> Table:
    """Merge the sessions from `start_date` to `end_date` into the visitor table, reading only those days.

    Each day is merged exactly once: its marker is committed with its data, so later overlapping loads skip it.
    """
    export = as_export(spark, source)
    visitors = visitor_table(spark, target)
    if pending_days := unfinished_days(
        visitors, "sessions", export.days(start_date, end_date)
    ):
        export.check(pending_days)
        sessions = all_sessions(dated_hits(export.read_days(pending_days), settings))
        summaries = _merge_visitor_summaries(
            _to_visitor_summaries(sessions).withColumn("load", F.lit(pending_days[0]))
        )
        visitors.append(summaries, day_markers("sessions", pending_days))
    return visitors


def compact_visitors(visitors: Table) -> None:
    """Compact the table to one summary per visitor. Run this periodically to keep reads cheap."""
    visitors.replace(
        visitors.partitions(),
        _merge_visitor_summaries(visitors.read()).hint("rebalance", "load"),
    )


def visitor_profiles(visitors: Table) -> DataFrame:
    """Return each visitor's first and last date, totals, first entry page and last tracking code."""
    return _merge_visitor_summaries(visitors.read()).select(
        "user_pseudo_id",
        "first_date",
        "last_date",
        "sessions",
        "converted_sessions",
        "page_views",
        F.col("first_entry.entry_page").alias("first_entry_page"),
        F.col("last_tracking.id_tracking").alias("last_id_tracking"),
    )


def _to_visitor_summaries(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_pseudo_id",
        F.col("event_date").alias("first_date"),
        F.col("event_date").alias("last_date"),
        F.lit(1).alias("sessions"),
        F.col("is_converted").cast("int").alias("converted_sessions"),
        "page_views",
        F.when(
            F.col("entry_page").isNotNull(), F.struct("start_time", "entry_page")
        ).alias("first_entry"),
        F.when(
            F.col("id_tracking").isNotNull(), F.struct("start_time", "id_tracking")
        ).alias("last_tracking"),
    )


def _merge_visitor_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("user_pseudo_id").agg(
        *(F.min(name).alias(name) for name in ("first_date", "first_entry", "load")),
        *(F.max(name).alias(name) for name in ("last_date", "last_tracking")),
        *sum_columns("sessions", "converted_sessions", "page_views"),
    )
