"""Merge late-arriving hits into the daily shards and restate the report."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns
from entrylens.functions.ranges import build_range_filter
from entrylens.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_to_multiple
from entrylens.operators.duplicates import deduplicate_new_hits
from entrylens.operators.funnels import Funnel
from entrylens.operators.hits import session_key
from entrylens.operators.joins import align_by_key
from entrylens.operators.report import REPORT_KEYS, variant, with_variant
from entrylens.plans.report_table import provisional_markers
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import (
    DELIVERY,
    to_stored_hits,
    parse_shard_dates,
    hit_table,
    shard,
)
from entrylens.sources.frames import create_small_df
from entrylens.sources.schemas import (
    REPORT_SCHEMA,
    REPORT_DIMENSIONS_SCHEMA,
    REPORT_MEASURES_SCHEMA,
    TEXT,
    build_schema,
)
from entrylens.sources.table import Load, Table

CHANGE_SCHEMA = build_schema(
    REPORT_DIMENSIONS_SCHEMA,
    variant=TEXT,
    change_type=TEXT,
    old=REPORT_MEASURES_SCHEMA,
    new=REPORT_MEASURES_SCHEMA,
)


def import_hits(raw_hits: DataFrame, path: str) -> Table:
    """Initialise a hit table from an export, including duplicates. Repeating the import is a no-op."""
    table = hit_table(raw_hits.sparkSession, path)
    table.append_once(to_stored_hits(raw_hits), "import/export")
    return table


def merge_hits(hits: Table, incoming: DataFrame) -> Load:
    """Insert the feed's nested hits that are not yet in the table, keeping the earliest line among duplicates.

    New hits are appended as new files, so no existing partition is rewritten.
    """
    # Imported hits are stored with a null id, so ids are computed, but only for the duplicate candidates.
    candidates = find_duplicate_candidates(hits, incoming).drop("hit_id")
    new_hits = deduplicate_new_hits(
        to_stored_hits(incoming), candidates, prefer="line_id"
    )
    return hits.append(new_hits, [f"{DELIVERY}/{uuid.uuid4().hex}"])


def find_duplicate_candidates(hits: Table, incoming: DataFrame) -> DataFrame:
    """Return stored hits close in time to an incoming hit, pruning other days' partitions and other hours' files."""
    if not hits.partitions():
        return hits.read()
    time_column = "event_timestamp"
    by_hour = incoming.groupBy(
        shard().alias("shard"),
        floor_to_multiple(
            F.pmod(time_column, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR
        ).alias("hour"),
    )
    # The min and max timestamps per shard and hour give both the partitions and the time ranges in a single pass.
    bounds_df = by_hour.agg(
        F.explode(F.array(F.min(time_column), F.max(time_column))).alias(time_column)
    )
    bounds = bounds_df.collect()
    range_filter = build_range_filter(
        create_small_df(hits.spark, bounds, bounds_df.schema).coalesce(1),
        time_column,
        "shard",
        "hour",
    )
    return hits.read({row.shard for row in bounds}).filter(range_filter)


def merge_balance(
    hits: Table,
    merge_load: Load,
    incoming: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count prior, inserted and skipped hits, and total hits and sessions, per raw `event_date` right after a merge."""
    session_count = F.count_distinct(session_key(settings)).alias("sessions")
    counts = (
        hits.read()
        .groupBy("event_date")
        .agg(F.count("*").alias("hits"), session_count)
        .unionByName(
            hits.read_load(merge_load).selectExpr("event_date", "1 AS inserted_hits"),
            allowMissingColumns=True,
        )
        .unionByName(
            incoming.selectExpr("event_date", "1 AS offered"), allowMissingColumns=True
        )
        .groupBy("event_date")
        .agg(*sum_columns("hits", "sessions", "inserted_hits", "offered"))
        .fillna(0)
    )
    return counts.select(
        "event_date",
        (F.col("hits") - F.col("inserted_hits")).alias("stored_hits"),
        "inserted_hits",
        (F.col("offered") - F.col("inserted_hits")).alias("skipped_lines"),
        "hits",
        "sessions",
    )


def change_table(spark: SparkSession, path: str) -> Table:
    """Open a report's change log, for downstream consumers that have copied its earlier figures."""
    return Table(spark, path, CHANGE_SCHEMA, "event_date", single_files=True)


def restate(
    funnel: Funnel,
    hits: Table,
    report: Table,
    change_log: Table,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the days that received hits since the last restatement, update the report and return the changes.

    Changes are logged before they are applied, so a restart or rerun finds them and applies them exactly once.
    A day that no other job has finalised may still be incomplete, so the nightly run or a backfill will replace its rows.
    """
    job = f"restate-{funnel.name}"
    deliveries = hits.finished_keys(DELIVERY)
    pending_deliveries = deliveries - report.finished_keys(job)
    shards = {
        suffix
        for key in pending_deliveries
        for suffix in hits.finished(f"{DELIVERY}/{key}").written
    }
    old_report = (
        report.read(parse_shard_dates(shards))
        .to(REPORT_SCHEMA)
        .filter(variant() == funnel.name)
    )
    deliveries_hash = hashlib.sha256(" ".join(sorted(deliveries)).encode()).hexdigest()
    change_load = change_log.append_once(
        report_changes(old_report, funnel.report(hits.read(shards), settings)),
        f"{job}/{deliveries_hash}",
    )
    changes = change_log.read_load(change_load)
    if pending_deliveries:
        markers = [
            *(f"{job}/{key}" for key in pending_deliveries),
            *provisional_markers(funnel, change_load.written),
        ]
        report.replace(
            change_load.written,
            apply_changes(report.read(change_load.written), changes),
            markers,
        )
    return changes


def report_changes(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Diff two reports and return the groups to 'insert', 'update' or 'delete', with their old and new measures."""
    old_measures = F.col("old")
    new_measures = F.col("new")
    change_type = (
        F.when(old_measures.isNull(), "insert")
        .when(new_measures.isNull(), "delete")
        .otherwise("update")
    )
    aligned = align_by_key(
        REPORT_KEYS,
        REPORT_MEASURES_SCHEMA.names,
        old=with_variant(old_report),
        new=with_variant(new_report),
    )
    return aligned.filter(~old_measures.eqNullSafe(new_measures)).withColumn(
        "change_type", change_type
    )


def apply_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the report with the inserts, updates and deletes applied. This is idempotent."""
    existing = report.withColumn("variant", variant()).alias("stored")
    join_condition = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"change.{name}"))
        for name in REPORT_KEYS
    ]
    unchanged = existing.join(
        changes.alias("change"), join_condition, "left_anti"
    ).drop("variant")
    upserts = changes.filter(F.col("new").isNotNull()).select(
        *REPORT_DIMENSIONS_SCHEMA.names, "new.*"
    )
    return unchanged.unionByName(upserts.to(unchanged.schema))
