"""Ingest the raw feed into daily shards of nested hits and quarantine invalid lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.runtime import materialise
from entrylens.sources.export import DELIVERY, to_stored_hits, hit_table
from entrylens.sources.feed import (
    ACCEPTED,
    REJECTED_LINE_SCHEMA,
    accepted_hits,
    validate_lines,
    rejected_lines,
    allow_duplicate_json_keys,
)
from entrylens.sources.table import Table


def line_quarantine(spark: SparkSession, path: str) -> Table:
    """Open the quarantine table of rejected lines and their raw payloads, partitioned by arrival date."""
    return Table(spark, path, REJECTED_LINE_SCHEMA, "arrival_date")


def validate_feed(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid lines idempotently and return the validation result for every line."""
    return _validate_and_quarantine(lines, quarantine_path, "hit").select(
        "line_id", "file_name", "verdict"
    )


def extract_feed_hits(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid lines idempotently and return the valid lines as nested hits."""
    return accepted_hits(_validate_and_quarantine(lines, quarantine_path))


def ingest_feed(lines: DataFrame, target: str, quarantine_path: str) -> Table:
    """Write each line to the hit table or the quarantine table, skipping lines written by any previous run."""
    hits = hit_table(lines.sparkSession, target)
    _append_new_lines(hits, to_stored_hits(extract_feed_hits(lines, quarantine_path)))
    return hits


def _validate_and_quarantine(
    lines: DataFrame, quarantine_path: str, *drop_columns: str
) -> DataFrame:
    """Parse and validate lines once for all outputs and quarantine the rejected ones, keeping only their payloads."""
    with allow_duplicate_json_keys(lines.sparkSession):
        validated = validate_lines(lines).drop(*drop_columns)
        validated = materialise(
            validated.withColumn(
                "payload", F.when(F.col("verdict") != ACCEPTED, F.col("payload"))
            ),
            "judged",
        )
    _append_new_lines(
        line_quarantine(validated.sparkSession, quarantine_path),
        rejected_lines(validated),
    )
    return validated


def _append_new_lines(table: Table, df: DataFrame) -> None:
    existing_ids = table.read().select("line_id")
    if table.partitions():
        # Line ids increase over time, so this range filter skips nearly all files using Parquet footer statistics.
        min_id, max_id = df.agg(F.min("line_id"), F.max("line_id")).first()
        existing_ids = existing_ids.filter(F.col("line_id").between(min_id, max_id))
    table.append(
        df.join(existing_ids, "line_id", "left_anti"),
        [f"{DELIVERY}/{uuid.uuid4().hex}"],
    )
