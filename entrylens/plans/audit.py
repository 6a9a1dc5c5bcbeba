"""Data quality checks to run on the daily shards before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions import bags
from entrylens.functions.times import parse_day
from entrylens.operators.duplicates import digest
from entrylens.operators.hits import (
    first_blocking_error,
    blocking_error_conditions,
    is_test_visitor,
)
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import Export, as_export, shard
from entrylens.sources.schemas import HIT_SCHEMA, HIT_PAYLOAD_SCHEMA, TEXT, build_schema
from entrylens.sources.table import Table


def hit_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table of nested hits that would fail a strict run, each with its failure reason."""
    return Table(
        spark, path, build_schema(HIT_SCHEMA, reason=TEXT, shard=TEXT), "shard"
    )


def audit_export(
    spark: SparkSession,
    source: str | Export,
    quarantine_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the source schema, overwrite the quarantine table with invalid hits and return `shard_findings`."""
    export = as_export(spark, source)
    quarantine_table = hit_quarantine(spark, quarantine_path)
    export.check(optional=HIT_SCHEMA)
    audited_hits = export.read().withColumns(
        {"reason": first_blocking_error(settings), "shard": shard()}
    )
    quarantine_table.replace(
        quarantine_table.partitions(), audited_hits.filter(F.col("reason").isNotNull())
    )
    return shard_findings(export.read(), settings)


def shard_findings(
    raw_hits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report blocking errors, hits the funnel jobs would silently drop and a `passes` flag for each raw date string."""
    error_conditions = blocking_error_conditions(settings)
    is_purchase = F.col("event_name") == settings.purchase_event
    quality_checks = {
        "no_visitor": F.col("user_pseudo_id").isNull(),
        "test_hits": is_test_visitor(settings),
        "no_session_id": bags.first_integer(
            F.col("event_params"), settings.keys.session_id
        ).isNull(),
        "repeated_session_id": error_conditions["repeated_session_id"],
        "repeated_login": error_conditions["repeated_login"],
        "purchases_without_id": is_purchase
        & F.col("ecommerce.transaction_id").isNull(),
    }
    distinct_rows = (
        raw_hits.withColumns(quality_checks)
        .groupBy("event_date", digest(*HIT_PAYLOAD_SCHEMA.names), *quality_checks)
        .agg(F.count("*").alias("copies"))
    )
    occurrence_count = F.col("copies")
    return (
        distinct_rows.groupBy("event_date")
        .agg(
            parse_day(F.col("event_date")).isNotNull().alias("valid_date"),
            F.sum(occurrence_count).alias("hits"),
            *(
                F.sum(F.when(F.col(name), occurrence_count).otherwise(0)).alias(name)
                for name in quality_checks
            ),
            F.sum(occurrence_count - 1).alias("repeated_rows"),
        )
        .withColumn(
            "passes",
            F.expr("valid_date AND repeated_session_id = 0 AND repeated_login = 0"),
        )
    )


def shard_contents(raw_hits: DataFrame) -> DataFrame:
    """Compute reconciliation metrics per shard and event: hit, visitor and parameter counts, and the time range."""
    return raw_hits.groupBy(shard().alias("shard_suffix"), "event_name").agg(
        F.count("*").alias("hits"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.sum(bags.entry_count(F.col("event_params.key"))).alias("param_entries"),
        F.min("event_timestamp").alias("first_time"),
        F.max("event_timestamp").alias("last_time"),
    )
