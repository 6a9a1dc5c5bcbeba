"""Variant labelling and deduplication for the report table shared by both funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.operators.funnels import START, TRACKED
from entrylens.sources.schemas import (
    REPORT_SCHEMA,
    REPORT_DIMENSIONS_SCHEMA,
    REPORT_MEASURES_SCHEMA,
)

REPORT_KEYS = ["variant", *REPORT_DIMENSIONS_SCHEMA.names]


def variant(columns: Sequence[str] = REPORT_SCHEMA.names) -> Column:
    """Infer which funnel wrote a row, given the report's columns. Only the tracked funnel counts unique pages."""
    if "average_unique_pages_per_session" not in map(str.lower, columns):
        return F.lit(START.name)
    return F.when(
        F.col("average_unique_pages_per_session").isNull(), START.name
    ).otherwise(TRACKED.name)


def with_variant(report: DataFrame) -> DataFrame:
    """Prepend a `variant` column with the name of the funnel that wrote each row."""
    return report.select(variant().alias("variant"), *REPORT_SCHEMA.names)


def deduplicate_report(report: DataFrame) -> DataFrame:
    """Keep the row with the most sessions per funnel and group, breaking ties by the highest remaining measures."""
    max_measures = F.max(F.struct(*REPORT_MEASURES_SCHEMA.names)).alias("measures")
    return (
        with_variant(report)
        .groupBy(*REPORT_KEYS)
        .agg(max_measures)
        .select(*REPORT_KEYS, "measures.*")
    )
