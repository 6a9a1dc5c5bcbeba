"""Monitoring for the stored report: missing and duplicate loads, weekly trends and conversion anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns
from entrylens.operators.funnels import FUNNELS, TRACKED
from entrylens.operators.report import with_variant, deduplicate_report
from entrylens.sources.schemas import REPORT_DIMENSIONS_SCHEMA, REPORT_MEASURES_SCHEMA


def load_calendar(report: DataFrame) -> DataFrame:
    """Return the load status for each funnel and calendar day: 'missing', 'conflicting', 'doubled' or 'ok'."""
    measures = F.struct(*REPORT_MEASURES_SCHEMA.names)
    load_stats = (
        with_variant(report)
        .groupBy("variant", *REPORT_DIMENSIONS_SCHEMA.names)
        .agg(
            F.count("*").alias("row_count"),
            (F.min(measures) != F.max(measures)).alias("conflicts"),
        )
        .groupBy("variant", "event_date")
        .agg(
            *sum_columns("row_count"),
            F.count("*").alias("group_count"),
            F.max("conflicts").alias("conflicts"),
        )
    )
    date_spine = (
        report.agg(F.sequence(F.min("event_date"), F.max("event_date")).alias("days"))
        .select(F.explode("days").alias("event_date"))
        .withColumn("variant", F.explode(F.lit(list(FUNNELS))))
    )
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("conflicts"), "conflicting")
        .when(F.col("row_count") > F.col("group_count"), "doubled")
        .otherwise("ok")
    )
    daily_loads = date_spine.join(load_stats, ["variant", "event_date"], "left").fillna(
        0
    )
    return daily_loads.withColumn("status", status).drop("conflicts")


def weekly_trend(report: DataFrame) -> DataFrame:
    """Aggregate by funnel, entry page and week, with session-weighted means and the previous week's conversion rate."""
    sessions = F.col("total_sessions")
    avg_pages = F.col("average_pages_per_session")
    week_start = F.date_sub("event_date", F.weekday("event_date")).alias("week_start")
    weighted_avg_pages = F.try_divide(
        F.sum(avg_pages * sessions), F.sum(F.when(avg_pages.isNotNull(), sessions))
    )
    previous_week_window = (
        Window.partitionBy("variant", "entry_page")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        deduplicate_report(report)
        .groupBy("variant", "entry_page", week_start)
        .agg(
            F.count_distinct("event_date").alias("reported_days"),
            *sum_columns("total_sessions", "converted_sessions"),
            weighted_avg_pages.alias("average_pages_per_session"),
        )
        .withColumn(
            "conversion_rate", F.try_divide(F.col("converted_sessions") * 100, sessions)
        )
        .withColumn(
            "previous_conversion_rate",
            F.max("conversion_rate").over(previous_week_window),
        )
    )


def tracked_page_days(report: DataFrame) -> DataFrame:
    """Sum the tracked funnel's sessions and conversions per entry page and day, after deduplicating repeated loads."""
    tracked = deduplicate_report(report).filter(F.col("variant") == TRACKED.name)
    return tracked.groupBy("entry_page", "event_date").agg(
        *sum_columns("total_sessions", "converted_sessions")
    )


def conversion_alerts(
    report: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    z_threshold: float = 3.29,
) -> DataFrame:
    """Return days when an entry page's conversions are over `z_threshold` standard deviations from its trailing baseline."""
    baseline_window = (
        Window.partitionBy("entry_page")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = F.try_divide(
        F.sum("converted_sessions").over(baseline_window),
        F.sum("total_sessions").over(baseline_window),
    )
    n = F.col("total_sessions")
    p = F.col("baseline_share")
    z_score = F.when(
        (n > 0) & (p > 0) & (p < 1),
        (F.col("converted_sessions") - n * p) / F.sqrt(n * p * (1 - p)),
    )
    return (
        tracked_page_days(report)
        .withColumn(
            "baseline_share",
            F.when(F.count("*").over(baseline_window) >= min_days, baseline),
        )
        .withColumn("z_score", z_score)
        .filter(F.abs("z_score") > z_threshold)
    )
