"""Approximate quantiles and heavy hitters using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_ACCURACY = 1000
MERGE_GROUPS = 256


def session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the daily median and 95th percentile of session duration and page views, within 0.1% rank error."""
    duration_quantiles = F.percentile_approx(
        F.col("end_time") - F.col("start_time"), [0.5, 0.95], RANK_ACCURACY
    )
    page_view_quantiles = F.percentile_approx("page_views", [0.5, 0.95], RANK_ACCURACY)
    return sessions.groupBy("event_date").agg(
        F.count("*").alias("sessions"),
        duration_quantiles[0].alias("p50_micros"),
        duration_quantiles[1].alias("p95_micros"),
        page_view_quantiles[0].alias("p50_pages"),
        page_view_quantiles[1].alias("p95_pages"),
    )


def frequent_urls(hits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all full URLs with more than `min_share` of the page views, and none with less than half that share.

    Each task keeps a Misra-Gries frequent-items sketch, so the many URLs made unique by click ids are never shuffled.
    Sketches are merged in two stages to keep the final task small. With 32 / min_share counters, the error is below a
    quarter of `min_share` times the total views regardless of row order, so the threshold is set at three quarters.
    """
    num_counters = round(32 / min_share)
    max_results = round(2 / min_share)
    return (
        hits.filter("is_page_view AND page_location IS NOT NULL")
        .select("page_location")
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("views"),
            F.expr(f"approx_top_k_accumulate(page_location, {num_counters}) AS sketch"),
        )
        # Without a grouping key, an empty partition would produce an untyped sketch, which Spark cannot merge.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("views").alias("views"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .select(
            "views", F.expr(f"inline(approx_top_k_estimate(sketch, {max_results}))")
        )
        .filter(F.col("count") > F.col("views") * (0.75 * min_share))
        .select(
            F.col("item").alias("page_location"), F.col("count").alias("views_estimate")
        )
    )
