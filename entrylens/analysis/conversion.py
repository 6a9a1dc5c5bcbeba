"""Session conversion analyses: funnel steps, pages and time to purchase, and breakdowns by universe."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import first_hit
from entrylens.functions.ratios import percent
from entrylens.functions.times import MICROS_PER_SECOND
from entrylens.operators.sessions import UNIVERSE_COLUMNS, all_sessions
from entrylens.operators.steps import step_times
from entrylens.operators.timeline import Timeline
from entrylens.settings import DEFAULT_SETTINGS, Settings


def step_funnel(hits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute a daily ordered funnel: sessions per step, share of the previous step and mean time between steps.

    The steps are any page view, a page view for each progress marker in order, and the purchase. Only in-scope hits
    are counted.
    """
    is_page_view = F.col("is_page_view")
    progress_steps = [
        is_page_view & F.col("type_page").contains(marker)
        for marker in settings.progress_markers
    ]
    steps = [is_page_view, *progress_steps, F.col("is_converting")]
    step_time = F.col("time")
    previous_step_time = F.get("times", F.col("index") - 1)
    return (
        step_times(hits.filter("in_scope"), steps)
        .select("event_date", "times", F.posexplode("times").alias("index", "time"))
        .groupBy("event_date", (F.col("index") + 1).alias("step"))
        .agg(
            F.count(step_time).alias("sessions"),
            F.try_divide(F.count(step_time), F.count(previous_step_time)).alias(
                "step_share"
            ),
            (F.avg(step_time - previous_step_time) / MICROS_PER_SECOND).alias(
                "avg_seconds"
            ),
        )
    )


def pages_to_conversion(tracked_sessions: DataFrame) -> DataFrame:
    """Count converted sessions by universe and pages viewed before purchase, with the cumulative share."""
    converted = tracked_sessions.filter("is_converted")
    counts = converted.groupBy(*UNIVERSE_COLUMNS, "pages_before_purchase").agg(
        F.count("*").alias("sessions")
    )
    # n page views yield at most about sqrt(2n) distinct page counts, so the window partitions stay small.
    universe_window = Window.partitionBy(*UNIVERSE_COLUMNS)
    cumulative_sessions = F.sum("sessions").over(
        universe_window.orderBy("pages_before_purchase")
    )
    return counts.withColumn(
        "cumulative_share",
        cumulative_sessions / F.sum("sessions").over(universe_window),
    )


def wait_quantiles(
    sessions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the time from first hit to purchase, by universe and device.

    Spark's exact percentile holds all of a group's values in one task, so they are ranked in one-second buckets instead.
    """
    group_keys = ["univers_affichage", "device"]
    time_to_purchase = F.col("purchase_time") - F.col("start_time")
    histogram = (
        sessions.filter("is_converted")
        .groupBy(*group_keys, time_to_purchase.alias("wait"))
        .agg(F.count("*").alias("sessions"))
    )
    ranked = Timeline(group_keys, ["wait"], MICROS_PER_SECOND).with_running_sum(
        histogram, F.col("sessions"), "rank", total="total"
    )

    def build_percentile(q: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("total") * q, F.col("wait"))
        ).alias(f"p{q}_micros")

    return ranked.groupBy(*group_keys).agg(
        F.sum("sessions").alias("converted_sessions"),
        *map(build_percentile, percentiles),
        F.max("wait").alias("max_micros"),
    )


def cross_sell(hits: DataFrame) -> DataFrame:
    """Count sessions by entry universe and first-purchase universe (null if there was no purchase)."""
    first_purchase = first_hit(F.col("is_converting"), *UNIVERSE_COLUMNS)
    purchase_columns = [
        first_purchase[field].alias(name)
        for field, name in zip(
            UNIVERSE_COLUMNS, ["bought_univers", "bought_sous_univers"]
        )
    ]
    counts = (
        all_sessions(hits.filter("in_scope"), *purchase_columns)
        .groupBy(*UNIVERSE_COLUMNS, "bought_univers", "bought_sous_univers")
        .agg(F.count("*").alias("sessions"))
    )
    return counts.withColumn(
        "share",
        F.col("sessions")
        / F.sum("sessions").over(Window.partitionBy(*UNIVERSE_COLUMNS)),
    )


def subtotals(sessions: DataFrame) -> DataFrame:
    """Cube the funnel by day, universe and device, with exact distinct visitor counts, which are non-additive.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1) that distinguishes subtotals from actual nulls.
    """
    dimensions = ["event_date", "univers_affichage", "device"]
    measures = {
        "sessions": F.count("*"),
        "logged_sessions": F.count_if("is_user_logged"),
        "progressed_sessions": F.count_if("is_progressed"),
        "converted_sessions": F.count_if("is_converted"),
        "visitors": F.count_distinct("user_pseudo_id"),
    }
    return (
        sessions.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(agg_expr.alias(name) for name, agg_expr in measures.items()),
        )
        .select(
            "rolled_up",
            *dimensions,
            *measures,
            percent("converted_sessions", "sessions").alias("conversion_rate"),
        )
    )
