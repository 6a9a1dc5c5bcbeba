"""Entry-page analyses: rolling conversion rates, Wilson score ranking, revenue and URL variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import (
    most_frequent_value,
    session_counts,
    sum_columns,
)
from entrylens.functions.ratios import percent, wilson_lower_bound
from entrylens.functions.urls import canonical_page
from entrylens.operators.sessions import (
    SESSION_KEYS,
    UNIVERSE_COLUMNS,
    all_sessions,
    filter_session_hits,
)

# Placeholder values that tracking tags send when the transaction id is missing.
PLACEHOLDER_TRANSACTIONS = ("", "(not set)")


def rolling_conversion(sessions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling sessions, conversions and exact distinct visitors per entry page and active day.

    Each visitor-day counts towards distinct visitors only until that visitor's next day on the page. This counts each
    visitor once per window, and only aggregates, not visitor rows, are exploded across the following days.
    """
    visitor_days = (
        sessions.filter(F.col("entry_page").isNotNull())
        .groupBy("entry_page", "user_pseudo_id", "event_date")
        .agg(*session_counts())
    )
    next_visit_date = F.lead("event_date").over(
        Window.partitionBy("entry_page", "user_pseudo_id").orderBy("event_date")
    )
    page_days = (
        visitor_days.withColumn(
            "stands_for",
            F.least(F.datediff(next_visit_date, "event_date"), F.lit(window_days)),
        )
        .groupBy("entry_page", "event_date", "stands_for")
        .agg(
            *sum_columns("sessions", "converted_sessions"),
            F.count("*").alias("visitors"),
        )
    )
    day_offset = F.col("age")
    suffix = f"{window_days}d"
    return (
        page_days.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("entry_page", F.date_add("event_date", day_offset).alias("event_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("sessions"))).alias("sessions"),
            F.sum("sessions").alias(f"sessions_{suffix}"),
            F.sum("converted_sessions").alias(f"converted_{suffix}"),
            F.sum(F.when(day_offset < F.col("stands_for"), F.col("visitors"))).alias(
                f"visitors_{suffix}"
            ),
        )
        .filter(F.col("sessions").isNotNull())
        .withColumn(
            f"conversion_rate_{suffix}",
            percent(f"converted_{suffix}", f"sessions_{suffix}"),
        )
    )


def best_entry_pages(
    tracked_sessions: DataFrame, top_n: int = 10, min_sessions: int = 10
) -> DataFrame:
    """Return each universe's top entry pages by Wilson lower bound of conversion rate, which penalises small samples."""
    rank_window = Window.partitionBy(*UNIVERSE_COLUMNS).orderBy(
        F.desc("lower_bound"), "entry_page"
    )
    return (
        tracked_sessions.filter(F.col("entry_page").isNotNull())
        .groupBy(*UNIVERSE_COLUMNS, "entry_page")
        .agg(*session_counts())
        .filter((F.col("sessions") >= min_sessions) & (F.col("converted_sessions") > 0))
        .withColumn(
            "lower_bound",
            wilson_lower_bound(F.col("converted_sessions"), F.col("sessions")),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *UNIVERSE_COLUMNS,
            "place",
            "entry_page",
            "sessions",
            "converted_sessions",
            "lower_bound",
        )
    )


def revenue(hits: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per entry page, deduplicating by transaction id and keeping the earliest hit."""
    has_transaction_id = ~F.col("transaction_id").isin(*PLACEHOLDER_TRANSACTIONS)
    purchases = filter_session_hits(hits).filter(
        F.col("is_converting") & has_transaction_id
    )
    amount = F.col("purchase_revenue")
    dedup_sort_key = F.struct(
        "event_timestamp", *SESSION_KEYS, amount.isNull(), -amount, amount
    )
    session_revenue = (
        purchases.groupBy("transaction_id")
        .agg(F.min(dedup_sort_key).alias("order"), F.count("*").alias("hits"))
        .groupBy("order.session_key", "order.event_date")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(F.col("hits") - 1).alias("resent_hits"),
            F.sum(F.coalesce("order.purchase_revenue", F.lit(0.0))).alias("revenue"),
        )
    )
    entry_pages = all_sessions(hits.filter("is_page_view")).select(
        *SESSION_KEYS, "entry_page"
    )
    grouped_by_page = session_revenue.join(entry_pages, SESSION_KEYS, "left").groupBy(
        "entry_page"
    )
    return grouped_by_page.agg(*sum_columns("transactions", "resent_hits", "revenue"))


def spellings(sessions: DataFrame) -> DataFrame:
    """Find entry pages with multiple URL variants, which the funnels count separately and may suppress as small groups.

    `stray_sessions` counts the sessions that did not enter through the most frequent variant.
    """
    return (
        sessions.filter(F.col("entry_page").isNotNull())
        .groupBy("entry_page")
        .agg(*session_counts())
        .groupBy(canonical_page(F.col("entry_page")).alias("canonical_page"))
        .agg(
            F.count("*").alias("spellings"),
            most_frequent_value("entry_page", "sessions").alias("commonest_spelling"),
            *sum_columns("sessions", "converted_sessions"),
            (F.sum("sessions") - F.max("sessions")).alias("stray_sessions"),
        )
        .filter(F.col("spellings") > 1)
    )
