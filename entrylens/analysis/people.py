"""Identity resolution, cross-device conversion and visitor cohort analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns
from entrylens.operators.components import connected_components
from entrylens.operators.first_conversion import (
    SESSION_ORDER,
    filter_through_first_conversion,
)
from entrylens.operators.joins import join_lookup
from entrylens.runtime import materialise


def persons(hits: DataFrame) -> DataFrame:
    """Map each visitor in the raw hits to a person, with that person's visitor and account counts.

    Visitors are linked transitively through shared accounts, and `person_id` is the person's smallest visitor id.
    Accounts are the graph's nodes, with an edge from each of a visitor's accounts to their smallest one. The many
    visitors with at most one account therefore never enter the connected components iteration.
    """
    account = F.nullif("user_id", F.lit("")).alias("account")
    logins = materialise(
        hits.filter("user_pseudo_id IS NOT NULL")
        .select("user_pseudo_id", account)
        .distinct(),
        "logins",
    )
    visitors = logins.groupBy("user_pseudo_id").agg(F.min("account").alias("node"))
    identified = visitors.filter(F.col("node").isNotNull())
    edges = join_lookup(logins, identified, "user_pseudo_id").selectExpr(
        "node AS left", "account AS right"
    )
    components = materialise(connected_components(edges), "components")

    members = identified.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    account_counts = components.groupBy("component").agg(F.count("*").alias("accounts"))
    person_stats = (
        members.groupBy("component")
        .agg(F.min("user_pseudo_id").alias("person_id"), F.count("*").alias("visitors"))
        .join(account_counts, "component", "left")
        .fillna({"accounts": 1})
    )
    anonymous = visitors.filter(F.col("node").isNull()).selectExpr(
        "user_pseudo_id",
        "user_pseudo_id AS person_id",
        "1L AS visitors",
        "0L AS accounts",
    )
    return anonymous.unionByName(
        join_lookup(members, person_stats, "component").select(*anonymous.columns)
    )


def cross_device(sessions: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Aggregate converted persons by first-session device and first-purchase device."""
    remapped = identity_map.filter(
        F.col("person_id") != F.col("user_pseudo_id")
    ).select("user_pseudo_id", "person_id")
    session_cols = [*SESSION_ORDER, "device", "user_pseudo_id"]
    person_sessions = join_lookup(sessions, remapped, "user_pseudo_id", "left").select(
        F.coalesce("person_id", "user_pseudo_id").alias("person_id"),
        *session_cols,
        "is_converted"
    )
    session = F.struct(*session_cols)
    return (
        filter_through_first_conversion(person_sessions, "person_id")
        .filter("converts")
        .groupBy("person_id")
        .agg(
            F.min(session).alias("first"),
            F.max(session).alias("purchase"),
            F.count("*").alias("sessions"),
        )
        .groupBy(
            F.col("first.device").alias("first_device"),
            F.col("purchase.device").alias("purchase_device"),
        )
        .agg(
            F.count("*").alias("persons"),
            F.count_if(
                F.col("first.user_pseudo_id") != F.col("purchase.user_pseudo_id")
            ).alias("switched_browser"),
            F.avg("sessions").alias("avg_sessions_to_conversion"),
        )
    )


def cohorts(sessions: DataFrame) -> DataFrame:
    """Count daily active and cumulative converted visitors, in cohorts by first session date."""
    day = F.col("event_date")
    visitor_window = Window.partitionBy("user_pseudo_id")
    # Pre-aggregate so that the visitor and cohort windows each see one row per day.
    visitor_days = sessions.groupBy("user_pseudo_id", "event_date").agg(
        F.max("is_converted").alias("is_converted")
    )
    activity = materialise(
        visitor_days.select(
            day,
            F.min(day).over(visitor_window).alias("cohort_date"),
            (
                day == F.min(F.when(F.col("is_converted"), day)).over(visitor_window)
            ).alias("first_converts"),
        )
        .groupBy("cohort_date", "event_date")
        .agg(
            F.count("*").alias("active_visitors"),
            F.count_if("first_converts").alias("new_buyers"),
        ),
        "cohorts",
    )
    date_spine = (
        activity.filter(day == F.col("cohort_date"))
        .select("cohort_date", activity.agg(F.max(day)).scalar().alias("last_day"))
        .selectExpr(
            "cohort_date", "explode(sequence(cohort_date, last_day)) AS event_date"
        )
    )
    cumulative_window = Window.partitionBy("cohort_date").orderBy(day)
    return (
        activity.unionByName(date_spine, allowMissingColumns=True)
        .fillna(0)
        .groupBy("cohort_date", "event_date")
        .agg(*sum_columns("active_visitors", "new_buyers"))
        .select(
            "cohort_date",
            F.datediff(day, "cohort_date").alias("days_since"),
            F.first("active_visitors").over(cumulative_window).alias("cohort_size"),
            "active_visitors",
            F.sum("new_buyers").over(cumulative_window).alias("converted_so_far"),
        )
    )
