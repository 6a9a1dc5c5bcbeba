"""Analyses of tracking codes, campaign tags and marketing channels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import (
    first_value,
    last_value,
    session_counts,
    sum_columns,
)
from entrylens.functions.ratios import percent
from entrylens.functions.urls import extract_query_param
from entrylens.operators.joins import join_lookup
from entrylens.operators.sessions import group_by_session

UNTRACKED, UNKNOWN = "untracked", "unknown"


def with_channel(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the `channel` registered for each row's tracking code as of its event date.

    Null codes map to 'untracked', and codes with no channel on that date to 'unknown'. The registry is first converted
    to non-overlapping validity periods, so duplicate entries cannot fan out the join.
    """
    validity_periods = (
        registry.filter("id_tracking IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy(F.col("id_tracking").alias("code"), "valid_from")
        .agg(F.min("channel").alias("registered"))
        .withColumn(
            "valid_until",
            F.lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from")),
        )
    )
    event_date = F.col("event_date")
    code = F.col("id_tracking")
    valid_until = F.col("valid_until")
    join_condition = (
        (code == F.col("code"))
        & (event_date >= F.col("valid_from"))
        & (valid_until.isNull() | (event_date < valid_until))
    )
    channel = F.when(code.isNull(), UNTRACKED).otherwise(
        F.coalesce("registered", F.lit(UNKNOWN))
    )
    return join_lookup(df, validity_periods, join_condition, "left").select(
        *df.columns, channel.alias("channel")
    )


def channel_funnel(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Count total, progressed and converted sessions per day and channel, aggregating by code before the lookup."""
    code_counts = sessions.groupBy("event_date", "id_tracking").agg(
        *session_counts(), F.count_if("is_progressed").alias("progressed_sessions")
    )
    return (
        with_channel(code_counts, registry)
        .groupBy("event_date", "channel")
        .agg(*sum_columns("sessions", "progressed_sessions", "converted_sessions"))
        .withColumn("conversion_rate", percent("converted_sessions", "sessions"))
    )


def register_gaps(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """List the tracking codes that resolve to the 'unknown' channel, with the likely cause in `fault`.

    A code is 'entered_late' if it was used before its earliest `valid_from`, or 'incomplete' if its registry rows lack
    a date or channel. Otherwise it is 'misspelt' if it matches a registered code (`registered_as`) after trimming and
    lowercasing, or 'missing' if it does not.
    """
    daily_counts = sessions.groupBy("event_date", "id_tracking").agg(*session_counts())
    unknown_codes = (
        with_channel(daily_counts, registry)
        .filter(F.col("channel") == UNKNOWN)
        .groupBy("id_tracking")
        .agg(
            F.min("event_date").alias("first_date"),
            *sum_columns("sessions", "converted_sessions")
        )
    )
    normalised_code = F.lower(F.trim("id_tracking")).alias("folded")
    exact_lookup = registry.groupBy("id_tracking").agg(
        F.min("valid_from").alias("entered"), F.lit(True).alias("is_listed")
    )
    normalised_lookup = registry.groupBy(normalised_code).agg(
        F.min("id_tracking").alias("similar")
    )
    fault = (
        F.when(F.col("first_date") < F.col("entered"), "entered_late")
        .when(F.col("is_listed"), "incomplete")
        .when(F.col("similar").isNotNull(), "misspelt")
        .otherwise("missing")
    )
    return (
        unknown_codes.select("*", normalised_code)
        .join(exact_lookup, "id_tracking", "left")
        .join(normalised_lookup, "folded", "left")
        .withColumn("fault", fault)
        .select(
            *unknown_codes.columns,
            "fault",
            F.when(F.col("fault") == "misspelt", F.col("similar")).alias(
                "registered_as"
            )
        )
    )


def first_and_last_codes(hits: DataFrame) -> DataFrame:
    """Count sessions by first and last tracking code, exposing later codes that first-touch attribution ignores."""
    is_tracking = F.col("is_tracking")
    code = F.when(is_tracking, F.col("id_tracking"))
    sessions = group_by_session(hits.filter("is_tracking OR is_converting")).agg(
        first_value(is_tracking, "id_tracking").alias("first_id_tracking"),
        last_value(is_tracking, "id_tracking").alias("last_id_tracking"),
        (F.min(code) != F.max(code)).alias("has_several"),
        F.max("is_converting").alias("is_converted"),
    )
    return (
        sessions.filter(F.col("first_id_tracking").isNotNull())
        .groupBy("first_id_tracking", "last_id_tracking")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("has_several").alias("multi_code_sessions"),
            F.count_if("is_converted").alias("converted_sessions"),
        )
    )


def campaign_tags(start_sessions: DataFrame) -> DataFrame:
    """Count sessions by their entry URL's UTM tags. Tagged but untracked sessions indicate a missing tracking hit."""
    utm_columns = [
        extract_query_param(F.col("entry_url"), name).alias(name)
        for name in ("utm_source", "utm_medium")
    ]
    return start_sessions.groupBy(*utm_columns).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("id_tracking").isNull()).alias("untracked_sessions"),
        F.count_if("is_converted").alias("converted_sessions"),
    )
