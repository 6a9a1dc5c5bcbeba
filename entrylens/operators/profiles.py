"""Entry-page funnels for multiple team profiles, each with its own funnel definition."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from entrylens.functions.aggregates import first_value
from entrylens.functions.bags import max_string
from entrylens.functions.ratios import percent
from entrylens.functions.texts import contains_any
from entrylens.operators.hits import is_in_scope
from entrylens.operators.sessions import group_by_session
from entrylens.sources.frames import create_empty_df

_GROUP_KEYS = ["profile", "event_date", "entry_page", "split_value"]
_PROFILE_SESSION_SCHEMA = (
    "event_date date, profile string, min_sessions bigint, entry_page string, split_value string,"
    " is_progressed boolean, is_converted boolean"
)


def funnel_per_profile(hits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each profile's funnel by day, entry page and the value of its split parameter.

    Profiles are configuration, so they are collected and turned into columns of a single session aggregation. This
    avoids a join that would fan out the hits, and each profile adds only a few values to the shuffle.
    """
    profile_rows = profiles.collect()
    sessions = (
        _sessions(hits, profile_rows)
        if profile_rows
        else create_empty_df(hits.sparkSession, _PROFILE_SESSION_SCHEMA)
    )
    return (
        sessions.filter(F.col("entry_page").isNotNull())
        .groupBy(*_GROUP_KEYS, "min_sessions")
        .agg(
            F.count("*").alias("total_sessions"),
            F.count_if("is_progressed").alias("progressed_sessions"),
            F.count_if("is_converted").alias("converted_sessions"),
        )
        .filter(F.col("total_sessions") >= F.col("min_sessions"))
        .drop("min_sessions")
        .withColumn("conversion_rate", percent("converted_sessions", "total_sessions"))
    )


def _sessions(hits: DataFrame, profiles: list[Row]) -> DataFrame:
    split_columns = {
        f"split_{index}": max_string(F.col("texts"), profile.split_key)
        for index, profile in enumerate(profiles)
    }
    profile_sessions = F.array(
        *(
            _build_profile_session(profile, name)
            for profile, name in zip(profiles, split_columns)
        )
    )
    return (
        group_by_session(hits.withColumns(split_columns))
        .agg(profile_sessions.alias("views"))
        .select("event_date", F.inline("views"))
    )


def _build_profile_session(profile: Row, split_column: str) -> Column:
    def get_non_null_values(field: str) -> tuple[str, ...]:
        return tuple(value for value in profile[field] if value is not None)

    in_scope = is_in_scope(
        get_non_null_values("universes"), get_non_null_values("sub_universes")
    )
    is_conversion = in_scope & F.col("event_name").eqNullSafe(profile.conversion_event)
    if profile.needs_transaction:
        is_conversion &= F.col("transaction_id").isNotNull()
    return F.struct(
        F.lit(profile.profile).alias("profile"),
        F.lit(profile.min_sessions).cast("bigint").alias("min_sessions"),
        first_value(in_scope, "page").alias("entry_page"),
        first_value(F.col(split_column).isNotNull(), split_column).alias("split_value"),
        F.max(
            in_scope
            & contains_any(F.col("type_page"), get_non_null_values("progress_markers"))
        ).alias("is_progressed"),
        F.max(is_conversion).alias("is_converted"),
    )
