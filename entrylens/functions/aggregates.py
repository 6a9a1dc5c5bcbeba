"""Aggregates over hits and sessions. Each has constant-size state, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamped_struct(condition: Column, *fields: str) -> Column:
    """Return a struct of the hit's timestamp and the given fields, or null if the condition is not met.

    Structs sort by timestamp, then by their fields with nulls first, so tie-breaking is independent of row order.
    """
    return F.when(condition, F.struct("event_timestamp", *fields))


def first_hit(condition: Column, *fields: str) -> Column:
    """Return the struct for the earliest hit that meets the condition; its fields may be null."""
    return F.min(timestamped_struct(condition, *fields))


def first_value(condition: Column, field: str) -> Column:
    """Return `field` from the earliest hit that meets the condition; ties go to the smallest value."""
    return first_hit(condition, field)[field]


def last_value(condition: Column, field: str) -> Column:
    """Return `field` from the latest hit that meets the condition; ties go to the largest value."""
    return F.max(timestamped_struct(condition, field))[field]


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the value from the row with the highest count; ties go to the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def purchase_time() -> Column:
    """Return the timestamp of the first converting hit, or null if there is none."""
    return F.min(F.when(F.col("is_converting"), F.col("event_timestamp"))).alias(
        "purchase_time"
    )


def session_counts() -> list[Column]:
    """Return the total and converted session counts."""
    return [
        F.count("*").alias("sessions"),
        F.count_if("is_converted").alias("converted_sessions"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(column).alias(column) for column in columns]
