"""Explode and profile the `event_params` and `user_properties` arrays of nested hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import most_frequent_value, sum_columns
from entrylens.operators.joins import join_lookup


def _explode_parameter_arrays(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    arrays_by_name = F.create_map(
        F.lit("event_params"),
        "event_params",
        F.lit("user_properties"),
        "user_properties",
    )
    return raw.select(
        *passthrough_columns, F.explode(arrays_by_name).alias("bag", "entries")
    )


def parameter_rows(raw: DataFrame) -> DataFrame:
    """Return one row per event parameter or user property, so custom dimensions can be queried without nested types."""
    hit_columns = ["user_pseudo_id", "event_timestamp", "event_name"]
    entries = _explode_parameter_arrays(raw, *hit_columns).select(
        *hit_columns, "bag", F.posexplode("entries").alias("entry_index", "entry")
    )
    return entries.select(
        *hit_columns,
        "bag",
        "entry_index",
        F.col("entry.key").alias("param_key"),
        "entry.value.string_value",
        "entry.value.int_value",
        F.coalesce("entry.value.double_value", "entry.value.float_value").alias(
            "real_value"
        ),
    )


def catalog(raw: DataFrame) -> DataFrame:
    """Profile each event's parameter keys by frequency, value type and most common string, to help choose settings."""
    group_keys = ["bag", "event_name", "param_key"]
    # Keep the key array on each entry to detect a key's first occurrence, so hits can be counted without a hit id.
    entries = _explode_parameter_arrays(raw, "event_name").select(
        "bag",
        "event_name",
        F.col("entries.key").alias("keys"),
        F.posexplode("entries").alias("index", "entry"),
    )
    key, index = F.col("entry.key"), F.col("index")
    is_first = F.array_position("keys", key) == index + 1
    has_later_duplicate = F.array_contains(
        F.slice("keys", index + 2, F.size("keys")), key
    )
    value_counts = (
        entries.filter(key.isNotNull())
        .groupBy(
            "bag",
            "event_name",
            key.alias("param_key"),
            F.col("entry.value.string_value").alias("text"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_first).alias("hits"),
            F.count_if(is_first & has_later_duplicate).alias("repeating_hits"),
            F.count("entry.value.string_value").alias("string_entries"),
            F.count("entry.value.int_value").alias("int_entries"),
        )
    )
    key_stats = value_counts.groupBy(*group_keys).agg(
        *sum_columns(
            "entries", "hits", "repeating_hits", "string_entries", "int_entries"
        ),
        F.count("text").alias("distinct_strings"),
        most_frequent_value("text", "string_entries").alias("top_string"),
    )
    event_counts = raw.groupBy("event_name").agg(F.count("*").alias("event_hits"))
    coverage = (F.col("hits") / F.col("event_hits")).alias("coverage")
    return join_lookup(key_stats, event_counts, "event_name").select(
        *key_stats.columns, coverage
    )
