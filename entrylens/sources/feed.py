"""Validate raw JSON lines from the collectors and parse them into nested hits."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.times import parse_day
from entrylens.runtime import session_setting
from entrylens.sources.schemas import (
    DATE,
    FEED_LINE_SCHEMA,
    HIT_PAYLOAD_SCHEMA,
    TEXT,
    build_schema,
)

ACCEPTED = "ok"
REJECTED_LINE_SCHEMA = build_schema(FEED_LINE_SCHEMA, verdict=TEXT, arrival_date=DATE)


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that allows duplicate keys in JSON objects, keeping the last value."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `verdict` ('ok' or the first failed rule) and, for accepted lines, `hit`. Malformed lines never raise.

    Each payload is parsed once into a variant, which preserves the JSON types needed for validation and casts to the
    declared schema whether integers are encoded as numbers or strings. Optional values of the wrong type become null.

    Build and execute the result inside `allow_duplicate_json_keys`, or duplicate keys are rejected as invalid JSON.
    """
    parsed_lines = lines.select(
        "*", F.explode(F.array(_parse_with_sentinel(F.col("payload")))).alias("parsed")
    )
    variant = F.col("parsed")

    def get_field(name: str, data_type: str) -> Column:
        return F.try_variant_get(variant, f"$[0].{name}", data_type)

    def has_type(json_type: str, name: str) -> Column:
        return F.schema_of_variant(get_field(name, "variant")) == json_type

    def is_array_or_null(name: str) -> Column:
        is_null = get_field(name, "variant").isNull() | F.is_variant_null(
            get_field(name, "variant")
        )
        return get_field(name, "array<variant>").isNotNull() | is_null

    is_single_value = F.try_variant_get(variant, "$[1]", "bigint") == F.xxhash64(
        "payload"
    )
    is_object = F.try_variant_get(
        variant, "$[0]", "struct<event_name:string>"
    ).isNotNull()
    timestamp_str = get_field("event_timestamp", "string")
    # The parser drops the sign of -0, so detect it by reparsing the line with -0 replaced by -1.
    reparsed = F.try_parse_json(F.replace("payload", F.lit("-0"), F.lit("-1")))
    is_negative_zero = F.when(
        timestamp_str == "0",
        F.try_variant_get(reparsed, "$.event_timestamp", "int") < 0,
    ).eqNullSafe(True)
    is_integer = has_type("STRING", "event_timestamp") | (
        has_type("BIGINT", "event_timestamp") & ~is_negative_zero
    )
    rules = {
        "not_json": is_single_value & is_object,
        "bad_date": has_type("STRING", "event_date")
        & parse_day(get_field("event_date", "string")).isNotNull(),
        "bad_timestamp": is_integer & timestamp_str.rlike(r"\A[0-9]{1,18}\z"),
        "no_name": has_type("STRING", "event_name")
        & (get_field("event_name", "string") != ""),
        "bad_bag": is_array_or_null("event_params")
        & is_array_or_null("user_properties"),
    }
    rejection_reasons = [
        F.when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    ]
    hit = F.try_variant_get(variant, "$[0]", HIT_PAYLOAD_SCHEMA.simpleString())
    return (
        parsed_lines.withColumn(
            "verdict", F.coalesce(*rejection_reasons, F.lit(ACCEPTED))
        )
        .withColumn("hit", F.when(F.col("verdict") == ACCEPTED, hit))
        .drop("parsed")
    )


def accepted_hits(validated_lines: DataFrame) -> DataFrame:
    """Return the nested hits from accepted lines, with their arrival time, line ID and source file."""
    return validated_lines.filter(F.col("verdict") == ACCEPTED).select(
        "hit.*", "received_at", "line_id", "file_name"
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the original lines that failed validation, with their `verdict` and arrival date."""
    rejected = validated_lines.filter(F.col("verdict") != ACCEPTED)
    return rejected.withColumn(
        "arrival_date", F.col("received_at").cast("date")
    ).select(*REJECTED_LINE_SCHEMA.names)


def _parse_with_sentinel(payload: Column) -> Column:
    """Parse `[payload, sentinel]` to detect trailing content, which Spark's JSON parsers ignore.

    The sentinel is the payload's hash. It is the second element only if the payload is exactly one JSON value.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            payload,
            F.lit(","),
            F.xxhash64(payload).cast("string"),
            F.lit("]"),
        )
    )
