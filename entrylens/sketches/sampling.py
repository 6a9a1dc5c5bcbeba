"""Deterministic visitor sampling that keeps sessions intact, for low-cost trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_visitors(raw_hits: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Return all hits for 1 in `sampling_factor` visitors. Hashing the ID keeps the sample stable across runs and days."""
    visitor_id = F.col("user_pseudo_id")
    return raw_hits.filter(
        visitor_id.isNotNull()
        & (F.pmod(F.xxhash64(F.lit("sample"), visitor_id), F.lit(sampling_factor)) == 0)
    )


def estimate_totals(
    sampled_sessions: DataFrame, sampling_factor: int = 10
) -> DataFrame:
    """Count sampled sessions, logins, progressions and conversions, and extrapolate them to all visitors."""
    counts = sampled_sessions.agg(
        F.count("*").alias("sessions"),
        F.count_if("is_user_logged").alias("logged"),
        F.count_if("is_progressed").alias("progressed"),
        F.count_if("is_converted").alias("converted"),
    )
    return counts.unpivot([], counts.columns, "metric", "sampled").withColumn(
        "estimate", F.col("sampled") * sampling_factor
    )
