"""Empirical Bayes shrinkage of conversion rates for small groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import session_counts
from entrylens.runtime import materialise


def shrunk_rates(
    tracked_sessions: DataFrame, min_prior_sessions: int = 10
) -> DataFrame:
    """Shrink the conversion rate of each entry page and tracking code towards a beta prior.

    Smaller groups are shrunk more. The prior is fitted by the method of moments to groups with at least
    `min_prior_sessions` sessions. If their rates have no variance, the raw rates are returned.
    """
    with_entry = tracked_sessions.filter(F.col("entry_page").isNotNull())
    groups = materialise(
        with_entry.groupBy("entry_page", "id_tracking").agg(*session_counts()), "groups"
    )
    sessions = F.col("sessions")
    converted = F.col("converted_sessions")
    rate = converted / sessions
    prior_groups = groups.filter(sessions >= min_prior_sessions)
    mean, variance, has_variance = prior_groups.agg(
        F.avg(rate), F.var_pop(rate), F.min(rate) < F.max(rate)
    ).first()
    prior_weight = max(mean * (1 - mean) / variance - 1, 0.0) if has_variance else 0.0
    return groups.withColumn(
        "shrunk_rate",
        100 * (converted + prior_weight * (mean or 0.0)) / (sessions + prior_weight),
    )
