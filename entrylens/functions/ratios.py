"""Means, rates and confidence bounds computed from counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Return the ratio of two non-negative integers, rounded half up, or null if the denominator is 0.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 1.005 exactly.
    """
    scale = 10**digits
    scaled_ratio = F.call_function(
        "div",
        numerator * (2 * scale) + denominator,
        F.when(denominator > 0, denominator * 2),
    )
    return scaled_ratio / scale


def rounded_mean(values: Column, digits: int = 2) -> Column:
    """Aggregate an integer column to the mean of its non-null values, rounded half up."""
    return rounded_ratio(F.sum(values), F.count(values), digits)


def percent(count_column: str, total_column: str, digits: int = 2) -> Column:
    """Return `count_column` as a percentage of `total_column`, rounded half up."""
    return rounded_ratio(F.col(count_column) * 100, F.col(total_column), digits)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    n = trials.cast("double")
    p = successes / n
    margin = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)
