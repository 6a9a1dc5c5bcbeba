"""Select each visitor's or person's sessions up to their first purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.operators.joins import SaltedGroups
from entrylens.operators.sessions import SESSION_KEYS
from entrylens.runtime import materialise

SESSION_ORDER = ["start_time", *SESSION_KEYS]


def filter_through_first_conversion(
    sessions: DataFrame, user_key: str, max_ordinary_sessions: int = 2_000
) -> DataFrame:
    """Keep each user's sessions up to and including the first conversion, or all of them if the user never converts.

    Requires no sort. Adds two user-level flags: `converts`, and `is_heavy`, which lets a `Timeline` split only users
    with more than `max_ordinary_sessions` sessions.
    """
    sort_key = F.struct(*SESSION_ORDER)
    cutoff = F.col("last_place")
    user_groups = SaltedGroups(
        materialise(sessions, "sessions"), user_key, *SESSION_KEYS
    )
    user_stats = user_groups.aggregate(
        F.min(F.when(F.col("is_converted"), sort_key)).alias("last_place"),
        (F.count("*") > max_ordinary_sessions).alias("is_heavy"),
    )
    return (
        user_groups.join(
            materialise(
                user_stats.filter(cutoff.isNotNull() | F.col("is_heavy")), "owners"
            ),
            "left",
        )
        .filter(cutoff.isNull() | (sort_key <= cutoff))
        .select(*sessions.columns, cutoff.isNotNull().alias("converts"), "is_heavy")
        .fillna({"is_heavy": False})
    )
