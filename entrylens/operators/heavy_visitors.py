"""Detect heavy visitors, such as proxies and crawlers, whose hits must be split across tasks rather than collected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.times import parse_day
from entrylens.operators.joins import SaltedLookup
from entrylens.sources.schemas import DATE

MAX_ORDINARY_HITS = 2_000

# A precomputed `heavy_visitors` result. If None, the operator computes its own.
HeavyVisitorLookup = SaltedLookup | None


def heavy_visitors(hits: DataFrame, by_day: bool = True) -> SaltedLookup:
    """Return a lookup of visitors with more than `MAX_ORDINARY_HITS` hits in a day, or in total if `by_day` is false.

    Accepts flattened hits, but nested hits are cheaper because only the visitor and date columns are read.
    """
    date_keys = ["event_date"] if by_day else []
    counts = hits.groupBy(_visitor_hash().alias("visitor_hash"), *date_keys).count()
    heavy = counts.filter(F.col("count") > MAX_ORDINARY_HITS).select(
        "visitor_hash", *date_keys, F.lit(True).alias("is_heavy")
    )
    if by_day and hits.schema["event_date"].dataType != DATE:
        heavy = heavy.withColumn("event_date", parse_day(F.col("event_date")))
    return SaltedLookup(heavy, ["visitor_hash", *date_keys])


def with_is_heavy(
    hits: DataFrame, lookup: HeavyVisitorLookup = None, by_day: bool = True
) -> DataFrame:
    """Add the `is_heavy` flag to flattened hits."""
    joined = (lookup or heavy_visitors(hits, by_day)).join(
        hits.withColumn("visitor_hash", _visitor_hash()), "left"
    )
    return joined.withColumn("is_heavy", F.col("is_heavy").isNotNull()).drop(
        "visitor_hash"
    )


def any_heavy() -> Column:
    """Propagate `is_heavy` as an aggregate. As a grouping key, it would make each branch on it rescan the hits."""
    return F.max("is_heavy").alias("is_heavy")


def _visitor_hash() -> Column:
    """Hash the visitor id with dashes trimmed: 'a' and 'a-' can share the session key 'a--1', so they count together."""
    return F.xxhash64(F.btrim("user_pseudo_id", F.lit("-")))
