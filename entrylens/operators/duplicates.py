"""Deduplicate hits that were delivered more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.operators.joins import repartition_evenly
from entrylens.operators.sieve import BloomFilter

_HEADER_COLUMNS = ["event_date", "user_pseudo_id", "event_timestamp", "event_name"]

# Deduplication key: rows that match on these columns are the same hit.
HIT_KEY_COLUMNS = [*_HEADER_COLUMNS, "event_params"]

COPIES_PER_BLOCK = 10_000


def digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, to avoid shuffling whole parameter arrays.

    JSON preserves entry order and distinguishes null from empty arrays, unlike Spark's built-in hash functions.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def with_hit_id(raw: DataFrame) -> DataFrame:
    """Add `hit_id`, a hash shared by all duplicates of a nested hit."""
    # The coalesce marks the digest as non-nullable. Otherwise a join hashes every scanned hit just for a null check.
    return raw.withColumn("hit_id", F.coalesce(digest(*HIT_KEY_COLUMNS), F.lit(b"")))


def deduplicate_new_hits(
    incoming: DataFrame, existing: DataFrame, prefer: str
) -> DataFrame:
    """Deduplicate incoming hits by `hit_id`, keeping the row with the smallest `prefer` value and dropping existing hits.

    A hit with a unique date, visitor, timestamp and event name must be new, so it can skip the shuffle. Only candidate
    duplicates are shuffled with their parameter arrays; for existing hits, only ids are shuffled. `hit_id` is computed
    after this split, for incoming hits and for existing hits that lack the column. If it were added earlier, Spark
    would compute it for every hit in both branches.
    """
    incoming, existing = (
        hits.withColumn("_header", F.xxhash64(*_HEADER_COLUMNS))
        for hits in (incoming, existing)
    )
    headers = incoming.select("_header").union(existing.select("_header"))
    bloom = BloomFilter(
        headers.groupBy("_header").count().filter("count > 1"), ["_header"]
    )
    unique_hits = with_hit_id(bloom.others(incoming))
    candidates = with_hit_id(bloom.candidates(incoming))
    preferred_hit = F.min_by(F.struct(*candidates.columns), F.struct(prefer)).alias(
        "hit"
    )
    deduplicated = candidates.groupBy("hit_id").agg(preferred_hit)
    matches = bloom.candidates(existing)
    existing_ids = (
        (matches if "hit_id" in matches.columns else with_hit_id(matches))
        .select("hit_id")
        .distinct()
    )
    new_hits = deduplicated.join(existing_ids, "hit_id", "left_anti")
    return unique_hits.unionByName(new_hits.select("hit.*")).drop("_header")


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by its `copies` count, numbered from 1 in `copy`. Large counts are split across tasks in blocks."""
    start = F.col("_first")
    end = F.least(F.col("_first") + COPIES_PER_BLOCK - 1, F.col(copies))
    blocks = df.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), F.col(copies), F.lit(COPIES_PER_BLOCK))),
    )
    return (
        repartition_evenly(blocks)
        .withColumn("copy", F.explode(F.sequence(start, end)))
        .drop("_first")
    )
