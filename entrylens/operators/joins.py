"""Join helpers for skewed keys.

No broadcast hints are used. Spark broadcasts a side that it measures as small; otherwise adaptive query execution
(AQE) splits the skewed partitions of the large side. AQE only does so if both sides come directly from a shuffle and
nothing downstream relies on the join's partitioning, which the functions here ensure. AQE also measures skew in
compressed bytes, so it misses large numbers of identical rows; the two classes salt their keys instead.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.runtime import materialise

JoinKeys = str | Sequence[str] | Column

# Each salt maps to one bit of a 64-bit mask.
NUM_SALTS = 64


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Rebalance rows evenly across partitions, regardless of key.

    Needed between a join and an aggregation on a finer key, which would otherwise reuse the join's skewed partitioning.
    """
    return df.hint("rebalance")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed, to a lookup with few rows per key but any number of keys."""
    return df.join(repartition_evenly(lookup), on, how)


def semi_join(df: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows that have a match in the lookup."""
    return join_lookup(df, lookup, on, "left_semi")


def anti_join(df: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows that have no match in the lookup."""
    return join_lookup(df, lookup, on, "left_anti")


def align_by_key(
    keys: Sequence[str], values: Sequence[str], **sides: DataFrame
) -> DataFrame:
    """Return one row per key with a struct of `values` per side, or null if that side lacks the key. Null keys match."""
    projected = (
        df.select(*keys, F.struct(*values).alias(name)) for name, df in sides.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projected
    )
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in sides))


class SaltedLookup:
    """A lookup of outlier keys, such as bots, replicated per salt and materialised so that Spark knows its true size.

    Input rows are salted by position, so even duplicate rows and null keys are distributed across partitions.
    """

    def __init__(self, lookup: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        replicated = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        self._lookup = materialise(self._salted(replicated, "salt"), "lookup")

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows read directly from a scan to the lookup. Filter first: the salt blocks predicate pushdown.

        Only a scan has a deterministic row order on task retry, so `position` is kept for later joins.
        """
        if "position" not in df.columns:
            df = df.withColumn(
                "position", (F.monotonically_increasing_id() % NUM_SALTS).cast("int")
            )
        salted = self._salted(df, "position")
        return salted.join(self._lookup, [*self._keys, "salt"], how).drop("salt")

    def _salted(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Hash the salt with the join keys so that compression does not hide the size of replicated rows."""
        return df.withColumn("salt", F.xxhash64(*self._keys, salt_column))


class SaltedGroups:
    """Aggregate rows by key and join the results back using a salted join.

    Rows are salted by a hash of `salt_columns`. The aggregation runs partially before the shuffle and records each
    group's salts in a bitmask, so its result is replicated only for those salts. A hot key is therefore joined across
    many tasks, which AQE may split further, while a rare key adds no extra rows.
    """

    def __init__(
        self, df: DataFrame, keys: str | Sequence[str], *salt_columns: str | Column
    ) -> None:
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        self._rows = df.withColumn(
            "salt", F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALTS)).cast("int")
        )

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key. The result may be filtered or given more columns before calling `join`."""
        return self._rows.groupBy(*self._keys).agg(
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"), *aggregates
        )

    def join(self, aggregated: DataFrame, how: str = "inner") -> DataFrame:
        """Join the per-key results in `aggregated` back to the original rows."""
        salts = F.filter(
            F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
            lambda salt: F.bit_get("salts", salt) == 1,
        )
        replicated = aggregated.withColumn("salt", F.explode(salts))
        return self._rows.join(replicated, [*self._keys, "salt"], how).drop(
            "salt", "salts"
        )

    def annotate(self, *aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        return self.join(self.aggregate(*aggregates))
