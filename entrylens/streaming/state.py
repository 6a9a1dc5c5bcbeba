"""Streaming state stored in day-partitioned tables, to which each batch appends only its changes."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens.functions.ranges import build_range_filter
from entrylens.operators.joins import semi_join, align_by_key
from entrylens.operators.sieve import BloomFilter
from entrylens.runtime import BULK_CODEC
from entrylens.sources.export import DELIVERY
from entrylens.sources.schemas import FLAG, INTEGER, build_schema
from entrylens.sources.table import Load, Partition, Table

# Lookups group key hashes into 4,096 buckets by their top 12 bits.
_HASH_BUCKET_SHIFT = 52


class BatchLog:
    """A log with idempotent appends: each batch is written once, however often it is replayed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ) -> None:
        self.table = Table(spark, path, schema, partition_column, codec=BULK_CODEC)
        self._grown_days: set[str] = set()

    def append(self, df: DataFrame, batch_id: int) -> Load:
        load = self.table.append_once(df, f"{DELIVERY}/{batch_id}")
        self._grown_days.update(load.written)
        return load

    def tidy(self) -> None:
        """Compact small files in partitions that received new rows. Call only after the batch is fully written."""
        self.table.merge_small_files(self._grown_days, self._merged)
        self._grown_days.clear()

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.table.partition_column)


@dataclass(frozen=True)
class AffectedKeys:
    """The keys to look up, as rows with a `key_hash`, and the day partitions to search."""

    rows: DataFrame
    days: Sequence[Partition]

    @cached_property
    def near_keys(self) -> Column:
        return build_range_filter(
            self.rows, "key_hash", F.shiftright("key_hash", _HASH_BUCKET_SHIFT)
        )


@dataclass(frozen=True)
class AppendedBatch(AffectedKeys):
    """All rows appended to a log by one batch."""

    batch: int


class KeyedLog(BatchLog):
    """A log of rows tagged with their `batch` and sorted by key hash, so selective lookups skip most of a partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        key: Sequence[str],
    ) -> None:
        super().__init__(
            spark,
            path,
            build_schema(schema, key_hash=INTEGER, batch=INTEGER),
            partition_column,
        )
        self._key = key

    def hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("key_hash", F.xxhash64(*self._key))

    def add(self, df: DataFrame, batch_id: int) -> AppendedBatch:
        """Append a batch's rows and return them as read back from storage."""
        load = self.append(
            self._sorted(
                self.hashed(df).withColumn("batch", F.lit(batch_id).cast("bigint"))
            ),
            batch_id,
        )
        return AppendedBatch(self.table.read_load(load), load.written, batch_id)

    def near(
        self, affected_keys: AffectedKeys, days: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read rows for the affected keys from their partitions, or from `days` if given. May include other keys."""
        return self.table.read(affected_keys.days if days is None else days).filter(
            affected_keys.near_keys
        )

    def of_keys(self, appended: AppendedBatch) -> DataFrame:
        """Return all stored rows that match an appended row on key and day. The appended rows bypass the join."""
        join_keys = ["key_hash", self.table.partition_column]
        existing_df = self.near(appended).filter(F.col("batch") != appended.batch)
        return appended.rows.unionByName(
            semi_join(
                existing_df, appended.rows.select(*join_keys).distinct(), join_keys
            )
        )

    def fresh_and_recurring(
        self, appended: AppendedBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Return appended rows whose (key, day) is unique to this batch, and all stored rows for its other pairs.

        Only hashes are shuffled to split them. The second DataFrame may also contain all rows of a few keys that are
        not in this batch (Bloom filter false positives).
        """
        join_keys = ["key_hash", self.table.partition_column]
        stored_df = self.near(appended)
        existing_keys = (
            stored_df.filter(F.col("batch") != appended.batch)
            .select(*join_keys)
            .distinct()
        )
        recurring_filter = BloomFilter(
            existing_keys.join(appended.rows.select(*join_keys).distinct(), join_keys),
            join_keys,
        )
        return recurring_filter.others(appended.rows), recurring_filter.candidates(
            stored_df
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        partition_column = self.table.partition_column
        return df.hint("rebalance", partition_column).sortWithinPartitions(
            partition_column, "key_hash"
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._sorted(df)


class VersionedLog(KeyedLog):
    """A merge-on-read log of row versions, identified by `key`, `id_columns` and the partition column.

    Reads return each row's version from the latest batch, unless that version is a tombstone (`is_removed`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        key: Sequence[str],
        id_columns: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark, path, build_schema(schema, is_removed=FLAG), partition_column, key
        )
        self._columns = schema.names
        self._identity = list(dict.fromkeys([*key, *id_columns, partition_column]))
        self._values = [name for name in schema.names if name not in self._identity]

    def upsert(self, df: DataFrame, batch_id: int) -> AppendedBatch:
        """Append new rows or new versions of existing rows."""
        return self.add(df.withColumn("is_removed", F.lit(False)), batch_id)

    def change(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        batch_id: int,
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Replace `old_df` with `new_df`, writing only new or changed rows and tombstones for deleted ones.

        `inserts_df` holds additional rows known not to replace any existing row, so they skip the comparison shuffle.
        """
        changed_df = align_by_key(
            self._identity, self._values, old=old_df, new=new_df
        ).filter("NOT old <=> new")
        versions = changed_df.select(
            *self._identity, "new.*", F.col("new").isNull().alias("is_removed")
        )
        if inserts_df is not None:
            versions = versions.unionByName(
                inserts_df.withColumn("is_removed", F.lit(False))
            )
        self.add(versions, batch_id)

    def current(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._standing(self.table.read())

    def before(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Return the snapshot of `versions` before `batch_id`, which an interrupted run may already have written."""
        return self._standing(versions.filter(F.col("batch") < batch_id))

    def _standing(self, versions: DataFrame) -> DataFrame:
        return self._latest(versions).filter("NOT is_removed").select(*self._columns)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = F.max(F.struct("batch", "is_removed", *self._values)).alias("latest")
        return (
            versions.groupBy(*self._identity)
            .agg(latest)
            .select(*self._identity, "latest.*")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._sorted(self.hashed(self._latest(df)))
