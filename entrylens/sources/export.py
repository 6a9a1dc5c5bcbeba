"""Read the nested hit export by day with an explicit schema."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens.functions.times import day_suffix, parse_day
from entrylens.runtime import BULK_CODEC, write_partitioned
from entrylens.sources.files import Location
from entrylens.sources.frames import create_empty_df
from entrylens.sources.schemas import (
    BYTES,
    HIT_SCHEMA,
    INTEGER,
    REQUIRED_HIT_SCHEMA,
    TEXT,
    validate_schema,
    build_schema,
)
from entrylens.sources.table import Table, TableLayoutError

SHARD_PREFIX = "events_"
INVALID_SHARD = "invalid"

# Job name in the completion markers of loads that add hits. Restatements use it to find days with new data.
DELIVERY = "delivery"

_PARTITION_PREFIX = "shard="

# Storage schema for hits. `line_id` and `file_name` are set for feed hits, and `hit_id` for deduplicated hits.
STORED_HIT_SCHEMA = build_schema(
    HIT_SCHEMA, line_id=INTEGER, file_name=TEXT, hit_id=BYTES, shard=TEXT
)


def shard() -> Column:
    """Return the daily shard key of a nested hit: its yyyyMMdd date, or 'invalid'."""
    event_date = F.col("event_date")
    return F.when(parse_day(event_date).isNotNull(), event_date).otherwise(
        INVALID_SHARD
    )


def is_dated_between(first: date, last: date) -> Column:
    """Return a predicate that matches nested hits with a valid date in the inclusive range."""
    event_date = F.col("event_date")
    return (
        event_date.between(day_suffix(first), day_suffix(last))
        & parse_day(event_date).isNotNull()
    )


def hit_table(spark: SparkSession, path: str) -> Table:
    """Open a table of nested hits partitioned by day. Funnel jobs can use it as their source."""
    table = Table(spark, path, STORED_HIT_SCHEMA, "shard", codec=BULK_CODEC)
    validate_schema(table.schema, STORED_HIT_SCHEMA, path)
    return table


def to_stored_hits(raw_hits: DataFrame) -> DataFrame:
    """Conform nested hits from the export or the feed to the hit table schema."""
    return raw_hits.withColumn("shard", shard()).to(STORED_HIT_SCHEMA)


def write_shards(raw_hits: DataFrame, target: str) -> None:
    """Write nested hits unchanged to a new directory, with one `events_yyyyMMdd` subdirectory per day.

    Spark writes partition directories, which are then renamed. If renaming is interrupted, the next run resumes it.
    """
    root = Location(raw_hits.sparkSession, target)
    if not (root.children(_PARTITION_PREFIX) and (root / "_SUCCESS").is_file()):
        write_partitioned(
            raw_hits.withColumn("shard", shard()), target, "shard", BULK_CODEC
        )
    for name in root.children(_PARTITION_PREFIX):
        (root / name).move_to(
            f"{target}/{SHARD_PREFIX}{name.removeprefix(_PARTITION_PREFIX)}"
        )


def parse_shard_dates(suffixes: Iterable[str]) -> list[date]:
    """Parse shard suffixes into sorted dates, skipping the invalid shard."""
    return sorted(filter(None, map(_parse_shard_date, suffixes)))


def _parse_shard_date(suffix: str) -> date | None:
    try:
        day = date(int(suffix[:4]), int(suffix[4:6]), int(suffix[6:]))
    except ValueError:
        return None
    return day if day_suffix(day) == suffix else None


class Export:
    """Reader for nested hits at a path, restricted to the dates from `first` to `last`. Supports three layouts.

    * One `events_yyyyMMdd` directory per day, or a `hit_table`: only the requested days' directories are scanned.
    * Any other Parquet file or directory: a filter on `event_date` prunes partitions or row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first: date = date.min,
        last: date = date.max,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.first, self.last = first, last
        root = Location(spark, self.path)
        if not root.exists():
            raise FileNotFoundError(f"there are no hits at {path}")
        self._folders = {
            suffix: f"{self.path}/{name}"
            for prefix in (SHARD_PREFIX, _PARTITION_PREFIX)
            for name in root.children(prefix)
            if (suffix := name.removeprefix(prefix)) == INVALID_SHARD
            or _parse_shard_date(suffix)
        }
        self._is_sharded = bool(self._folders) or root.is_empty_folder()

    def read(self) -> DataFrame:
        """Read all hits. Hits with invalid dates are included unless a date range is set."""
        has_date_range = (self.first, self.last) != (date.min, date.max)
        return (
            self.read_range()
            if has_date_range
            else self._scan(list(self._folders.values()))
        )

    def read_range(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the hits in an inclusive date range. Days without hits are skipped."""
        first, last = max(first, self.first), min(last, self.last)
        days = [day for day in parse_shard_dates(self._folders) if first <= day <= last]
        return self._scan(self._known_folders(days)).filter(
            is_dated_between(first, last)
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the hits for the given days. Days without hits are skipped."""
        days_in_range = sorted(day for day in days if self.first <= day <= self.last)
        return self._scan(self._known_folders(days_in_range)).filter(
            F.col("event_date").isin(list(map(day_suffix, days_in_range)))
        )

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the sorted days that have hits, using directory names when the layout allows it."""
        suffixes = (
            self._folders if self._is_sharded else self._suffixes_in_rows(first, last)
        )
        return [
            day
            for day in parse_shard_dates(suffixes)
            if max(first, self.first) <= day <= min(last, self.last)
        ]

    def folders_of(self, days: Iterable[date]) -> list[str]:
        """Return the shard directories for the given days. Requires a sharded layout."""
        if not self._is_sharded:
            raise TableLayoutError(f"{self.path} does not have one folder per day")
        return self._known_folders(days)

    def check(
        self,
        days: Iterable[date] | None = None,
        optional: StructType = REQUIRED_HIT_SCHEMA,
    ) -> None:
        """Raise `SchemaMismatchError` unless the files for `days` (default: all) have the columns that funnels require.

        Jobs that read extra columns declare them in `optional`. These may be missing, but must match in type if present.
        """
        if self._is_sharded:
            for folder in self._known_folders(
                parse_shard_dates(self._folders) if days is None else days
            ):
                validate_schema(
                    self.spark.read.parquet(folder).schema,
                    REQUIRED_HIT_SCHEMA,
                    folder,
                    optional,
                )
            return
        df = self.spark.read.parquet(self.path)
        if Location(self.spark, self.path).children("event_date="):
            # Partition type inference reads yyyyMMdd values as integers.
            df = df.withColumn("event_date", F.col("event_date").cast("string"))
        validate_schema(df.schema, REQUIRED_HIT_SCHEMA, self.path, optional)

    def _suffixes_in_rows(self, first: date, last: date) -> list[str]:
        """Collect distinct `event_date` values. Only valid dates are read, so there is at most one per calendar day."""
        return [
            row.event_date
            for row in self.read_range(first, last)
            .select("event_date")
            .distinct()
            .collect()
        ]

    def _known_folders(self, days: Iterable[date]) -> list[str]:
        suffixes = {day_suffix(day) for day in days if self.first <= day <= self.last}
        return [
            self._folders[suffix] for suffix in sorted(suffixes & self._folders.keys())
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = folders if self._is_sharded else [self.path]
        return (
            self.spark.read.schema(HIT_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, HIT_SCHEMA)
        )


def as_export(spark: SparkSession, source: str | Export) -> Export:
    """Return `source` as an `Export`, opening it if it is a path."""
    return source if isinstance(source, Export) else Export(spark, source)
