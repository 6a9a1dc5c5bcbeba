"""Plain partitioned Parquet tables with crash-safe writes.

    report/event_date=2024-04-07/part-...parquet    table data, readable by any Parquet reader
    report/_done/tracked/2024-04-07                 a completion marker
    report/_work/, report/_replaced/                staged and replaced files, which are not part of the table

Spark stages new rows under `_work`, and the files are then renamed into place. The next job to open the table
completes any interrupted renames. Each table supports only one writer at a time. Replaced files are archived
and never deleted.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens.runtime import session_setting, small_scan_tasks, write_partitioned
from entrylens.sources.files import Location
from entrylens.sources.frames import create_empty_df
from entrylens.sources.schemas import validate_schema

Partition = str | int | date

SMALL_FILE_BYTES = 32 * 2**20
FILES_PER_MERGE = 32


class TableLayoutError(ValueError):
    """Raised when a target does not have the layout that a job requires."""


@dataclass(frozen=True)
class Load:
    """Metadata for a completed write."""

    row_count: int
    written: Sequence[str] = ()  # partitions with rows added
    replaced: Sequence[str] = ()  # partitions with files removed
    stamp: str = ""  # write ID that Spark includes in every output file name


class Table:
    """A Parquet table partitioned by one column. Its directory does not need to exist yet.

    With `single_files`, each write produces one file per partition, so a partition's new rows appear atomically. This
    suits aggregates. Otherwise each task writes its own rows, which avoids a shuffle for large tables.
    New files are compressed with `codec`, which defaults to the session's. Existing files may use any codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        *,
        single_files: bool = False,
        codec: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.single_files = single_files
        self.codec = codec
        self._root = Location(spark, self.path)
        self._finish_renames()
        folders = self._root.children()
        if self._root.is_file() or not all(
            name.lower().startswith(f"{partition_column}=") for name in folders
        ):
            raise TableLayoutError(
                f"{path} is no Parquet folder that is partitioned by {partition_column}"
            )
        # An existing table's schema takes precedence over the declared one.
        self.partition_column = partition_column
        self.schema = schema
        if folders:
            self.partition_column = folders[-1].partition("=")[0]
            stored_schema = spark.read.parquet(f"{self.path}/{folders[-1]}").schema
            fields = stored_schema.add(
                self.partition_column, schema[partition_column].dataType
            )
            positions = {name: index for index, name in enumerate(schema.names)}
            self.schema = StructType(
                sorted(
                    fields, key=lambda field: positions.get(field.name, len(positions))
                )
            )

    def finished(self, marker: str) -> Load | None:
        """Return the load recorded in the completion marker `<job>/<key>`, or None if there is no such marker."""
        marker_file = self._root / f"_done/{marker}"
        return (
            Load(**json.loads(marker_file.read_text()))
            if marker_file.is_file()
            else None
        )

    def finished_keys(self, job: str) -> set[str]:
        """Return the keys of a job's completion markers."""
        return set((self._root / f"_done/{job}").children())

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions."""
        return [_parse_partition_value(name) for name in self._root.children()]

    def superseded_folders(self) -> list[str]:
        """Return the directories of replaced files and aborted writes. They are safe to delete when no job is writing."""
        return [
            f"{self.path}/{name}"
            for name in ("_replaced", "_work")
            if (self._root / name).children()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing the files of other partitions."""
        return self._scan(
            self._root.children()
            if partitions is None
            else self._existing_folders(partitions)
        )

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a load, provided its files have not been replaced."""
        return self._scan(
            [
                f"{self.partition_column}={value}/*{load.stamp}*"
                for value in load.written
            ]
        )

    def read_files(self, uris: Iterable[str]) -> DataFrame:
        """Read specific data files, given their URIs as returned by `input_file_name`."""
        return self._scan([unquote("/".join(uri.split("/")[-2:])) for uri in uris])

    def row_counts(self, partitions: Iterable[Partition]) -> dict[Partition, int]:
        """Return row counts for the given partitions, omitting empty ones. Only Parquet footers are read."""
        # Only the DataSource V2 Parquet reader supports aggregate pushdown, which computes counts from footers.
        with (
            session_setting(self.spark, "spark.sql.sources.useV1SourceList", ""),
            session_setting(self.spark, "spark.sql.parquet.aggregatePushdown", "true"),
        ):
            counts = (
                self.read(partitions).groupBy(self.partition_column).count().collect()
            )
        return {partition: count for partition, count in counts if count}

    def append(self, df: DataFrame, markers: Iterable[str] = ()) -> Load:
        """Append rows and write completion markers in the same commit."""
        return self._publish(df, [], markers)

    def append_once(self, df: DataFrame, marker: str) -> Load:
        """Append rows idempotently, skipping the write if the completion marker exists."""
        return self.finished(marker) or self.append(df, [marker])

    def replace(
        self,
        partitions: Iterable[Partition],
        df: DataFrame,
        markers: Iterable[str] = (),
    ) -> Load:
        """Archive the existing data in `partitions` and write `df`, which may be derived from that data."""
        return self._publish(df, self._existing_folders(partitions), markers)

    def merge_small_files(
        self,
        partitions: Iterable[Partition],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact small files once enough share a size tier. Tiering limits write amplification."""
        size_tiers = defaultdict(list)
        for folder in self._existing_folders(partitions):
            for name, size in (self._root / folder).sizes().items():
                if size < SMALL_FILE_BYTES:
                    size_tiers[folder, size.bit_length() // 3].append(
                        f"{folder}/{name}"
                    )
        if files := [
            file
            for tier in size_tiers.values()
            if len(tier) >= FILES_PER_MERGE
            for file in tier
        ]:
            self._publish(merge_fn(self._scan(files)), files, [])

    def _publish(
        self, df: DataFrame, old_paths: list[str], markers: Iterable[str]
    ) -> Load:
        validate_schema(df.schema, self.schema, f"the rows for {self.path}")
        name = uuid.uuid4().hex
        observation = Observation()
        staging_dir = self._root / f"_work/{name}"
        df = df.repartition(self.partition_column) if self.single_files else df
        df = df.select(*self.schema.names).observe(
            observation, F.count("*").alias("rows")
        )
        write_partitioned(df, staging_dir.path, self.partition_column, self.codec)
        folders = staging_dir.children()
        write_id = (
            re.match(r"part-\d+-([\w-]+)", (staging_dir / folders[0]).children()[0])[1]
            if folders
            else ""
        )
        load = Load(
            observation.get["rows"],
            list(map(_parse_partition_value, folders)),
            sorted(set(map(_parse_partition_value, old_paths))),
            write_id,
        )
        self._commit(
            staging_dir,
            {
                "name": name,
                "outgoing": old_paths,
                "markers": list(markers),
                "load": asdict(load),
            },
        )
        self._finish_renames()
        staging_dir.remove()
        return load

    def _commit(self, staging_dir: Location, manifest: dict) -> None:
        """Publish the rename manifest. This commits the write, even if another job has to complete the renames."""
        (staging_dir / "_renames").write_text(json.dumps(manifest))
        (staging_dir / "_renames").move_to(f"{self.path}/_renames")

    def _finish_renames(self) -> None:
        """Archive old files and move staged files into place, one partition at a time. Every step is idempotent."""
        manifest_file = self._root / "_renames"
        if not manifest_file.is_file():
            return
        manifest = json.loads(manifest_file.read_text())
        staging_dir, archive_dir = (
            self._root / f"{folder}/{manifest['name']}"
            for folder in ("_work", "_replaced")
        )
        staged_folders = set(staging_dir.children())
        old_paths_by_folder = defaultdict(list)
        for path in manifest["outgoing"]:
            old_paths_by_folder[path.partition("/")[0]].append(path)
        for folder in sorted(staged_folders | old_paths_by_folder.keys()):
            for path in old_paths_by_folder[folder]:
                if not (archive_dir / path).exists():
                    (self._root / path).move_to((archive_dir / path).path)
            if folder in staged_folders:
                is_new = not (self._root / folder).exists()
                for path in (
                    [folder]
                    if is_new
                    else [
                        f"{folder}/{name}" for name in (staging_dir / folder).children()
                    ]
                ):
                    (staging_dir / path).move_to(f"{self.path}/{path}")
        for marker in manifest["markers"]:
            (self._root / f"_done/{marker}").write_text(json.dumps(manifest["load"]))
        manifest_file.move_to(f"{staging_dir.path}/_renames")

    def _existing_folders(self, partitions: Iterable[Partition]) -> list[str]:
        requested = set(map(str, partitions))
        return (
            [
                name
                for name in self._root.children()
                if _parse_partition_value(name) in requested
            ]
            if requested
            else []
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{path}" for path in paths)).select(
            *self.schema.names
        )


class CatalogTable:
    """A Spark catalog table that jobs append to. Completion markers are stored as table properties."""

    def __init__(self, spark: SparkSession, name: str, partition_column: str) -> None:
        if not spark.catalog.tableExists(name):
            raise TableLayoutError(
                f"the catalog has no table {name}; write ./{name} if you mean a folder"
            )
        self.spark = spark
        self.name = name
        self.partition_column = partition_column
        self.schema = spark.table(name).schema

    def finished(self, marker: str) -> Load | None:
        row_count = self._markers().get(marker)
        return None if row_count is None else Load(int(row_count))

    def finished_keys(self, job: str) -> set[str]:
        return {
            marker.removeprefix(f"{job}/")
            for marker in self._markers()
            if marker.startswith(f"{job}/")
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_column).isin(list(partitions)))
        )

    def append(self, df: DataFrame, markers: Iterable[str] = ()) -> Load:
        """Append rows as one file per partition, then write the completion markers."""
        observation = Observation()
        df = df.repartition(self.partition_column).to(self.schema)
        with small_scan_tasks(self.spark):
            df.observe(observation, F.count("*").alias("rows")).write.insertInto(
                self.name
            )
        if properties := ", ".join(
            f"'entrylens.{marker}' = '{observation.get['rows']}'" for marker in markers
        ):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({properties})",
                {"name": self.name},
            )
        return Load(observation.get["rows"])

    def _markers(self) -> dict[str, str]:
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        return {
            key.removeprefix("entrylens."): value
            for key, value in properties
            if key.startswith("entrylens.")
        }


def day_markers(job: str, days: Iterable[Partition]) -> list[str]:
    """Return a job's completion marker names for the given days."""
    return [f"{job}/{day}" for day in days]


def unfinished_days(
    table: Table | CatalogTable, job: str, days: Iterable[date]
) -> list[date]:
    """Return the given days that have no completion marker for the job, in sorted order."""
    completed_days = table.finished_keys(job)
    return sorted(day for day in days if str(day) not in completed_days)


def _parse_partition_value(path: str) -> str:
    return path.partition("/")[0].partition("=")[2]
