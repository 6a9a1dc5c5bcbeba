"""Spark session setup, and materialisation of intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from entrylens.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Nested hits take about 30x their Parquet size in memory, so Spark's default of 128 MiB is too much for one task.
SCAN_TASK_BYTES = 16 * 2**20
# Each open file buffers one row group.
OPEN_FILES_PER_TASK = 32
ROW_GROUP_BYTES = 8 * 2**20
# For tables that grow with hit volume. Snappy, Spark's default, compresses numeric ids and timestamps poorly.
BULK_CODEC = "zstd"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Split even small files by row group; decoding nested hits costs far more than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.files.maxPartitionBytes": str(SCAN_TASK_BYTES),
    # Let each task write to several date partitions concurrently, instead of sorting its wide rows by date first.
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK),
    # Streaming and iterative jobs run the same plans repeatedly, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folders: list[str] = []
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("folders_of_block")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("entrylens").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at about `SCAN_TASK_BYTES`, or one row group, for jobs and streams started in this context."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with session_setting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        str(min(configured_bytes, SCAN_TASK_BYTES)),
    ):
        yield


def write_partitioned(
    df: DataFrame, folder: str, partition_column: str, codec: str | None = None
) -> None:
    """Write a new Parquet folder partitioned by `partition_column`, without requiring a tuned session.

    By default, Spark sorts each task's rows by the partition column, which spills wide rows at several times their
    stored size. Here each task keeps one file open per partition and sorts only the rows that remain once it reaches
    the open file limit. If `codec` is omitted, the session's compression codec is used.
    """
    spark = df.sparkSession
    max_open_files = str(OPEN_FILES_PER_TASK)
    with small_scan_tasks(spark), session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", max_open_files
    ):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            folder, partitionBy=partition_column, compression=codec
        )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="entrylens-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data inside the shared folder, and register it for cleanup."""
    folder = f"{shared_folder(spark).rstrip('/')}/entrylens/{label}-{uuid.uuid4().hex}"
    _scratch_folders.append(folder)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def release_scratch(spark: SparkSession) -> None:
    """Remove all scratch folders created by this process. DataFrames that still read them become unusable."""
    while _scratch_folders:
        Location(spark, _scratch_folders.pop()).remove()


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch folders created in this context. Those created earlier or by other threads remain."""
    folders: list[str] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in set(folders).intersection(_scratch_folders):
            _remove_scratch_folder(spark, folder)


def remove_from_scratch(spark: SparkSession, path: str) -> None:
    """Remove a path inside a scratch folder created by this process. Raises `ValueError` for any other path."""
    if ".." in path.split("/") or not any(
        path.startswith(f"{folder}/") for folder in _scratch_folders
    ):
        raise ValueError(f"{path} is not inside a scratch folder of this run")
    Location(spark, path).remove()


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it to the shared folder and read it back.

    This truncates the lineage, so losing an executor only costs a re-read. Unlike a checkpoint, it also gives Spark
    accurate size statistics, which determine whether a later join can broadcast the result.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, label))


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of `compute` and remove its intermediate data, so that long jobs do not accumulate it."""
    folder = scratch_folder(spark, label)
    with own_scratch(spark):
        return _write_and_read_back(compute(), folder)


@contextmanager
def staged_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise `df` and remove its files on exit, so that long-running jobs do not leak scratch data."""
    folder = scratch_folder(df.sparkSession, label)
    try:
        yield _write_and_read_back(df, folder)
    finally:
        _remove_scratch_folder(df.sparkSession, folder)


def materialise_with_metrics(
    df: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialise `df` and compute the given aggregates in the same pass."""
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    materialised = materialise(
        df.observe(
            observation, *(agg.alias(name) for agg, name in zip(aggregates, names))
        ),
        label,
    )
    return materialised, tuple(observation.get[name] for name in names)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    _scratch_folders.remove(folder)
    Location(spark, folder).remove()


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
