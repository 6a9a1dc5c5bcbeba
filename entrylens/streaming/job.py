"""Base class for streaming jobs: a file source, a checkpoint, and tables with idempotent per-batch writes.

Hits can arrive days late and none may be dropped, so a watermark could never evict state from a state store. State
is kept in day-partitioned tables instead: each batch looks up the keys it affects and appends its changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from entrylens.operators.hits import dated_hits
from entrylens.runtime import small_scan_tasks
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import DELIVERY
from entrylens.sources.files import Location
from entrylens.sources.frames import create_empty_df
from entrylens.sources.schemas import HIT_SCHEMA
from entrylens.streaming.state import BatchLog


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and resumes from it on restart."""

    input_schema: StructType = HIT_SCHEMA

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.settings = settings
        self.logs: list[BatchLog] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Every write takes `batch_id`, so replaying a batch after a restart is idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_batch_bytes: int = 64 * 2**30,
    ) -> StreamingQuery:
        """Stream Parquet files from `landing_dir`. Without an `interval`, process the available files and stop."""
        checkpoint = f"{self.folder}/checkpoint"
        has_committed_batch = any(
            log.table.finished(f"{DELIVERY}/0") for log in self.logs
        )
        if has_committed_batch and not Location(self.spark, checkpoint).exists():
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would be taken for stored ones"
            )
        reader = self.spark.readStream.schema(self.input_schema).options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query retains the Spark configuration it was started with.
        with small_scan_tasks(self.spark):
            return (
                reader.parquet(landing_dir)
                .writeStream.foreachBatch(self._on_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def open[Log: BatchLog](
        self,
        log_cls: type[Log],
        name: str,
        schema: StructType,
        partition_column: str,
        *keys: Sequence[str],
    ) -> Log:
        """Open a table in the job's directory and register it with the job."""
        self.logs.append(
            log_cls(
                self.spark, f"{self.folder}/{name}", schema, partition_column, *keys
            )
        )
        return self.logs[-1]

    def flat(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's flattened, dated hits."""
        return dated_hits(batch_df, self.settings)

    def no_hits(self) -> DataFrame:
        """Return an empty DataFrame of flattened hits, used to derive a transformation's output schema."""
        return self.flat(create_empty_df(self.spark, HIT_SCHEMA))

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)
        for log in self.logs:
            log.tidy()
