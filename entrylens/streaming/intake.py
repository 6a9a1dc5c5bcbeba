"""Streaming ingestion into daily shards, from raw feed lines or from nested hits that may be redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.operators.duplicates import deduplicate_new_hits
from entrylens.plans.late_hits import find_duplicate_candidates
from entrylens.runtime import own_scratch, staged_briefly
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import STORED_HIT_SCHEMA, to_stored_hits
from entrylens.sources.feed import (
    ACCEPTED,
    REJECTED_LINE_SCHEMA,
    accepted_hits,
    validate_lines,
    rejected_lines,
    allow_duplicate_json_keys,
)
from entrylens.sources.schemas import FEED_LINE_SCHEMA
from entrylens.streaming.job import StreamJob
from entrylens.streaming.state import BatchLog


class FeedIngest(StreamJob):
    """Ingest each feed line exactly once, writing valid hits to daily shards and quarantining invalid lines."""

    input_schema = FEED_LINE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.hits = self.open(BatchLog, "hits", STORED_HIT_SCHEMA, "shard")
        self.quarantine = self.open(
            BatchLog, "quarantine", REJECTED_LINE_SCHEMA, "arrival_date"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with allow_duplicate_json_keys(batch.sparkSession), staged_briefly(
            validate_lines(batch), "judged"
        ) as validated_lines:
            self.hits.append(to_stored_hits(accepted_hits(validated_lines)), batch_id)
            self.quarantine.append(rejected_lines(validated_lines), batch_id)

    def result(self) -> DataFrame:
        """Return the count and ID range of ingested lines per source file and `verdict`."""
        accepted = self.hits.table.read().select(
            "file_name", F.lit(ACCEPTED).alias("verdict"), "line_id"
        )
        return (
            accepted.unionByName(self.quarantine.table.read().select(*accepted.columns))
            .groupBy("file_name", "verdict")
            .agg(
                F.count("*").alias("line_count"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id"),
            )
        )


class Deduplication(StreamJob):
    """Deduplicate hits, keeping the first occurrence no matter how late its duplicates arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.hits = self.open(BatchLog, "hits", STORED_HIT_SCHEMA, "shard")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Hits are stored with their IDs in arrival order, so the lookup skips the parameter arrays and reads few files.
        candidates = find_duplicate_candidates(self.hits.table, batch)
        with own_scratch(self.spark):
            self.hits.append(
                to_stored_hits(
                    deduplicate_new_hits(batch, candidates, prefer="received_at")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the deduplicated nested hits."""
        return self.hits.table.read()
