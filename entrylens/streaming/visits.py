"""Sessionise hits into visits by inactivity gap, as a cross-check on the session IDs sent by the tracking tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrylens.functions.times import MICROS_PER_MINUTE, epoch_day, floor_to_multiple
from entrylens.operators.joins import join_lookup, semi_join
from entrylens.operators.sieve import BloomFilter
from entrylens.runtime import own_scratch, staged_briefly
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.schemas import FLAG, INTEGER, TEXT, build_schema
from entrylens.streaming.job import StreamJob
from entrylens.streaming.state import AffectedKeys, VersionedLog

INACTIVITY_GAP = 30 * MICROS_PER_MINUTE

# Both tables are partitioned by visit end day, since a hit can only join visits that end shortly before it or later.
_SPAN_SCHEMA = build_schema(user_pseudo_id=TEXT, start_time=INTEGER, end_time=INTEGER)
_PARTIAL_VISIT_SCHEMA = build_schema(
    _SPAN_SCHEMA, session_key=TEXT, hits=INTEGER, is_converted=FLAG, day=INTEGER
)
_VISIT_SCHEMA = build_schema(
    _SPAN_SCHEMA, hits=INTEGER, session_keys=INTEGER, is_converted=FLAG, day=INTEGER
)


class InactivityVisits(StreamJob):
    """Split each visitor's hits into visits at gaps of more than 30 minutes. A late hit may merge two visits.

    The state (`shares`) holds one partial aggregate per visit and session key, which is enough to merge visits.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, base_dir, settings)
        key = ["user_pseudo_id"]
        self.shares = self.open(
            VersionedLog,
            "shares",
            _PARTIAL_VISIT_SCHEMA,
            "day",
            key,
            [*_SPAN_SCHEMA.names, "session_key"],
        )
        self.visits = self.open(
            VersionedLog, "visits", _VISIT_SCHEMA, "day", key, _SPAN_SCHEMA.names
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged_briefly(
            _build_partial_visits(self.flat(batch_df)), "shares"
        ) as partials:
            spans = partials.groupBy(F.col("user_pseudo_id").alias("visitor")).agg(
                (F.min("start_time") - INACTIVITY_GAP).alias("since"),
                (F.max("end_time") + INACTIVITY_GAP).alias("until"),
            )
            overlaps = F.expr(
                "user_pseudo_id = visitor AND end_time >= since AND start_time <= until"
            )
            first_day = partials.agg(
                epoch_day(F.min("start_time") - INACTIVITY_GAP)
            ).first()[0]
            days = [
                day
                for day in self.shares.table.partitions()
                if first_day is not None and int(day) >= first_day
            ]
            versions = semi_join(
                self.shares.near(AffectedKeys(self.shares.hashed(partials), days)),
                spans,
                overlaps,
            )
            with (
                staged_briefly(
                    self.shares.before(versions, batch_id), "shares"
                ) as old_df,
                staged_briefly(
                    _merge_spans(old_df.drop("day").unionByName(partials)), "shares"
                ) as merged_df,
                own_scratch(self.spark),
            ):
                returning_filter = BloomFilter(old_df, ["user_pseudo_id"])
                updates_df = returning_filter.candidates(merged_df)
                inserts_df = returning_filter.others(merged_df)
                self.shares.change(old_df, updates_df, batch_id, inserts_df)
                self.visits.change(
                    _aggregate_visits(old_df),
                    _aggregate_visits(updates_df),
                    batch_id,
                    _aggregate_visits(inserts_df),
                )

    def result(self) -> DataFrame:
        return self.visits.current().drop("day")


def _build_partial_visits(hits: DataFrame) -> DataFrame:
    """Pre-aggregate hits before the shuffle. A visitor's hits in one gap-sized time bucket always share a visit."""
    return (
        hits.filter(F.col("user_pseudo_id").isNotNull())
        .groupBy(
            "user_pseudo_id",
            "session_key",
            floor_to_multiple(F.col("event_timestamp"), INACTIVITY_GAP).alias("slice"),
        )
        .agg(
            F.min("event_timestamp").alias("start_time"),
            F.max("event_timestamp").alias("end_time"),
            F.count("*").alias("hits"),
            F.max("is_converting").alias("is_converted"),
        )
        .drop("slice")
    )


def _merge_spans(partials: DataFrame) -> DataFrame:
    """Merge partial visits within the inactivity gap of each other into one span.

    The window functions process at most one row per visitor and time bucket.
    """
    partials = partials.withColumn(
        "slice", floor_to_multiple(F.col("start_time"), INACTIVITY_GAP)
    )
    visitor_window = Window.partitionBy("user_pseudo_id").orderBy("slice")
    gap = F.col("since") - F.max("until").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        partials.groupBy("user_pseudo_id", "slice")
        .agg(F.min("start_time").alias("since"), F.max("end_time").alias("until"))
        .withColumn(
            "opening", F.when(gap.isNull() | (gap > INACTIVITY_GAP), F.col("since"))
        )
        .withColumn("start_time", F.max("opening").over(visitor_window))
        .withColumn(
            "end_time",
            F.max("until").over(Window.partitionBy("user_pseudo_id", "start_time")),
        )
        .select(*_SPAN_SCHEMA.names, "slice")
    )
    return (
        join_lookup(
            partials.drop("start_time", "end_time"), spans, ["user_pseudo_id", "slice"]
        )
        .groupBy(*_SPAN_SCHEMA.names, "session_key")
        .agg(F.sum("hits").alias("hits"), F.max("is_converted").alias("is_converted"))
        .withColumn("day", epoch_day(F.col("end_time")))
    )


def _aggregate_visits(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_SPAN_SCHEMA.names, "day").agg(
        F.sum("hits").alias("hits"),
        F.count("session_key").alias("session_keys"),
        F.max("is_converted").alias("is_converted"),
    )
