"""Incrementally update session tables and the tracked funnel throughout the day.

Each batch is stored as the same mergeable partial aggregates that the batch operators use. Only the sessions affected
by the batch are rebuilt, and hits are counted even if they arrive before their session qualifies.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from entrylens.operators.funnels import build_funnel_from_deltas, compute_funnel_deltas
from entrylens.operators.start_sessions import (
    finalise_summaries,
    merge_summaries,
    summarise_sessions,
)
from entrylens.operators.tracked_sessions import (
    build_session_partials,
    merge_session_partials,
)
from entrylens.runtime import own_scratch
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.schemas import REPORT_SCHEMA, REPORT_DIMENSIONS_SCHEMA
from entrylens.streaming.job import StreamJob
from entrylens.streaming.state import AppendedBatch, KeyedLog, VersionedLog


class _SessionStream(StreamJob):
    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, base_dir, settings)
        empty_partials = self.parts_of(self.no_hits())
        key = ["session_key"]
        self.parts = self.open(
            KeyedLog, "parts", empty_partials.schema, "event_date", key
        )
        self.sessions = self.open(
            VersionedLog,
            "sessions",
            self.sessions_of(empty_partials).schema,
            "event_date",
            key,
        )

    @abstractmethod
    def parts_of(self, hits: DataFrame) -> DataFrame:
        """Reduce a batch of flattened hits to the partial aggregates kept as state."""

    @abstractmethod
    def sessions_of(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates from all batches into sessions."""

    def update_sessions(self, batch_df: DataFrame, batch_id: int) -> AppendedBatch:
        """Upsert the affected sessions. No deletes are needed because additional hits cannot disqualify a session."""
        appended = self.parts.add(self.parts_of(self.flat(batch_df)), batch_id)
        return self.sessions.upsert(
            self.sessions_of(self.parts.of_keys(appended)), batch_id
        )


class StartSessions(_SessionStream):
    """Maintain the start funnel's session table. A late, out-of-order hit updates its session."""

    def parts_of(self, hits: DataFrame) -> DataFrame:
        return summarise_sessions(hits.filter("NOT is_test"))

    def sessions_of(self, partials: DataFrame) -> DataFrame:
        return finalise_summaries(merge_summaries(partials))

    def update_sessions(self, batch_df: DataFrame, batch_id: int) -> AppendedBatch:
        """Upsert the affected sessions, merging only those that span batches. Most have a single, complete summary."""
        appended = self.parts.add(self.parts_of(self.flat(batch_df)), batch_id)
        with own_scratch(self.spark):
            complete, partials = self.parts.fresh_and_recurring(appended)
            return self.sessions.upsert(
                finalise_summaries(complete).unionByName(self.sessions_of(partials)),
                batch_id,
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update_sessions(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.current()


class TrackedFunnel(_SessionStream):
    """Maintain the tracked funnel over all hits. Sessions may change group, and groups may fall below the threshold.

    An updated session is subtracted from its old group's totals and added to its new group's, so only those groups
    are recomputed, without reading their other sessions.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, base_dir, settings)
        empty_sessions = self.sessions.table.read([])
        group_columns = REPORT_DIMENSIONS_SCHEMA.names
        empty_deltas = compute_funnel_deltas(empty_sessions, empty_sessions)
        self.tallies = self.open(
            KeyedLog, "tallies", empty_deltas.schema, "event_date", group_columns
        )
        self.report = self.open(
            VersionedLog, "report", REPORT_SCHEMA, "event_date", group_columns
        )

    def parts_of(self, hits: DataFrame) -> DataFrame:
        return build_session_partials(hits.filter("is_tracked_event"))

    def sessions_of(self, partials: DataFrame) -> DataFrame:
        return merge_session_partials(partials)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted = self.update_sessions(batch_df, batch_id)
        old_sessions = self.sessions.before(self.sessions.of_keys(upserted), batch_id)
        deltas = self.tallies.of_keys(
            self.tallies.add(
                compute_funnel_deltas(old_sessions, upserted.rows), batch_id
            )
        )
        old_report = build_funnel_from_deltas(
            deltas.filter(deltas.batch < batch_id), self.settings
        )
        self.report.change(
            old_report, build_funnel_from_deltas(deltas, self.settings), batch_id
        )

    def result(self) -> DataFrame:
        return self.report.current()
