"""Streaming jobs whose output depends on events for the same key within a bounded time interval."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns, timestamped_struct
from entrylens.functions.texts import contains_any
from entrylens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_day,
    floor_to_multiple,
    utc_micros,
)
from entrylens.operators.hits import FLAT_COLUMNS
from entrylens.operators.joins import semi_join, repartition_evenly
from entrylens.operators.timeline import Timeline
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.streaming.job import StreamJob
from entrylens.streaming.state import BatchLog, KeyedLog, AffectedKeys, VersionedLog


class _IntervalStream(StreamJob):
    """Base job that computes a row at time t from its key's signals in [t - `looks_back`, t + `looks_ahead`].

    The interval must be shorter than a day. Each batch is reduced to signals (the events kept as state), partitioned
    by day. Rows affected by new signals are recomputed and only the differences are written, so a late hit can insert,
    update or delete a row.
    """

    key: str
    time_column: str
    tie_breakers: tuple[str, ...] = ()
    looks_back = 0
    looks_ahead = 0

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, base_dir, settings)
        empty_signals = self._dated_signals(self.no_hits())
        output_schema = self._dated_rows(empty_signals).schema
        id_columns = [self.time_column, *self.tie_breakers]
        self.signals = self.open(
            KeyedLog, "signals", empty_signals.schema, "day", [self.key]
        )
        self.rows = self.open(
            VersionedLog, "rows", output_schema, "day", [self.key], id_columns
        )

    @abstractmethod
    def signals_of(self, hits: DataFrame) -> DataFrame:
        """Extract the signals to persist from a batch of flattened hits, including the key and `event_timestamp`."""

    @abstractmethod
    def rows_of(self, signals: DataFrame) -> DataFrame:
        """Compute output rows from the signals of any number of batches.

        The input comes from a join on the key, so implementations should repartition it first.
        """

    def spans_with_rows(self, spans: DataFrame, signals: DataFrame) -> DataFrame:
        """Optionally prune spans whose `span_key` has no signal that produces, or ever produced, an output row."""
        return spans

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        appended = self.signals.add(self._dated_signals(self.flat(batch_df)), batch_id)
        if not appended.days:
            return
        event_time = F.col("event_timestamp")
        span_start = F.col("since")
        span_end = F.col("until")
        signal_spans = appended.rows.select(
            F.col(self.key).alias("span_key"),
            (event_time - self.looks_ahead).alias("since"),
            (event_time + self.looks_back).alias("until"),
        )
        spans = signal_spans.groupBy("span_key").agg(
            F.min(span_start).alias("since"), F.max(span_end).alias("until")
        )
        same_key = F.col(self.key) == F.col("span_key")
        is_affected = same_key & F.col(self.time_column).between(span_start, span_end)
        is_required_input = same_key & event_time.between(
            span_start - self.looks_back, span_end + self.looks_ahead
        )

        days, candidate_signals = self._surroundings(appended, signal_spans)
        spans = self.spans_with_rows(spans, candidate_signals)
        new_df = self._dated_rows(
            semi_join(candidate_signals, spans, is_required_input)
        )
        old_df = self.rows.before(
            semi_join(self.rows.near(appended, days), spans, is_affected), batch_id
        )
        self.rows.change(
            old_df,
            semi_join(new_df.filter(F.col("day").isin(days)), spans, is_affected),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.rows.current().drop("day")

    def _surroundings(
        self, affected_keys: AffectedKeys, signal_spans: DataFrame
    ) -> tuple[list[int], DataFrame]:
        """Return the affected days and the stored candidate signals, skipping files outside the time range."""
        bounds = signal_spans.select(F.explode(F.array("since", "until")).alias("end"))
        days, min_ts, max_ts = zip(
            *bounds.groupBy(epoch_day(F.col("end")))
            .agg(F.min("end"), F.max("end"))
            .collect()
        )
        in_range = F.col("event_timestamp").between(
            min(min_ts) - self.looks_back, max(max_ts) + self.looks_ahead
        )
        scan_days = {day + offset for day in days for offset in (-1, 0, 1)}
        return sorted(days), self.signals.near(affected_keys, scan_days).filter(
            in_range
        )

    def _dated_signals(self, hits: DataFrame) -> DataFrame:
        return self.signals_of(hits).withColumn(
            "day", epoch_day(F.col("event_timestamp"))
        )

    def _dated_rows(self, signals: DataFrame) -> DataFrame:
        return self.rows_of(signals).withColumn(
            "day", epoch_day(F.col(self.time_column))
        )


class PurchaseLastTouch(_IntervalStream):
    """Attribute each purchase to the last tracking code seen for its session key in the preceding 30 minutes."""

    key, time_column, looks_back = (
        "session_key",
        "purchase_time",
        30 * MICROS_PER_MINUTE,
    )
    tie_breakers = ("transaction_id",)

    def signals_of(self, hits: DataFrame) -> DataFrame:
        signals = hits.filter(
            "session_key IS NOT NULL AND (is_tracking OR is_converting)"
        ).select(
            "session_key",
            "event_timestamp",
            F.when(F.col("is_converting"), F.col("transaction_id")).alias(
                "transaction_id"
            ),
            F.when(F.col("is_tracking"), F.col("id_tracking")).alias("id_tracking"),
        )
        return signals.distinct()

    def spans_with_rows(self, spans: DataFrame, signals: DataFrame) -> DataFrame:
        purchase_keys = signals.filter(F.col("transaction_id").isNotNull()).select(
            F.col(self.key).alias("span_key")
        )
        return spans.join(purchase_keys.distinct(), "span_key", "left_semi")

    def rows_of(self, signals: DataFrame) -> DataFrame:
        # Touches have a null transaction_id, so they sort before purchases with the same timestamp.
        order_by = ["event_timestamp", "transaction_id"]
        events = (
            repartition_evenly(signals)
            .groupBy("session_key", *order_by)
            .agg(F.max("id_tracking").alias("id_tracking"))
        )
        touch = timestamped_struct(F.col("id_tracking").isNotNull(), "id_tracking")
        recent_touch = F.when(
            F.col("touch.event_timestamp")
            >= F.col("event_timestamp") - self.looks_back,
            F.col("touch"),
        )
        return (
            Timeline(["session_key"], order_by)
            .as_of(events, touch, "touch", wanted=F.col("transaction_id").isNotNull())
            .select(
                "session_key",
                F.col("event_timestamp").alias("purchase_time"),
                "transaction_id",
                recent_touch["id_tracking"].alias("id_tracking"),
                recent_touch["event_timestamp"].alias("tracking_time"),
            )
        )


class AbandonedTunnels(_IntervalStream):
    """Detect checkout (tunnel) views that are not followed by another one or by a purchase within 30 minutes.

    The last progress marker identifies the tunnel. The table also includes views whose timeout has not yet expired.
    """

    key, time_column, looks_ahead = (
        "session_key",
        "abandoned_at",
        30 * MICROS_PER_MINUTE,
    )

    def signals_of(self, hits: DataFrame) -> DataFrame:
        in_tunnel = F.col("is_page_view") & contains_any(
            F.col("type_page"), self.settings.progress_markers[-1:]
        )
        relevant_hits = hits.filter("session_key IS NOT NULL AND in_scope").filter(
            in_tunnel | F.col("is_converting")
        )
        return self._instants(
            relevant_hits.withColumn("type_page", F.when(in_tunnel, F.col("type_page")))
        )

    def rows_of(self, signals: DataFrame) -> DataFrame:
        next_time = F.col("following")
        event_time = F.col("event_timestamp")
        return (
            Timeline(["session_key"], ["event_timestamp"])
            .with_neighbours(
                self._instants(repartition_evenly(signals)), "event_timestamp"
            )
            .filter(
                ~F.col("is_converting")
                & (next_time.isNull() | (next_time > event_time + self.looks_ahead))
            )
            .select("session_key", event_time.alias("abandoned_at"), "type_page")
        )

    def due(self, now: int) -> DataFrame:
        """Return the views whose timeout has expired at `now`, i.e. the sessions due for a reminder."""
        return self.result().filter(F.col("abandoned_at") < now - self.looks_ahead)

    @staticmethod
    def _instants(signals: DataFrame) -> DataFrame:
        return signals.groupBy("session_key", "event_timestamp").agg(
            F.min("type_page").alias("type_page"),
            F.max("is_converting").alias("is_converting"),
        )


class LiveTraffic(_IntervalStream):
    """Count in-scope hits, views, purchases and exact distinct visitors per universe in sliding windows.

    Windows last 30 minutes and slide every 10 minutes. Hits that arrive more than an hour late are too stale for a
    live dashboard and are routed to a side table.
    """

    slide, max_delay = 10 * MICROS_PER_MINUTE, MICROS_PER_HOUR
    key, time_column, looks_ahead = (
        "univers_affichage",
        "window_start",
        30 * MICROS_PER_MINUTE - slide,
    )

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, base_dir, settings)
        self.late_hits = self.open(
            BatchLog, "late_hits", self._late(self.no_hits()).schema, "event_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.late_hits.append(self._late(self.flat(batch_df)), batch_id)

    def signals_of(self, hits: DataFrame) -> DataFrame:
        bucket = floor_to_multiple(F.col("event_timestamp"), self.slide).alias(
            "event_timestamp"
        )
        return (
            hits.filter(F.col("in_scope") & ~self._is_late())
            .groupBy("univers_affichage", bucket, "user_pseudo_id")
            .agg(
                F.count("*").alias("hits"),
                F.count_if("is_page_view").alias("page_views"),
                F.count_if("is_converting").alias("converting_hits"),
            )
        )

    def rows_of(self, signals: DataFrame) -> DataFrame:
        bucket = F.col("event_timestamp")
        # Colocate each visitor's time buckets so the rows exploded into three windows are counted without a shuffle.
        return (
            signals.repartition("univers_affichage", "user_pseudo_id")
            .withColumn(
                "window_start",
                F.explode(
                    F.sequence(bucket - self.looks_ahead, bucket, F.lit(self.slide))
                ),
            )
            .groupBy("window_start", "univers_affichage")
            .agg(
                *sum_columns("hits", "page_views", "converting_hits"),
                F.count_distinct("user_pseudo_id").alias("visitors")
            )
        )

    def _is_late(self) -> Column:
        return (
            utc_micros(F.col("received_at")) > F.col("event_timestamp") + self.max_delay
        )

    def _late(self, hits: DataFrame) -> DataFrame:
        return hits.filter(F.col("in_scope") & self._is_late()).select(
            *FLAT_COLUMNS, "received_at"
        )
