"""Named queries that replay a `Dataset` through each streaming job in several batches, including a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.dataset import Dataset, Source
from entrylens.operators.hits import flatten
from entrylens.streaming.intake import Deduplication, FeedIngest
from entrylens.streaming.intervals import (
    AbandonedTunnels,
    LiveTraffic,
    PurchaseLastTouch,
)
from entrylens.streaming.job import StreamJob
from entrylens.streaming.replay import replay
from entrylens.streaming.sessions import StartSessions, TrackedFunnel
from entrylens.streaming.visits import InactivityVisits


def stream_feed_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Report the valid and invalid lines per file stored by streaming ingestion."""
    return replay(FeedIngest, Dataset(spark, source).feed()).result()


def stream_dedupe_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stream's hits after deduplicating redeliveries."""
    dataset = Dataset(spark, source)
    deduplicated_df = _run_replay(Deduplication, dataset).withColumn(
        "date_text", F.col("event_date")
    )
    return flatten(deduplicated_df, dataset.settings, keep=["date_text"]).selectExpr(
        "date_text AS event_date",
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "session_key",
        "page_location",
    )


def stream_session_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start funnel's session table, upserted batch by batch."""
    return _run_replay(StartSessions, Dataset(spark, source))


def stream_tracked_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tracked funnel, refreshed after each batch."""
    return _run_replay(TrackedFunnel, Dataset(spark, source))


def stream_live_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count visitors, page views and purchases per universe in 30-minute sliding windows."""
    return _run_replay(LiveTraffic, Dataset(spark, source))


def stream_purchase_last_touch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase with its last-touch tracking code."""
    return _run_replay(PurchaseLastTouch, Dataset(spark, source))


def stream_abandoned_tunnels(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions that entered the checkout (tunnel) and left without purchasing."""
    return _run_replay(AbandonedTunnels, Dataset(spark, source))


def stream_inactivity_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionise the stream into visits using a 30-minute inactivity gap."""
    return _run_replay(InactivityVisits, Dataset(spark, source))


def _run_replay(job_cls: type[StreamJob], dataset: Dataset) -> DataFrame:
    return replay(job_cls, dataset.raw_hits(), settings=dataset.settings).result()
