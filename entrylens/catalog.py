"""Registry of the named queries and streaming jobs exposed by the CLI."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from entrylens.dataset import Source
from entrylens.streaming.intake import Deduplication, FeedIngest
from entrylens.streaming.intervals import (
    AbandonedTunnels,
    LiveTraffic,
    PurchaseLastTouch,
)
from entrylens.streaming.job import StreamJob
from entrylens.streaming.sessions import StartSessions, TrackedFunnel
from entrylens.streaming.visits import InactivityVisits

_PACKAGES = ("operators", "plans", "analysis", "streaming", "sketches", "models")

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "feed-ingest": FeedIngest,
    "deduplication": Deduplication,
    "start-sessions": StartSessions,
    "tracked-funnel": TrackedFunnel,
    "live-traffic": LiveTraffic,
    "purchase-last-touch": PurchaseLastTouch,
    "abandoned-tunnels": AbandonedTunnels,
    "inactivity-visits": InactivityVisits,
}


@cache
def named_queries() -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"entrylens.{package}.queries") for package in _PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
