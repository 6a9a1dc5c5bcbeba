"""Named queries for hits, sessions and funnels. Each takes a `SparkSession` and a `Source`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from entrylens.dataset import Dataset, Source
from entrylens.operators import parameters
from entrylens.operators.funnels import sort_report, start_funnel, tracked_funnel
from entrylens.operators.hits import FLAT_COLUMNS, flatten
from entrylens.operators.profiles import funnel_per_profile
from entrylens.operators.sessions import all_sessions, first_in_scope_hits
from entrylens.operators.start_sessions import start_sessions
from entrylens.operators.tracked_sessions import tracked_sessions
from entrylens.runtime import small_scan_tasks, materialise


def flatten_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each hit into a row with its session key, parameters and funnel flags."""
    dataset = Dataset(spark, source)
    return flatten(dataset.raw_hits(), dataset.settings).select(*FLAT_COLUMNS)


def unnest_parameters(spark: SparkSession, source: Source) -> DataFrame:
    """Unnest both key/value arrays into a single long-format table."""
    return parameters.parameter_rows(Dataset(spark, source).raw_hits())


def parameter_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each event's parameters with their types and most frequent value."""
    return parameters.catalog(Dataset(spark, source).raw_hits())


def session_facts(
    spark: SparkSession, source: Source, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Materialise all sessions as a base table for downstream analysis."""
    with small_scan_tasks(spark):
        return materialise(
            all_sessions(Dataset(spark, source).hits()).select(*columns), "sessions"
        )


def first_in_scope_hit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's first in-scope hit, with all fields taken from that hit."""
    return first_in_scope_hits(Dataset(spark, source).hits())


def start_session_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the session table for the start funnel."""
    return start_sessions(Dataset(spark, source).hits())


def tracked_session_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the session table for the tracked funnel."""
    dataset = Dataset(spark, source)
    return tracked_sessions(dataset.hits(), dataset.heavy_visitors())


def start_entry_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily start funnel on demand, without persisting it."""
    return start_funnel(
        start_session_facts(spark, source), Dataset(spark, source).settings
    )


def tracked_entry_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily tracked funnel on demand, without persisting it."""
    return sort_report(
        tracked_funnel(
            tracked_session_facts(spark, source), Dataset(spark, source).settings
        )
    )


def funnel_per_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the entry-page funnel for each team's profile."""
    dataset = Dataset(spark, source)
    with small_scan_tasks(spark):
        return materialise(
            funnel_per_profile(dataset.hits(), dataset.profiles()), "funnels"
        )
