"""Multi-day funnel jobs: backfill history and reload previously loaded days."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession

from entrylens.operators.funnels import Funnel
from entrylens.plans.report_table import (
    ReportTable,
    finalise_days,
    open_report,
    replace_rows,
    open_report_folder,
)
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import Export, as_export
from entrylens.sources.table import Table, day_markers, unfinished_days

DAYS_PER_LOAD = 7

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    funnel: Funnel,
    source: str | Export,
    target: str,
    first: date = date.min,
    last: date = date.max,
    *,
    sessions_target: str | None = None,
    days_per_load: int = DAYS_PER_LOAD,
    max_loads: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> ReportTable:
    """Load the funnel for each day from `first` to `last` (default: all source days) not yet marked complete.

    Days are committed in batches, so an interruption loses at most one load. `max_loads` limits the run to fit a
    maintenance window. Days whose hits produce no rows are also marked complete. Days without hits are skipped, so a
    later run picks up late-arriving shards. If `sessions_target` is set, sessions are persisted to a second table.
    """
    export = as_export(spark, source)
    report = open_report(spark, target, [funnel])
    pending_days = unfinished_days(report, funnel.name, export.days(first, last))
    export.check(pending_days)
    for batch_days in islice(batched(pending_days, days_per_load), max_loads):
        sessions = funnel.sessions(export.read_days(batch_days), settings)
        if sessions_target:
            sessions = _materialise_sessions(
                sessions, funnel, batch_days, sessions_target
            )
        load = finalise_days(
            report, funnel, batch_days, funnel.rollup(sessions, settings)
        )
        log.info(
            "loaded %s to %s, with %d rows",
            batch_days[0],
            batch_days[-1],
            load.row_count,
        )
    return report


def reload_days(
    spark: SparkSession,
    funnel: Funnel,
    source: str | Export,
    target: str,
    first: date = date.min,
    last: date = date.max,
    settings: Settings = DEFAULT_SETTINGS,
) -> Table:
    """Overwrite one funnel's rows for each day that has hits, even if the new result is empty.

    The other funnel's rows for those days are preserved in the same load, and other days are untouched. The job is
    therefore idempotent and loses no data if interrupted. Reloaded days are marked complete.
    """
    export = as_export(spark, source)
    report = open_report_folder(spark, target)
    days = export.days(first, last)
    export.check(days)
    replace_rows(
        report,
        funnel,
        days,
        funnel.report(export.read_days(days), settings),
        day_markers(funnel.name, days),
    )
    return report


def _materialise_sessions(
    sessions: DataFrame, funnel: Funnel, days: Sequence[date], path: str
) -> DataFrame:
    """Append sessions for days not written by an earlier run, then read all requested days back from the table."""
    table = Table(sessions.sparkSession, path, sessions.schema, "event_date")
    if missing_days := unfinished_days(table, funnel.name, days):
        table.append(
            sessions.filter(sessions.event_date.isin(missing_days)),
            day_markers(funnel.name, missing_days),
        )
    return table.read(days)
