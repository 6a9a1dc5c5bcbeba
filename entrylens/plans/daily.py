"""Daily jobs that append the previous day's funnels to the report table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from entrylens.functions.times import day_before
from entrylens.operators.funnels import START, TRACKED, Funnel
from entrylens.plans.report_table import finalise_days, open_report, provisional_markers
from entrylens.runtime import small_scan_tasks, materialise
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import Export, as_export
from entrylens.sources.table import Load

log = logging.getLogger(__name__)


class FunnelCache:
    """A cache of funnel reports, materialised on first access. Hits that arrive later are not included."""

    def __init__(self) -> None:
        self._reports: dict[tuple, DataFrame] = {}

    def report(
        self,
        funnel: Funnel,
        export: Export,
        first: date,
        last: date,
        settings: Settings,
    ) -> DataFrame:
        """Return the funnel report for a date range, computing it on a cache miss."""
        cache_key = (
            funnel.sessions,
            funnel.rollup,
            export.path,
            max(first, export.first),
            min(last, export.last),
            settings,
        )
        if cache_key not in self._reports:
            with small_scan_tasks(export.spark):
                self._reports[cache_key] = materialise(
                    funnel.report(export.read_range(first, last), settings), "funnel"
                )
        return self._reports[cache_key]


def append_funnels(
    spark: SparkSession,
    source: str | Export,
    target: str,
    first: date = date.min,
    last: date = date.max,
    funnels: Sequence[Funnel] = (START, TRACKED),
    settings: Settings = DEFAULT_SETTINGS,
    computed: FunnelCache | None = None,
) -> list[Load]:
    """Append funnels for a date range to a report, given by path or name, without modifying existing rows.

    Writes are atomic per funnel and day, but not idempotent: running twice duplicates a day's rows. Use
    `run_nightly`, `backfill` or `reload_days` for safe reruns. Calls that append the same days to several reports
    should share one `computed` cache.
    """
    export = as_export(spark, source)
    report = open_report(spark, target, funnels)
    days = [first] if first == last else export.days(first, last)
    export.check(days)
    loads = []
    for funnel in funnels:
        if computed is None:
            funnel_df = funnel.report(export.read_range(first, last), settings)
        else:
            funnel_df = computed.report(funnel, export, first, last, settings)
        loads.append(
            report.append(
                funnel_df.to(report.schema), provisional_markers(funnel, days)
            )
        )
        log.info("appended %d rows of the %s funnel", loads[-1].row_count, funnel.name)
    return loads


def load_day(
    spark: SparkSession,
    funnel: Funnel,
    source: str | Export,
    target: str,
    run_date: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Load:
    """Append one funnel for the day before `run_date` (default: today in UTC) using `append_funnels`."""
    day = day_before(run_date)
    return append_funnels(spark, source, target, day, day, [funnel], settings)[0]


def run_nightly(
    spark: SparkSession,
    source: str | Export,
    target: str,
    run_date: date | None = None,
    funnels: Sequence[Funnel] = (START, TRACKED),
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Load]:
    """Load each funnel exactly once for the day before `run_date`, and return the loads.

    Each load is recorded with its day and row count, so a restart skips completed funnels. If the day has no hits
    yet, nothing is appended or recorded, and a later run will load it.
    """
    day = day_before(run_date)
    export = as_export(spark, source)
    report = open_report(spark, target, funnels)
    export.check([day])
    raw_hits = export.read_days([day])
    if raw_hits.isEmpty():
        log.warning("%s has no hits for %s; nothing is appended", export.path, day)
        return []
    loads = []
    for funnel in funnels:
        load = report.finished(f"{funnel.name}/{day}")
        if not load:
            load = finalise_days(
                report, funnel, [day], funnel.report(raw_hits, settings)
            )
            log.info(
                "wrote %d rows for the %s funnel of %s",
                load.row_count,
                funnel.name,
                day,
            )
        loads.append(load)
    return loads
