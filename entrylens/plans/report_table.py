"""Open, write to and deduplicate the report table shared by both funnels."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from entrylens.operators.funnels import FUNNELS, Funnel
from entrylens.operators.report import variant, deduplicate_report
from entrylens.sources.schemas import (
    REPORT_SCHEMA,
    validate_schema,
    validate_write_compatibility,
)
from entrylens.sources.table import (
    CatalogTable,
    Load,
    Partition,
    Table,
    TableLayoutError,
    day_markers,
)

ReportTable = Table | CatalogTable


def open_report(
    spark: SparkSession, target: str, funnels: Iterable[Funnel] = FUNNELS.values()
) -> ReportTable:
    """Open a date-partitioned Parquet folder, which need not exist yet, or a catalog table if `target` has no slash.

    Raises if the schema is incompatible with the funnels' columns. Columns are matched by name, ignoring case and
    order, and extra columns are filled with null.
    """
    if "/" in target:
        report = Table(spark, target, REPORT_SCHEMA, "event_date", single_files=True)
    else:
        report = CatalogTable(spark, target, "event_date")
    for funnel in funnels:
        validate_write_compatibility(
            report.schema, [REPORT_SCHEMA[name] for name in funnel.columns], target
        )
    return report


def open_report_folder(spark: SparkSession, path: str) -> Table:
    """Open a report for a job that overwrites date partitions, which is not supported for catalog tables."""
    if "/" not in path:
        raise TableLayoutError(
            f"this job replaces days, so it needs the path of a folder, such as ./{path}"
        )
    return open_report(spark, path)


def provisional_markers(funnel: Funnel, days: Iterable[Partition]) -> list[str]:
    """Return markers for days that are written but not finalised. `finalise_days` will replace their rows."""
    return day_markers(f"{funnel.name}-provisional", days)


def finalise_days(
    report: ReportTable, funnel: Funnel, days: Sequence[date], df: DataFrame
) -> Load:
    """Write a funnel's rows for `days` and mark the days complete, without duplicating rows written by other jobs."""
    markers = day_markers(funnel.name, days)
    if isinstance(report, CatalogTable):
        # Catalog tables write markers after the rows, so an interrupted run may have left rows without markers.
        return report.append(df.to(report.schema).exceptAll(report.read(days)), markers)
    provisional_days = [
        day
        for day, marker in zip(days, provisional_markers(funnel, days))
        if report.finished(marker)
    ]
    return replace_rows(report, funnel, provisional_days, df, markers)


def replace_rows(
    report: Table,
    funnel: Funnel,
    days: Sequence[Partition],
    df: DataFrame,
    markers: list[str],
) -> Load:
    """Write `df`, replacing the funnel's existing rows for `days` and preserving those of the other funnel."""
    df = df.to(report.schema)
    if days:
        existing = report.read(days)
        df = df.unionByName(existing.filter(variant(existing.columns) != funnel.name))
    return report.replace(days, df, markers)


def compact_report(
    spark: SparkSession, source: str, target: str, duplicates_target: str
) -> Table:
    """Deduplicate the report at `source` into `target`, and append the removed rows to `duplicates_target`.

    The target may be the source, so the removed rows are saved first. Rows removed by earlier runs are retained,
    and compacting the same files again appends nothing.
    """
    target_table, duplicates_table = (
        open_report_folder(spark, path) for path in (target, duplicates_target)
    )
    report = spark.read.parquet(source)
    validate_schema(report.schema, REPORT_SCHEMA, source)
    deduplicated = deduplicate_report(report).drop("variant")
    file_list_hash = hashlib.sha256(
        "\n".join(sorted(report.inputFiles())).encode()
    ).hexdigest()
    duplicates_table.append_once(
        report.select(*REPORT_SCHEMA.names).exceptAll(deduplicated),
        f"compaction/{file_list_hash}",
    )
    target_table.replace(target_table.partitions(), deduplicated)
    return target_table
