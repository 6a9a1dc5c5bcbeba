"""Privacy jobs: erase visitors on request and archive anonymised sessions when raw hits expire.

These jobs never delete stored files. Each returns the obsolete folders, and the erasure or expiry is only complete
once their owner has deleted them.
"""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.times import day_before
from entrylens.operators.funnels import START, TRACKED, Funnel
from entrylens.operators.joins import semi_join, anti_join
from entrylens.operators.sieve import BloomFilter
from entrylens.runtime import materialise, staged_briefly
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import Export, as_export, parse_shard_dates
from entrylens.sources.table import Partition, Table, day_markers, unfinished_days

_ERASURE = "erasure"
_IDENTIFYING_COLUMNS = ["session_key", "entry_time", "entry_url"]


def erase_visitors(
    requests: DataFrame,
    hits: Table,
    visitors: Table,
    report: Table,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[str]:
    """Remove each requested `user_pseudo_id` from the hit and visitor tables, and restate both funnels.

    Only partitions containing a requested visitor are rewritten, and only days with erased hits are restated. A restart
    completes all three tables, and repeating the same requests is a no-op. Returns the folders of superseded files,
    which still contain the erased rows.
    """
    erasure_ids = materialise(
        requests.select("user_pseudo_id").dropna().distinct(), "erased"
    )
    bloom_filter = BloomFilter(erasure_ids, ["user_pseudo_id"])
    for table in (hits, visitors):
        partitions, false_positive_files = _scan_for_erasure(
            table, erasure_ids, bloom_filter
        )
        if partitions:
            candidates = bloom_filter.candidates(table.read_files(false_positive_files))
            retained = bloom_filter.others(table.read(partitions)).unionByName(
                anti_join(candidates, erasure_ids, "user_pseudo_id")
            )
            table.replace(partitions, retained, [f"{_ERASURE}/{uuid.uuid4().hex}"])
    if markers := [
        f"{_ERASURE}/{key}"
        for key in hits.finished_keys(_ERASURE) - report.finished_keys(_ERASURE)
    ]:
        shards = {
            suffix for marker in markers for suffix in hits.finished(marker).replaced
        }
        start_report, tracked_report = (
            funnel.report(hits.read(shards), settings) for funnel in (START, TRACKED)
        )
        report.replace(
            parse_shard_dates(shards),
            start_report.unionByName(tracked_report).to(report.schema),
            markers,
        )
    return hits.superseded_folders() + visitors.superseded_folders()


def session_archive(export: Export, funnel: Funnel, path: str) -> Table:
    """Open a funnel's archive of anonymised sessions, partitioned by day. `funnel.rollup` still works on them."""
    return Table(
        export.spark,
        path,
        _anonymous_sessions(export, funnel, [], DEFAULT_SETTINGS).schema,
        "event_date",
    )


def archive_expired_shards(
    spark: SparkSession,
    source: str | Export,
    start_archive_path: str,
    tracked_archive_path: str,
    run_date: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[str]:
    """Archive the sessions of the shards that are more than `settings.retention_days` older than `run_date`.

    Each day is archived only once, so a partially deleted shard cannot overwrite it with incomplete data. Returns the
    folders of the expired shards, whose days are by then complete in both archives.
    """
    export = as_export(spark, source)
    expired_days = export.days(
        last=day_before(run_date) - timedelta(settings.retention_days)
    )
    expired_folders = export.folders_of(expired_days)
    for funnel, path in ((START, start_archive_path), (TRACKED, tracked_archive_path)):
        archive = session_archive(export, funnel, path)
        if pending_days := unfinished_days(archive, funnel.name, expired_days):
            export.check(pending_days)
            archive.append(
                _anonymous_sessions(export, funnel, pending_days, settings),
                day_markers(funnel.name, pending_days),
            )
    return expired_folders


def _scan_for_erasure(
    table: Table, erasure_ids: DataFrame, bloom_filter: BloomFilter
) -> tuple[set[Partition], list[str]]:
    """Return the partitions containing a visitor to erase, and the files in them that contain false positives.

    A false positive matches the Bloom filter but has no erasure request. In all other files, every match is erased.
    """
    visitor_files = table.read().select(
        "user_pseudo_id", table.partition_column, F.input_file_name().alias("file")
    )
    with staged_briefly(
        bloom_filter.candidates(visitor_files).distinct(), "candidates"
    ) as candidates:
        true_positives = semi_join(
            candidates, erasure_ids, "user_pseudo_id"
        ).withColumn("file", F.lit(None))
        false_positives = anti_join(candidates, erasure_ids, "user_pseudo_id")
        locations = (
            true_positives.unionByName(false_positives)
            .select(table.partition_column, "file")
            .distinct()
            .collect()
        )
    partitions = {partition for partition, file in locations if file is None}
    return partitions, [
        file
        for partition, file in locations
        if file is not None and partition in partitions
    ]


def _anonymous_sessions(
    export: Export, funnel: Funnel, days: list[date], settings: Settings
) -> DataFrame:
    return funnel.sessions(export.read_days(days), settings).drop(*_IDENTIFYING_COLUMNS)
