"""Named queries that run each batch job end to end, simulating a restart or rerun where relevant.

Each takes a session and a `Source`, writes its tables to a new scratch folder and reads them back.
"""

from calendar import monthrange
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.dataset import Dataset, Inputs, Source
from entrylens.functions.aggregates import sum_columns
from entrylens.functions.bags import entry_count
from entrylens.operators.funnels import (
    START,
    TRACKED,
    Funnel,
    sort_report,
    build_tracked_funnel,
)
from entrylens.operators.hits import flatten
from entrylens.operators.report import variant, with_variant
from entrylens.plans import late_hits, privacy
from entrylens.plans.analyses import run_analyses
from entrylens.plans.audit import audit_export, shard_contents
from entrylens.plans.backfill import backfill, reload_days
from entrylens.plans.daily import append_funnels, load_day, run_nightly
from entrylens.plans.ingest import extract_feed_hits, ingest_feed, validate_feed
from entrylens.plans.report_table import compact_report, open_report_folder
from entrylens.plans.visitors import load_visitors, visitor_profiles, visitor_table
from entrylens.runtime import remove_from_scratch, scratch_folder, materialise
from entrylens.sources.export import (
    INVALID_SHARD,
    Export,
    is_dated_between,
    write_shards,
)
from entrylens.sources.frames import (
    create_small_df,
    create_empty_df,
    ensure_parallelism,
)
from entrylens.sources.schemas import INTEGER, TEXT, build_schema
from entrylens.sources.table import Table

_MONTHLY_ANALYSES = ("top_entry_pages", "funnel_by_channel")
_MONTHLY_RESULT_SCHEMA = (
    "first_day date, analysis string, univers_affichage string, sous_univers string, place int, entry_page string,"
    " event_date date, channel string, sessions bigint, progressed_sessions bigint, converted_sessions bigint,"
    " lower_bound double, conversion_rate double"
)

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def daily_start_funnel_load(spark: SparkSession, source: Source) -> DataFrame:
    """Run the start funnel's daily load on a copy of the report and return the appended rows."""
    return _daily_load(Dataset(spark, source), START)


def daily_tracked_funnel_load(spark: SparkSession, source: Source) -> DataFrame:
    """Run the tracked funnel's daily load on a copy of the report and return the appended rows."""
    return sort_report(_daily_load(Dataset(spark, source), TRACKED))


def nightly_funnel_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the nightly job on a copy of the report, restarting after the first funnel, and return the appended rows."""
    dataset = Dataset(spark, source)
    target = _copy_report(dataset)
    for funnels in ([START], [START, TRACKED]):
        loads = run_nightly(
            spark,
            dataset.export,
            target,
            dataset.settings.dates.run_date,
            funnels,
            dataset.settings,
        )
    report = open_report_folder(spark, target)
    return with_variant(_union_all([report.read([]), *map(report.read_load, loads)]))


def backfill_start_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the start funnel over the full history, stopping after the first load and then resuming."""
    dataset = Dataset(spark, source)
    run_backfill = partial(
        backfill,
        spark,
        START,
        dataset.export,
        scratch_folder(spark, "report"),
        settings=dataset.settings,
    )
    run_backfill(max_loads=1)
    return run_backfill().read().select(*START.columns)


def backfill_tracked_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the tracked funnel and its session table over the full history, with one stop and restart."""
    dataset = Dataset(spark, source)
    work_dir = scratch_folder(spark, "backfill")
    options = {"sessions_target": f"{work_dir}/sessions", "settings": dataset.settings}
    run_backfill = partial(
        backfill, spark, TRACKED, dataset.export, f"{work_dir}/report", **options
    )
    run_backfill(max_loads=1)
    return sort_report(run_backfill().read())


def reload_report_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return a copy of the report after reloading the tracked funnel twice for every day with hits."""
    dataset = Dataset(spark, source)
    run_reload = partial(
        reload_days,
        spark,
        TRACKED,
        dataset.export,
        _copy_report(dataset),
        settings=dataset.settings,
    )
    run_reload()
    return run_reload().read()


def compact_funnel_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report with duplicate loads removed and each row labelled with the funnel that wrote it."""
    report_path = Dataset(spark, source).path("funnel_report")
    work_dir = scratch_folder(spark, "compaction")
    return with_variant(
        compact_report(
            spark, report_path, f"{work_dir}/kept", f"{work_dir}/removed"
        ).read()
    )


def shard_hits_and_scan_range(spark: SparkSession, source: Source) -> DataFrame:
    """Write the export as daily shards and summarise those in the configured date range."""
    dataset = Dataset(spark, source)
    return shard_contents(
        _shards(dataset).read_range(
            dataset.settings.dates.scan_first, dataset.settings.dates.scan_last
        )
    )


def run_analyses_on_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each month's top referring pages and funnel by channel from daily shards, across all product lines."""
    dataset = Dataset(spark, source)
    work_dir = scratch_folder(spark, "analyses")
    settings = replace(
        dataset.settings,
        keys=replace(dataset.settings.keys, page_location="page_referrer"),
        universes=("internet", "mobile", "tv"),
        sub_universes=("fibre", "terminal", "forfait", "bouquet"),
    )
    shards = _shards(dataset)
    results = [create_empty_df(spark, _MONTHLY_RESULT_SCHEMA)]
    for month_start in sorted({day.replace(day=1) for day in shards.days()}):
        month_end = month_start.replace(
            day=monthrange(month_start.year, month_start.month)[1]
        )
        month_inputs = Inputs(
            dataset.inputs.folder, shards.path, month_start, month_end, settings
        )
        run_analyses(
            spark, _MONTHLY_ANALYSES, month_inputs, f"{work_dir}/{month_start}"
        )
        for name in _MONTHLY_ANALYSES:
            result = spark.read.parquet(f"{work_dir}/{month_start}/{name}")
            results.append(
                result.withColumns(
                    {"first_day": F.lit(month_start), "analysis": F.lit(name)}
                )
            )
    return _union_all(results)


def audit_hit_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Report data quality issues and data loss per daily shard, and quarantine hits with blocking issues."""
    dataset = Dataset(spark, source)
    return audit_export(
        spark, dataset.export, scratch_folder(spark, "quarantine"), dataset.settings
    )


def validate_hit_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validation result for each raw feed line, and quarantine rejected lines."""
    return validate_feed(
        Dataset(spark, source).feed(), scratch_folder(spark, "quarantine")
    )


def ingest_hit_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the feed into new daily shards and return the main fields of each hit."""
    dataset = Dataset(spark, source)
    work_dir = scratch_folder(spark, "ingest")
    hits = ingest_feed(
        dataset.feed(), f"{work_dir}/hits", f"{work_dir}/quarantine"
    ).read()
    hits_with_counts = hits.withColumn(
        "param_entries", entry_count(F.col("event_params.key"))
    )
    return flatten(
        hits_with_counts, dataset.settings, keep=["line_id", "param_entries"]
    ).select(
        "line_id",
        "event_date",
        "event_timestamp",
        "event_name",
        "session_key",
        "page_location",
        "user_logged",
        "transaction_id",
        "purchase_revenue",
        "param_entries",
    )


def merge_late_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the feed's hits into a copy of the export and return daily reconciliation counts."""
    dataset = Dataset(spark, source)
    hits = _stored_hits(dataset)
    incoming = _feed_hits(dataset)
    return late_hits.merge_balance(
        hits, late_hits.merge_hits(hits, incoming), incoming, dataset.settings
    )


def restate_funnel_after_late_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Restate a stored tracked funnel after merging the feed's hits, and return the changes."""
    dataset = Dataset(spark, source)
    work_dir = scratch_folder(spark, "restatement")
    hits = _stored_hits(dataset)
    incoming = _feed_hits(dataset)
    funnel = build_tracked_funnel(hits.read(), incoming)
    report = backfill(
        spark,
        funnel,
        hits.path,
        f"{work_dir}/report",
        days_per_load=31,
        settings=dataset.settings,
    )
    late_hits.merge_hits(hits, incoming)
    changes = late_hits.restate(
        funnel,
        hits,
        report,
        late_hits.change_table(spark, f"{work_dir}/changes"),
        dataset.settings,
    )
    measure_columns = {
        f"{side}_{measure}": F.col(side)[measure]
        for measure in ("total_sessions", "converted_sessions", "conversion_rate")
        for side in ("old", "new")
    }
    return changes.withColumns(measure_columns).drop("variant", "old", "new")


def upsert_visitor_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return visitor profiles after loading the days before a gap, the days after it, and then the gap twice."""
    dataset = Dataset(spark, source)
    target = scratch_folder(spark, "visitors")
    one_day = timedelta(days=1)
    gap = (dataset.settings.dates.gap_first, dataset.settings.dates.gap_last)
    for start_date, end_date in [
        (date.min, gap[0] - one_day),
        (gap[1] + one_day, date.max),
        gap,
        gap,
    ]:
        load_visitors(
            spark, dataset.export, target, start_date, end_date, dataset.settings
        )
    return visitor_profiles(visitor_table(spark, target))


def erase_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the erasure requests and return each day's erased and remaining hits and profiles, plus report totals."""
    dataset = Dataset(spark, source)
    work_dir = scratch_folder(spark, "erasure")
    hits = _stored_hits(dataset)
    visitors = load_visitors(
        spark, hits.path, f"{work_dir}/visitors", settings=dataset.settings
    )
    append_funnels(spark, hits.path, f"{work_dir}/report", settings=dataset.settings)
    report = open_report_folder(spark, f"{work_dir}/report")

    def get_counts(prefix: str) -> list[DataFrame]:
        profiles = visitor_profiles(visitors).selectExpr(
            _format_event_date("first_date"), f"1 AS {prefix}profiles"
        )
        return [_hit_counts(hits).withColumnRenamed("hits", f"{prefix}hits"), profiles]

    counts_before = materialise(_daily_sums(*get_counts("erased_")), "balance")
    for folder in privacy.erase_visitors(
        dataset.erasure_requests(), hits, visitors, report, dataset.settings
    ):
        remove_from_scratch(spark, folder)
    funnel_counts = [
        report.read()
        .filter(variant() == name)
        .selectExpr(
            _format_event_date("event_date"),
            "1",
            "total_sessions",
            "converted_sessions",
        )
        .toDF("event_date", f"{name}_groups", f"{name}_sessions", f"{name}_converted")
        for name in (START.name, TRACKED.name)
    ]
    return _daily_sums(counts_before, *get_counts(""), *funnel_counts).selectExpr(
        "event_date",
        "erased_hits - hits AS erased_hits",
        "hits",
        "erased_profiles - profiles AS erased_profiles",
        "profiles",
        *(name for df in funnel_counts for name in df.columns[1:]),
    )


def expire_hit_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Archive and delete shards past the retention period, and return daily counts of hits and archived sessions."""
    dataset = Dataset(spark, source)
    work_dir = scratch_folder(spark, "archives")
    shards = _shards(dataset)
    archive_paths = [f"{work_dir}/start", f"{work_dir}/tracked"]
    counts_before = materialise(
        _daily_sums(shards.read().selectExpr("event_date", "1 AS stored")), "balance"
    )
    for folder in privacy.archive_expired_shards(
        spark, shards, *archive_paths, dataset.settings.dates.run_date, dataset.settings
    ):
        remove_from_scratch(spark, folder)
    archive_counts = [
        privacy.session_archive(shards, funnel, path)
        .read()
        .selectExpr(_format_event_date("event_date"), "1", "int(is_converted)")
        .toDF("event_date", f"{funnel.name}_sessions", f"{funnel.name}_converted")
        for funnel, path in zip((START, TRACKED), archive_paths)
    ]
    remaining_hits = (
        Export(spark, shards.path).read().selectExpr("event_date", "1 AS hits")
    )
    return _daily_sums(counts_before, remaining_hits, *archive_counts).selectExpr(
        "event_date",
        "hits = 0 AS expired",
        "stored - hits AS deleted_hits",
        "hits",
        *(name for df in archive_counts for name in df.columns[1:]),
    )


def _format_event_date(date_column: str) -> str:
    return f"replace(string({date_column}), '-', '') AS event_date"


def _daily_sums(*dfs: DataFrame) -> DataFrame:
    combined = _union_all(dfs)
    return (
        combined.groupBy("event_date")
        .agg(*sum_columns(*combined.columns[1:]))
        .fillna(0)
    )


def _hit_counts(hits: Table) -> DataFrame:
    """Return partial hit counts to sum by raw `event_date`. Only the invalid shard mixes values and needs a scan."""
    counts = hits.row_counts(set(hits.partitions()) - {INVALID_SHARD})
    counts_df = create_small_df(
        hits.spark, list(counts.items()), build_schema(event_date=TEXT, hits=INTEGER)
    )
    return counts_df.unionByName(
        hits.read([INVALID_SHARD]).selectExpr("event_date", "1 AS hits")
    )


def _copy_report(dataset: Dataset) -> str:
    folder = scratch_folder(dataset.spark, "report")
    num_partitions = dataset.spark.sparkContext.defaultParallelism
    dataset.report().repartition(num_partitions, "event_date").write.parquet(
        folder, partitionBy="event_date"
    )
    return folder


def _daily_load(dataset: Dataset, funnel: Funnel) -> DataFrame:
    target = _copy_report(dataset)
    load = load_day(
        dataset.spark,
        funnel,
        dataset.export,
        target,
        dataset.settings.dates.run_date,
        dataset.settings,
    )
    return (
        open_report_folder(dataset.spark, target)
        .read_load(load)
        .select(*funnel.columns)
    )


def _shards(dataset: Dataset) -> Export:
    folder = scratch_folder(dataset.spark, "shards")
    write_shards(ensure_parallelism(dataset.raw_hits()), folder)
    return Export(dataset.spark, folder)


def _stored_hits(dataset: Dataset) -> Table:
    return late_hits.import_hits(
        ensure_parallelism(dataset.raw_hits()), scratch_folder(dataset.spark, "hits")
    )


def _feed_hits(dataset: Dataset) -> DataFrame:
    hits = extract_feed_hits(
        dataset.feed(), scratch_folder(dataset.spark, "quarantine")
    )
    return hits.filter(is_dated_between(dataset.inputs.first, dataset.inputs.last))
