"""Tests for batch job output after reruns and recovery from interruptions."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from entrylens import Settings
from entrylens.operators.funnels import START, TRACKED
from entrylens.operators.report import with_variant
from entrylens.plans import late_hits
from entrylens.plans.backfill import backfill, reload_days
from entrylens.plans.daily import append_funnels, load_day, run_nightly
from entrylens.plans.report_table import compact_report, open_report_folder
from entrylens.plans.visitors import compact_visitors, load_visitors, visitor_profiles
from entrylens.sources.feed import accepted_hits, validate_lines
from entrylens.sources.schemas import REPORT_SCHEMA, SchemaMismatchError
from entrylens.sources.table import TableLayoutError
from tests.builders import (
    DAY,
    RUN_DATE,
    make_group_hits,
    entry,
    feed,
    create_df,
    hit,
    payload,
    report_row,
    tracking,
    make_session_hits,
    write,
)
from tests.checking import Stopped, assert_same_rows, list_files, rows_of

MIN_TWO_SESSIONS_SETTINGS = Settings(start_min_sessions=2, tracked_min_sessions=2)
FRIDAY = DAY - timedelta(days=2)
SATURDAY = DAY - timedelta(days=1)
# Saturday has hits, but is below the session threshold for a report row.
HITS = (
    make_group_hits(2, day=FRIDAY)
    + make_group_hits(1, day=SATURDAY)
    + make_group_hits(3)
)


@pytest.fixture
def source(tmp_path):
    return write(tmp_path / "hits.parquet", HITS)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "report")


@pytest.fixture
def stored(spark, target):
    """Return a function that reads the report rows with a plain Parquet reader."""
    reader = spark.read.schema(REPORT_SCHEMA)
    return lambda: rows_of(
        with_variant(reader.parquet(target)), "event_date", "variant", "total_sessions"
    )


@pytest.fixture
def begin_with(spark, target):
    return lambda rows: create_df(spark, rows, REPORT_SCHEMA).write.parquet(
        target, partitionBy="event_date"
    )


def test_daily_load_is_atomic_and_appends_on_every_run(
    spark, source, target, stored, begin_with, stop_before_publishing
):
    begin_with([report_row(FRIDAY)])
    stop_before_publishing("report")
    with pytest.raises(Stopped):
        load_day(spark, START, source, target, RUN_DATE, MIN_TWO_SESSIONS_SETTINGS)
    assert stored() == [(FRIDAY, "tracked", 1)]
    for _ in range(2):
        assert (
            load_day(
                spark, START, source, target, RUN_DATE, MIN_TWO_SESSIONS_SETTINGS
            ).row_count
            == 1
        )
    assert stored() == [(FRIDAY, "tracked", 1), (DAY, "start", 3), (DAY, "start", 3)]


def test_daily_load_defaults_to_yesterday_in_utc(spark, tmp_path, target, stored):
    today = datetime.now(timezone.utc).date()
    source = write(
        tmp_path / "hits.parquet",
        make_group_hits(2, day=today - timedelta(days=1))
        + make_group_hits(3, day=today),
    )
    load_day(spark, START, source, target, settings=MIN_TWO_SESSIONS_SETTINGS)
    ((loaded_date, *_),) = stored()
    assert loaded_date + timedelta(days=1) in (today, datetime.now(timezone.utc).date())


def test_strict_load_fails_only_on_invalid_hits_in_loaded_day(
    spark, tmp_path, target, stored
):
    invalid_hit = hit(
        day=SATURDAY, columns={"event_params": [entry("ga_session_id", 1)] * 2}
    )
    source = write(tmp_path / "hits.parquet", [*HITS, invalid_hit])
    strict_settings = replace(MIN_TWO_SESSIONS_SETTINGS, strict=True)
    load_day(spark, START, source, target, RUN_DATE, strict_settings)
    with pytest.raises(SparkRuntimeException, match="repeated_session_id"):
        load_day(spark, START, source, target, DAY, strict_settings)
    assert stored() == [(DAY, "start", 3)]


def test_incompatible_or_missing_target_fails_without_writing(spark, source, target):
    incompatible_df = (
        create_df(spark, [report_row()], REPORT_SCHEMA)
        .drop("type_page")
        .withColumn("total_sessions", F.lit(1))
    )
    incompatible_df.write.parquet(target, partitionBy="event_date")
    files = list_files(target)
    with pytest.raises(
        SchemaMismatchError, match="type_page is missing; total_sessions is int"
    ):
        run_nightly(spark, source, target, RUN_DATE, [TRACKED])
    with pytest.raises(TableLayoutError, match="no table mistyped"):
        run_nightly(spark, source, "mistyped", RUN_DATE)
    assert list_files(target) == files


@pytest.mark.parametrize("name", [None, "existing_report"])
def test_jobs_preserve_existing_schema_when_appending_to_folder_or_catalog_table(
    spark, source, target, name
):
    existing_df = create_df(spark, [report_row()], REPORT_SCHEMA).withColumn(
        "total_sessions", F.lit(1).cast("decimal(20,0)")
    )
    existing_df = existing_df.toDF(*map(str.upper, REPORT_SCHEMA.names)).withColumn(
        "note", F.lit("old")
    )
    existing_df = existing_df.select(*existing_df.columns[::-1])
    writer = existing_df.write.partitionBy("EVENT_DATE").option("path", target)
    writer.saveAsTable(name) if name else writer.save()
    load_day(spark, START, source, name or target, SATURDAY, MIN_TWO_SESSIONS_SETTINGS)
    for _ in range(2):
        run_nightly(
            spark,
            source,
            name or target,
            RUN_DATE,
            [TRACKED],
            MIN_TWO_SESSIONS_SETTINGS,
        )
        backfill(
            spark, START, source, name or target, settings=MIN_TWO_SESSIONS_SETTINGS
        )
    append_funnels(
        spark,
        source,
        name or target,
        DAY,
        funnels=[START],
        settings=MIN_TWO_SESSIONS_SETTINGS,
    )
    result_df = (
        spark.table(name)
        if name
        else spark.read.option("mergeSchema", True).parquet(target)
    )
    assert sorted(result_df.dtypes) == sorted(existing_df.dtypes)
    expected = [
        (FRIDAY, 2, None, None),
        (DAY, 1, None, "old"),
        *[(DAY, 3, None, None)] * 2,
        (DAY, 3, "/home", None),
    ]
    assert (
        rows_of(result_df, "event_date", "total_sessions", "id_tracking_page", "note")
        == expected
    )


def test_nightly_run_resumes_from_interrupted_job(
    spark, source, target, stored, stop_before_publishing
):
    stop_before_publishing("report", after_loads=1)
    with pytest.raises(Stopped):
        run_nightly(spark, source, target, RUN_DATE, settings=MIN_TWO_SESSIONS_SETTINGS)
    first_load = open_report_folder(spark, target).finished(f"start/{DAY}")
    for _ in range(2):
        loads = run_nightly(
            spark, source, target, RUN_DATE, settings=MIN_TWO_SESSIONS_SETTINGS
        )
    assert loads[0] == first_load
    assert [(load.written, load.row_count) for load in loads] == [
        (["2024-04-07"], 1)
    ] * 2
    assert stored() == [(DAY, "start", 3), (DAY, "tracked", 3)]


def test_missing_shard_is_skipped_and_loaded_once_available(
    spark, tmp_path, target, stored
):
    shards_dir = tmp_path / "shards"
    shards_dir.mkdir()
    assert run_nightly(spark, str(shards_dir), target, RUN_DATE) == []
    write(
        shards_dir / "events_20240405" / "hits.parquet", make_group_hits(2, day=FRIDAY)
    )
    assert run_nightly(
        spark, str(shards_dir), target, RUN_DATE, [START], MIN_TWO_SESSIONS_SETTINGS
    ) == [] and not list_files(target)
    write(shards_dir / "events_20240407" / "hits.parquet", make_group_hits(3))
    run_nightly(
        spark, str(shards_dir), target, RUN_DATE, [START], MIN_TWO_SESSIONS_SETTINGS
    )
    assert stored() == [(DAY, "start", 3)]


def test_interrupted_backfill_resumes_without_reloading_completed_days(
    spark, source, target, stored, stop_before_publishing
):
    options = {
        "sessions_target": f"{target}-sessions",
        "settings": MIN_TWO_SESSIONS_SETTINGS,
    }
    stop_before_publishing("report", after_loads=1)
    with pytest.raises(Stopped):
        backfill(spark, TRACKED, source, target, days_per_load=1, **options)
    assert stored() == [(FRIDAY, "tracked", 2)]
    report = backfill(
        spark, TRACKED, source, target, FRIDAY - timedelta(days=3), RUN_DATE, **options
    )
    assert report.finished_keys("tracked") == {"2024-04-05", "2024-04-06", "2024-04-07"}
    assert spark.read.parquet(f"{target}-sessions").count() == 6
    files = list_files(target)
    backfill(spark, TRACKED, source, target, **options)
    assert list_files(target) == files
    run_nightly(spark, source, target, RUN_DATE, [TRACKED], MIN_TWO_SESSIONS_SETTINGS)
    assert stored() == [(FRIDAY, "tracked", 2), (DAY, "tracked", 3)]


def test_reload_overwrites_only_requested_variant_and_days(
    spark, source, target, stored, begin_with, stop_before_publishing
):
    existing_rows = [
        report_row(day, tracked)
        for day in (FRIDAY, SATURDAY, DAY)
        for tracked in (True, False, False)
    ]
    begin_with(existing_rows)
    rows_before = stored()
    stop_before_publishing("report")
    with pytest.raises(Stopped):
        reload_days(
            spark, TRACKED, source, target, SATURDAY, settings=MIN_TWO_SESSIONS_SETTINGS
        )
    assert stored() == rows_before
    unaffected_files = list_files(f"{target}/event_date={FRIDAY}")
    for _ in range(2):
        reload_days(
            spark, TRACKED, source, target, SATURDAY, settings=MIN_TWO_SESSIONS_SETTINGS
        )
    assert unaffected_files < list_files(target)
    assert stored() == [
        row for row in rows_before if row[0] == FRIDAY or row[1] == "start"
    ] + [(DAY, "tracked", 3)]


@pytest.mark.parametrize(
    "jobs", ["reload nightly", "daily nightly", "restate nightly", "restate backfill"]
)
def test_jobs_in_any_order_match_full_recomputation(spark, tmp_path, target, jobs):
    hits = late_hits.import_hits(create_df(spark, []), str(tmp_path / "hits"))
    change_log = late_hits.change_table(spark, str(tmp_path / "changes"))
    jobs_by_name = {
        "daily": lambda: load_day(
            spark, START, hits.path, target, RUN_DATE, MIN_TWO_SESSIONS_SETTINGS
        ),
        "nightly": lambda: run_nightly(
            spark, hits.path, target, RUN_DATE, [START], MIN_TWO_SESSIONS_SETTINGS
        ),
        "backfill": lambda: backfill(
            spark, START, hits.path, target, settings=MIN_TWO_SESSIONS_SETTINGS
        ),
        "reload": lambda: reload_days(
            spark, START, hits.path, target, settings=MIN_TWO_SESSIONS_SETTINGS
        ),
        "restate": lambda: late_hits.restate(
            START,
            hits,
            open_report_folder(spark, target),
            change_log,
            MIN_TWO_SESSIONS_SETTINGS,
        ),
    }
    # Only a reload marks the day as complete. After the other jobs, one more session arrives.
    for job_name, session_count in zip(jobs.split(), [3 if "reload" in jobs else 2, 3]):
        late_hits.merge_hits(hits, create_df(spark, make_group_hits(session_count)))
        jobs_by_name[job_name]()
        assert rows_of(spark.read.parquet(target), "total_sessions") == [
            (session_count,)
        ]
    assert_same_rows(
        spark.read.parquet(target).select(*REPORT_SCHEMA.names),
        START.report(hits.read(), MIN_TWO_SESSIONS_SETTINGS),
    )


def test_in_place_compaction_keeps_rows_intact_and_records_removed_duplicates(
    spark, target, begin_with, stop_before_publishing
):
    max_sessions_row = report_row(total_sessions=5, logged_sessions=0)
    removed_path = f"{target}-removed"
    rows = [
        report_row(logged_sessions=9),
        max_sessions_row,
        max_sessions_row,
        report_row(tracked=False),
    ]
    begin_with(rows)
    stop_before_publishing("report")
    with pytest.raises(Stopped):
        compact_report(spark, target, target, removed_path)
    for _ in range(2):
        compacted_df = compact_report(spark, target, target, removed_path).read()
        assert rows_of(compacted_df, "total_sessions", "logged_sessions") == [
            (1, 1),
            (5, 0),
        ]
        assert_same_rows(
            compacted_df.unionByName(spark.read.parquet(removed_path)),
            create_df(spark, rows, REPORT_SCHEMA),
        )


def test_late_hits_merge_idempotently_and_restate_only_affected_days(
    spark, tmp_path, target, begin_with, stop_before_publishing
):
    hits = late_hits.import_hits(create_df(spark, HITS), str(tmp_path / "hits"))
    begin_with([report_row(FRIDAY, False)])
    backfill(spark, TRACKED, hits.path, target, settings=MIN_TWO_SESSIONS_SETTINGS)
    late_rows = [
        tracking("earlier", 0, visitor="v0", day=FRIDAY),
        *make_session_hits("new", day=SATURDAY),
        HITS[-1],
    ]
    incoming_df = accepted_hits(
        validate_lines(feed(spark, map(payload, late_rows * 2)))
    )
    merges = [late_hits.merge_hits(hits, incoming_df) for _ in range(2)]
    assert [merge.row_count for merge in merges] == [4, 0]
    unaffected_files = list_files(f"{target}/event_date={DAY}")
    assert rows_of(hits.read_load(merges[0]), "line_id") == [(0,), (1,), (2,), (3,)]

    def restate():
        change_log = late_hits.change_table(spark, str(tmp_path / "changes"))
        return late_hits.restate(
            TRACKED,
            hits,
            open_report_folder(spark, target),
            change_log,
            MIN_TWO_SESSIONS_SETTINGS,
        )

    stop_before_publishing("report")
    with pytest.raises(Stopped):
        restate()
    for _ in range(2):
        changes_df = restate()
        assert rows_of(changes_df, "event_date", "change_type") == [
            (FRIDAY, "delete"),
            (SATURDAY, "insert"),
        ]
    report = open_report_folder(spark, target)
    assert unaffected_files < list_files(target)
    recomputed_df = TRACKED.report(hits.read(), MIN_TWO_SESSIONS_SETTINGS).unionByName(
        create_df(spark, [report_row(FRIDAY, False)], REPORT_SCHEMA)
    )
    assert_same_rows(report.read(), recomputed_df)
    assert_same_rows(late_hits.apply_changes(report.read(), changes_df), report.read())


def test_overlapping_and_interrupted_visitor_loads_count_each_day_once(
    spark, tmp_path, stop_before_publishing
):
    hits = [
        hit(day=FRIDAY, url="/first"),
        tracking("old", day=SATURDAY),
        hit(url="/later"),
        tracking("new"),
    ]
    source = write(tmp_path / "hits.parquet", hits)
    target = str(tmp_path / "visitors")
    load_visitors(spark, source, target, DAY)
    stop_before_publishing("visitors")
    with pytest.raises(Stopped):
        load_visitors(spark, source, target, SATURDAY)
    first_load_files = list_files(f"{target}/load={DAY}")
    visitors = load_visitors(spark, source, target)
    expected = [("v", FRIDAY, DAY, 3, 0, 2, "/first", "new")]
    assert rows_of(
        visitor_profiles(visitors)
    ) == expected and first_load_files < list_files(target)
    compact_visitors(visitors)
    assert (
        rows_of(visitor_profiles(load_visitors(spark, source, target))) == expected
        and visitors.read().count() == 1
    )
