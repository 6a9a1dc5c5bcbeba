"""Tests for visitor erasure and archiving of expired shards."""

from datetime import timedelta

import pytest

from entrylens import Export, Settings
from entrylens.operators.funnels import START, TRACKED
from entrylens.plans.daily import append_funnels
from entrylens.plans.late_hits import import_hits
from entrylens.plans.privacy import archive_expired_shards, erase_visitors
from entrylens.plans.report_table import open_report_folder
from entrylens.plans.visitors import load_visitors
from entrylens.sources.schemas import ERASURE_REQUEST_SCHEMA
from entrylens.sources.table import TableLayoutError
from tests.builders import DAY, RUN_DATE, make_group_hits, create_df, hit, write
from tests.checking import Stopped, assert_same_rows, list_files, rows_of

MIN_TWO_SESSIONS_SETTINGS = Settings(
    start_min_sessions=2, tracked_min_sessions=2, retention_days=1
)
FRIDAY = DAY - timedelta(days=2)
SATURDAY = DAY - timedelta(days=1)


def test_interrupted_erasure_resumes_and_rewrites_only_affected_days(
    spark, tmp_path, stop_before_publishing
):
    rows = (
        make_group_hits(2, day=FRIDAY)
        + make_group_hits(2, label="w", day=SATURDAY)
        + make_group_hits(3)
    )
    rows += [
        hit(visitor="v1", columns={"event_date": "?"}),
        hit(visitor=None),
        hit(visitor="v1 "),
    ]
    hits = import_hits(create_df(spark, rows), str(tmp_path / "hits"))
    visitors = load_visitors(spark, hits.path, str(tmp_path / "visitors"))
    append_funnels(
        spark, hits.path, str(tmp_path / "report"), settings=MIN_TWO_SESSIONS_SETTINGS
    )
    report = open_report_folder(spark, str(tmp_path / "report"))
    unaffected_files = list_files(f"{hits.path}/shard=20240406") | list_files(
        f"{report.path}/event_date={SATURDAY}"
    )
    requests_df = create_df(
        spark,
        [{"user_pseudo_id": name} for name in ("v1", "v1", None, "nobody")],
        ERASURE_REQUEST_SCHEMA,
    )

    stop_before_publishing("report")
    with pytest.raises(Stopped):
        erase_visitors(requests_df, hits, visitors, report, MIN_TWO_SESSIONS_SETTINGS)
    paths_to_delete = erase_visitors(
        requests_df, hits, visitors, report, MIN_TWO_SESSIONS_SETTINGS
    )
    assert paths_to_delete == [f"{hits.path}/_replaced", f"{visitors.path}/_replaced"]
    remaining_df = create_df(
        spark, [row for row in rows if row["user_pseudo_id"] != "v1"]
    )
    assert sorted(map(str, Export(spark, hits.path).read().collect())) == sorted(
        map(str, remaining_df.collect())
    )
    assert rows_of(visitors.read(), "user_pseudo_id") == [
        ("v0",),
        ("v1 ",),
        ("v2",),
        ("w0",),
        ("w1",),
    ]
    assert_same_rows(
        report.read(),
        START.report(remaining_df, MIN_TWO_SESSIONS_SETTINGS).union(
            TRACKED.report(remaining_df, MIN_TWO_SESSIONS_SETTINGS)
        ),
    )

    files = list_files(tmp_path)
    erase_visitors(requests_df, hits, visitors, report, MIN_TWO_SESSIONS_SETTINGS)
    assert unaffected_files < files == list_files(tmp_path)


def test_archives_reproduce_funnels_of_expired_days_and_never_lose_rows(
    spark, tmp_path, stop_before_publishing
):
    shards_dir = tmp_path / "shards"
    archive_paths = [str(tmp_path / "start"), str(tmp_path / "tracked")]
    write(
        shards_dir / "events_20240406" / "hits.parquet",
        make_group_hits(3, day=SATURDAY),
    )
    write(shards_dir / "events_20240407" / "hits.parquet", make_group_hits(2))
    stop_before_publishing("tracked")
    with pytest.raises(Stopped):
        archive_expired_shards(
            spark, str(shards_dir), *archive_paths, RUN_DATE, MIN_TWO_SESSIONS_SETTINGS
        )
    for session_count in (3, 1):
        write(
            shards_dir / "events_20240406" / "hits.parquet",
            make_group_hits(session_count, day=SATURDAY),
        )
        assert archive_expired_shards(
            spark, str(shards_dir), *archive_paths, RUN_DATE, MIN_TWO_SESSIONS_SETTINGS
        ) == [f"{shards_dir}/events_20240406"]
    for funnel, path in zip((START, TRACKED), archive_paths):
        sessions_df = spark.read.parquet(path)
        assert not {"session_key", "entry_time", "entry_url"} & set(sessions_df.columns)
        expected_df = funnel.report(
            create_df(spark, make_group_hits(3, day=SATURDAY)),
            MIN_TWO_SESSIONS_SETTINGS,
        )
        assert_same_rows(
            funnel.rollup(sessions_df, MIN_TWO_SESSIONS_SETTINGS),
            expected_df.select(*funnel.columns),
        )


def test_archiving_rejects_source_without_daily_shards(spark, tmp_path):
    source = write(tmp_path / "hits.parquet", make_group_hits(2))
    with pytest.raises(TableLayoutError):
        archive_expired_shards(
            spark, source, str(tmp_path / "start"), str(tmp_path / "tracked")
        )
