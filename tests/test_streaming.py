"""Tests for streaming job output after each micro-batch, including late data and recovery from mid-batch failures."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from entrylens import Settings
from entrylens.operators.duplicates import with_hit_id
from entrylens.sources.export import to_stored_hits
from entrylens.sources.schemas import INTEGER, build_schema
from entrylens.streaming.intake import Deduplication, FeedIngest
from entrylens.streaming.intervals import (
    AbandonedTunnels,
    LiveTraffic,
    PurchaseLastTouch,
)
from entrylens.streaming.sessions import StartSessions, TrackedFunnel
from entrylens.streaming.state import KeyedLog, VersionedLog
from entrylens.streaming.visits import InactivityVisits
from tests.builders import (
    DAY,
    EPOCH,
    make_group_hits,
    feed_lines,
    create_df,
    hit,
    micros,
    payload,
    purchase,
    tracking,
    write,
)
from tests.checking import list_files, final_plan, rows_of

MIDNIGHT = 14 * 3600


@pytest.fixture
def deliver(spark, tmp_path):
    """Write any given rows to the landing directory, then run a new job instance over all pending input."""
    file_ids = count()

    def run(job_type, rows=None):
        if rows is not None:
            write(
                tmp_path / "landing" / f"{next(file_ids)}.parquet",
                rows,
                job_type.input_schema,
            )
        job = job_type(spark, str(tmp_path / "job"), Settings(tracked_min_sessions=2))
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job

    return run


@pytest.fixture
def deliver_with_a_stop(deliver, stop_before_publishing):
    """Deliver rows, inject a failure before the job publishes to the given table, then restart the job."""

    def run(job_type, rows, table_name):
        stop_before_publishing(table_name)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            deliver(job_type, rows)
        return deliver(job_type)

    return run


def test_feed_ingest_is_exactly_once_after_failure_between_table_writes(
    deliver_with_a_stop,
):
    job = deliver_with_a_stop(
        FeedIngest, feed_lines([payload(hit()), None, payload(hit())]), "quarantine"
    )
    assert rows_of(job.result()) == [
        ("f0", "ok", 1, 0, 0),
        ("f1", "not_json", 1, 1, 1),
        ("f2", "ok", 1, 2, 2),
    ]


def test_deduplication_state_survives_restarts_and_compaction(deliver, monkeypatch):
    monkeypatch.setattr("entrylens.sources.table.FILES_PER_MERGE", 2)
    null_params_hit, empty_params_hit = (
        hit(columns={"event_params": params, "event_date": "?"})
        for params in (None, [])
    )
    deliver(Deduplication, [hit(), hit(logged="oui"), null_params_hit])
    deliver(Deduplication, [null_params_hit, empty_params_hit])
    job = deliver(Deduplication, [hit(), empty_params_hit, null_params_hit])
    assert rows_of(job.result(), "event_date") == [("20240407",), ("?",), ("?",)]
    assert len(job.result().inputFiles()) == 2


def test_hits_with_null_fields_have_stable_ids_and_are_deduplicated(spark, tmp_path):
    rows = [
        hit(columns={column: None})
        for column in ("event_date", "user_pseudo_id", "event_name", "event_params")
    ]
    rows += [
        hit(columns={"event_params": [None, {"key": None, "value": None}]}),
        hit(at=7200),
    ]
    null_timestamp_hit = hit(columns={"event_timestamp": None})
    job = Deduplication(spark, str(tmp_path))
    for batch_id, batch in enumerate(
        [[], rows[::2] * 2, [], [null_timestamp_hit] * 2, rows * 2]
    ):
        job.process(create_df(spark, batch), batch_id)
    assert rows_of(job.result(), "hit_id") == rows_of(
        with_hit_id(to_stored_hits(create_df(spark, [*rows, null_timestamp_hit]))),
        "hit_id",
    )


def test_start_fails_when_tables_exist_without_checkpoint(spark, tmp_path, deliver):
    Deduplication(spark, str(tmp_path / "job")).process(create_df(spark, [hit()]), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        deliver(Deduplication, [hit(at=1)])


def test_session_counts_hits_received_before_qualifying_and_uses_earliest_start(
    deliver, deliver_with_a_stop
):
    assert deliver(StartSessions, [hit(at=9), hit(at=9)]).result().count() == 0
    job = deliver_with_a_stop(
        StartSessions, [hit("session_start", 5, url="/b"), hit(at=7)], "sessions"
    )
    assert rows_of(job.result(), "entry_page", "page_views") == [("/b", 3)]
    job = deliver(StartSessions, [hit("session_start", 1, url="/c")])
    assert rows_of(job.result(), "entry_page", "page_views") == [("/c", 3)]


def test_late_tracking_code_drops_group_below_threshold_without_rewriting_other_days(
    deliver, deliver_with_a_stop
):
    previous_day = DAY - timedelta(days=1)
    job = deliver(
        TrackedFunnel, make_group_hits(2) + make_group_hits(3, day=previous_day)
    )
    assert rows_of(job.result(), "event_date", "total_sessions") == [
        (previous_day, 3),
        (DAY, 2),
    ]
    original_files = job.report.table.read([previous_day]).inputFiles()
    job = deliver_with_a_stop(
        TrackedFunnel, [tracking("earlier", 0, visitor="v1")], "report"
    )
    assert rows_of(job.result(), "event_date", "total_sessions") == [(previous_day, 3)]
    assert job.report.table.read([previous_day]).inputFiles() == original_files


def test_live_windows_count_distinct_visitors_and_store_late_hits_separately(
    deliver, deliver_with_a_stop
):
    def make_delayed_hit(delay_seconds, visitor):
        return hit(
            visitor=visitor,
            columns={
                "received_at": EPOCH + timedelta(microseconds=micros(delay_seconds))
            },
        )

    deliver(LiveTraffic, [hit(), hit(visitor=None)])
    job = deliver_with_a_stop(
        LiveTraffic,
        [
            hit(at=600),
            make_delayed_hit(3600, "w"),
            make_delayed_hit(3600.000001, "late"),
        ],
        "late_hits",
    )
    expected = [
        (micros(-1200), 3, 2),
        (micros(-600), 4, 2),
        (micros(0), 4, 2),
        (micros(600), 1, 1),
    ]
    assert rows_of(job.result(), "window_start", "hits", "visitors") == expected
    assert rows_of(job.late_hits.table.read(), "user_pseudo_id") == [("late",)]


def test_purchase_is_attributed_to_late_arriving_touch_across_midnight(
    deliver, deliver_with_a_stop
):
    job = deliver(
        PurchaseLastTouch, [purchase(MIDNIGHT + 800), purchase(MIDNIGHT + 801, "T2")]
    )
    assert rows_of(job.result(), "transaction_id", "id_tracking") == [
        ("T1", None),
        ("T2", None),
    ]
    job = deliver_with_a_stop(
        PurchaseLastTouch, [tracking(code, MIDNIGHT - 1000) for code in "ab"], "rows"
    )
    assert rows_of(job.result(), "transaction_id", "id_tracking") == [
        ("T1", "b"),
        ("T2", None),
    ]


def test_late_purchase_retracts_abandoned_tunnel(deliver):
    abandoned_at = MIDNIGHT - 100
    job = deliver(
        AbandonedTunnels,
        [hit(at=abandoned_at, visitor=visitor, type_page="tunnel") for visitor in "vw"],
    )
    assert (
        job.due(micros(abandoned_at + 1800)).count(),
        job.due(micros(abandoned_at + 1801)).count(),
    ) == (0, 2)
    job = deliver(
        AbandonedTunnels,
        [purchase(abandoned_at + 1800), purchase(abandoned_at + 1801, visitor="w")],
    )
    assert rows_of(job.result()) == [("w-1", micros(abandoned_at), "tunnel")]


def test_late_hit_merges_two_visits_across_midnight(deliver, deliver_with_a_stop):
    columns = ["start_time", "end_time", "hits", "session_keys"]
    before_midnight = MIDNIGHT - 1900
    after_midnight = MIDNIGHT + 1700
    job = deliver(
        InactivityVisits,
        [
            hit(at=before_midnight),
            hit(at=after_midnight),
            hit(at=after_midnight, session=2),
        ],
    )
    assert rows_of(job.result(), *columns) == [
        (micros(before_midnight),) * 2 + (1, 1),
        (micros(after_midnight),) * 2 + (2, 2),
    ]
    job = deliver_with_a_stop(
        InactivityVisits, [hit(at=MIDNIGHT - 100, session=None)], "visits"
    )
    assert rows_of(job.result(), *columns) == [
        (micros(before_midnight), micros(after_midnight), 4, 2)
    ]


def count_written_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows
        for path in list_files(directory)
        if path.suffix == ".parquet"
    )


@pytest.mark.parametrize(
    "job_type",
    [
        Deduplication,
        StartSessions,
        TrackedFunnel,
        LiveTraffic,
        PurchaseLastTouch,
        AbandonedTunnels,
        InactivityVisits,
    ],
)
def test_single_hit_batch_writes_few_rows_to_large_partition(spark, tmp_path, job_type):
    initial_hits = [
        row
        for page in range(100)
        for row in make_group_hits(
            10, 5, f"p{page}v", url=f"/{page}", type_page="tunnel"
        )
    ]
    job = job_type(spark, str(tmp_path))
    job.process(create_df(spark, initial_hits), 0)
    initial_row_count = count_written_rows(tmp_path)
    job.process(create_df(spark, [purchase(9, visitor="p0v9")]), 1)
    assert (
        initial_row_count >= 1000
        and 0 < count_written_rows(tmp_path) - initial_row_count <= 6
    )


def test_compaction_merges_small_batch_files_without_rewriting_partition(
    spark, tmp_path
):
    log = VersionedLog(
        spark,
        str(tmp_path),
        build_schema(key=INTEGER, value=INTEGER, day=INTEGER),
        "day",
        ["key"],
    )
    log.upsert(
        spark.range(20_000).selectExpr("id AS key", "0L AS value", "1L AS day"), 0
    )
    initial_files = set(log.table.read().inputFiles())
    for batch_id in range(1, 71):
        log.upsert(
            spark.sql(
                f"SELECT {batch_id % 7}L AS key, {batch_id}L AS value, 1L AS day"
            ),
            batch_id,
        )
        log.tidy()
    final_files = set(log.table.read().inputFiles())
    assert (
        initial_files < final_files
        and len(final_files) < 32
        and count_written_rows(tmp_path) < 20_000 + 2 * 70
    )
    assert rows_of(log.current().filter("value > 0"), "value") == [
        (batch_id,) for batch_id in range(64, 71)
    ]


def test_small_key_lookup_pushes_range_filters_down_to_parquet(spark, tmp_path):
    log = KeyedLog(
        spark, str(tmp_path), build_schema(key=INTEGER, day=INTEGER), "day", ["key"]
    )
    log.add(spark.range(20_000).selectExpr("id AS key", "1L AS day"), 0)
    small_batch, large_batch = (
        log.add(spark.range(num_keys).selectExpr("id AS key", "1L AS day"), num_keys)
        for num_keys in (3, 500)
    )
    assert log.near(small_batch).count() == 9 and "PushedFilters: [Or(" in final_plan(
        log.near(small_batch)
    )
    assert log.of_keys(large_batch).count() == 1003
