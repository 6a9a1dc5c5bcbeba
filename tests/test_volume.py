"""Tests for shuffle volume, sorts, broadcasts and per-task data size. All hits are synthetic."""

import re
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from entrylens import Settings
from entrylens.catalog import named_queries
from entrylens.operators.duplicates import deduplicate_new_hits, with_hit_id
from entrylens.operators.network import STEPS_PER_PASS, prepared_network
from entrylens.operators.propagation import solve_linear
from entrylens.plans import daily
from entrylens.plans.late_hits import import_hits, merge_hits
from entrylens.plans.privacy import erase_visitors
from entrylens.plans.report_table import open_report_folder
from entrylens.plans.visitors import visitor_table
from entrylens.runtime import OPEN_FILES_PER_TASK
from entrylens.sources.export import Export, to_stored_hits, write_shards
from entrylens.sources.schemas import (
    ERASURE_REQUEST_SCHEMA,
    FEED_LINE_SCHEMA,
    FUNNEL_PROFILE_SCHEMA,
    TRACKING_CODE_SCHEMA,
)
from entrylens.streaming.intake import Deduplication
from entrylens.streaming.intervals import LiveTraffic, PurchaseLastTouch
from entrylens.streaming.replay import replay
from entrylens.streaming.sessions import StartSessions, TrackedFunnel
from entrylens.streaming.visits import InactivityVisits
from tests.builders import (
    DAY,
    make_group_hits,
    feed_lines,
    create_df,
    hit,
    payload,
    purchase,
    tracking,
    write,
)
from tests.checking import Site, assert_same_rows, measured, rows_of

HITS, FILLER_BYTES = 1000, 4000


def generate_large_hits():
    """Generate one hit per visitor, each padded with a random, hard-to-compress event parameter."""
    return [
        hit(visitor=f"v{n}", filler=Random(n).randbytes(FILLER_BYTES // 2).hex())
        for n in range(HITS)
    ]


@pytest.fixture(autouse=True)
def untuned_session(set_conf):
    """Apply Spark's default file settings to simulate a user-created session."""
    set_conf("spark.sql.maxConcurrentOutputFileWriters", "0")
    set_conf("spark.sql.files.maxPartitionBytes", "128m")


@pytest.fixture(params=["roomy sieve", "full sieve"])
def shuffle_allowance(request, monkeypatch, set_conf):
    """Return the shuffle budget in bytes for a job over `generate_large_hits`.

    A saturated Bloom filter (all bits set) increases the shuffle but does not change the results.
    """
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    if request.param == "roomy sieve":
        return HITS * FILLER_BYTES / 4
    monkeypatch.setattr("entrylens.operators.sieve.WORDS", 1)
    return HITS * FILLER_BYTES * 2


def test_deduplication_shuffles_only_candidate_duplicates(
    spark, tmp_path, shuffle_allowance
):
    job = Deduplication(spark, str(tmp_path / "job"))
    rows = generate_large_hits()
    job.process(create_df(spark, rows[:10]), 0)
    late_duplicate = rows[20] | {
        "received_at": rows[20]["received_at"] + timedelta(hours=1),
        "user_id": "later",
    }
    with measured(spark, tmp_path) as metrics:
        job.process(create_df(spark, [late_duplicate, *rows, hit(visitor="v0")]), 1)
    expected = sorted(
        (row["user_pseudo_id"], None) for row in [*rows, hit(visitor="v0")]
    )
    assert rows_of(job.result(), "user_pseudo_id", "user_id") == expected
    assert metrics.shuffled_bytes < shuffle_allowance


def test_deduplication_scans_first_batch_three_times_and_later_batches_four_times(
    spark, tmp_path
):
    job = Deduplication(spark, str(tmp_path / "job"))
    for batch_id, (day, max_scans) in enumerate(
        [(DAY - timedelta(days=1), 3), (DAY, 4)]
    ):
        batch_dir = tmp_path / str(batch_id)
        rows = [hit(visitor=f"v{n}", day=day) for n in [0, *range(HITS)]]
        batch_df = spark.read.parquet(write(batch_dir / "batch.parquet", rows))
        with measured(spark, batch_dir) as metrics:
            job.process(batch_df, batch_id)
        assert HITS < metrics.rows_scanned < (max_scans + 0.1) * HITS
    assert job.result().count() == 2 * HITS


def test_hit_ids_are_computed_after_bloom_filter_split(spark, tmp_path):
    batch_df = spark.read.parquet(
        write(tmp_path / "batch.parquet", make_group_hits(2) * 2)
    )
    new_df = deduplicate_new_hits(
        batch_df, with_hit_id(create_df(spark, [])), prefer="received_at"
    )
    plan = new_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("sha2(")
        == len(re.findall(r"sha2\(.*\n.*Join Left(?:Semi|Anti)", plan))
        == 2
    )


def test_erasure_shuffles_only_candidate_hits(spark, tmp_path, shuffle_allowance):
    hits_table = import_hits(
        create_df(spark, [*generate_large_hits(), hit(visitor=None)]),
        str(tmp_path / "hits"),
    )
    derived_tables = visitor_table(
        spark, str(tmp_path / "visitors")
    ), open_report_folder(spark, str(tmp_path / "report"))
    requests_df = create_df(
        spark,
        [{"user_pseudo_id": f"v{n}"} for n in range(HITS - 10, 2 * HITS)],
        "user_pseudo_id string",
    )
    with measured(spark, tmp_path) as metrics:
        erase_visitors(requests_df, hits_table, *derived_tables)
    assert rows_of(hits_table.read(), "user_pseudo_id") == [
        (None,),
        *sorted((f"v{n}",) for n in range(HITS - 10)),
    ]
    assert metrics.shuffled_bytes < shuffle_allowance


def test_erasure_rescans_only_files_with_bloom_filter_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("entrylens.operators.sieve.WORDS", 1)
    hits_table = import_hits(
        create_df(spark, [hit(visitor=f"v{n}") for n in range(HITS)]),
        str(tmp_path / "100% of hits"),
    )
    retained_hits = [hit(visitor=visitor) for visitor in (None, "", "v1 ", "v1 ")] + [
        hit(day=DAY - timedelta(days=1))
    ]
    hits_table.append(to_stored_hits(create_df(spark, retained_hits)))
    derived_tables = visitor_table(
        spark, str(tmp_path / "visitors")
    ), open_report_folder(spark, str(tmp_path / "report"))
    requests_df = create_df(
        spark,
        [{"user_pseudo_id": f"v{n}"} for n in range(HITS)] + [{}],
        ERASURE_REQUEST_SCHEMA,
    )
    with measured(spark, tmp_path) as metrics:
        erase_visitors(requests_df, hits_table, *derived_tables)
    assert rows_of(hits_table.read(), "user_pseudo_id") == rows_of(
        create_df(spark, retained_hits), "user_pseudo_id"
    )
    assert (
        HITS
        < metrics.of_plans(r"WriteFiles\nInput .*event_params").rows_scanned
        < 2.1 * HITS
    )


def test_erasure_summary_scans_only_hits_with_invalid_dates(spark, tmp_path):
    rows = [hit(visitor="kept")] * HITS + [
        hit(visitor=None),
        hit(),
        hit(),
        hit(day=DAY - timedelta(days=1)),
    ]
    rows += [
        hit(visitor=visitor, columns={"event_date": raw_date})
        for visitor in ("v", None)
        for raw_date in (None, "", "invalid")
    ]
    write(tmp_path / "web_hits.parquet", rows)
    requests = [{"user_pseudo_id": visitor} for visitor in ("v", "v", None)]
    write(tmp_path / "erasure_requests.parquet", requests, ERASURE_REQUEST_SCHEMA)
    with measured(spark, tmp_path) as metrics:
        summary_df = named_queries()["erase_visitors"](spark, str(tmp_path))
        actual = rows_of(summary_df, "event_date", "erased_hits", "hits")
    assert actual == [
        (None, 1, 1),
        ("", 1, 1),
        ("20240406", 1, 0),
        ("20240407", 2, HITS + 1),
        ("invalid", 1, 1),
    ]
    assert 0 < metrics.of_plans(r"erased_hits|BatchScan").rows_scanned < HITS / 10
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_merge_does_not_shuffle_event_params_of_stored_hits(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = generate_large_hits()
    hits_table = import_hits(create_df(spark, rows[5:]), str(tmp_path / "hits"))
    with measured(spark, tmp_path) as metrics:
        load = merge_hits(hits_table, create_df(spark, rows[:10] * 2))
    assert rows_of(hits_table.read_load(load), "user_pseudo_id") == [
        (f"v{n}",) for n in range(5)
    ]
    assert metrics.shuffled_bytes < HITS * FILLER_BYTES / 4


def test_missing_ids_of_existing_hits_are_computed_after_bloom_filter(spark, tmp_path):
    rows = [
        hit(),
        hit(visitor=None),
        hit(columns={"event_params": None}),
        hit(columns={"event_params": []}),
    ]
    existing_df = spark.read.parquet(write(tmp_path / "known.parquet", rows[:3] * 2))
    new_df = deduplicate_new_hits(
        spark.read.parquet(write(tmp_path / "late.parquet", rows * 2)),
        existing_df,
        prefer="received_at",
    )
    assert rows_of(new_df, "event_params") == [([],)]
    plan = new_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("sha2(")
        == len(re.findall(r"sha2\(.*\n.*Join Left(?:Semi|Anti)", plan))
        == 3
    )


def test_restatement_detects_heavy_visitors_once_across_stored_and_late_hits(
    spark, tmp_path, monkeypatch
):
    # v0 already exceeds the heavy-visitor threshold, v1 exceeds it with late hits, and v2 only with redelivered hits.
    monkeypatch.setattr("entrylens.operators.heavy_visitors.MAX_ORDINARY_HITS", 4)
    stored_hits = (
        make_group_hits(10, 3)
        + [hit(at=9, visitor="v0"), hit(visitor=None), hit(columns={"event_date": "?"})]
        * 5
    )
    late_hits = [
        hit(at=1, visitor="v1", url="/late"),
        hit(at=9, visitor="v1"),
        *[hit(at=2, visitor="v2")] * 5,
    ]
    write(tmp_path / "web_hits.parquet", stored_hits)
    write(
        tmp_path / "hit_feed.parquet",
        feed_lines([*map(payload, late_hits), None]),
        FEED_LINE_SCHEMA,
    )
    with measured(spark, tmp_path) as metrics:
        changes_df = named_queries()["restate_funnel_after_late_hits"](
            spark, str(tmp_path)
        )
    assert rows_of(changes_df, "change_type") == [("update",)]
    assert_same_rows(changes_df, Site(str(tmp_path)).expected("report_changes"))
    detection_metrics = metrics.of_plans(r"true AS is_heavy")
    assert len(detection_metrics.plans) == 1 and detection_metrics.rows_scanned >= len(
        stored_hits
    ) + len(late_hits)


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedupe_hits",
        "shard_hits_and_scan_range",
        "restate_funnel_after_late_hits",
        "stream_abandoned_tunnels",
        "expire_hit_shards",
        "run_analyses_on_shards",
        "stream_live_traffic",
        "stream_purchase_last_touch",
        "stream_inactivity_visits",
        "stream_session_upsert",
    ],
)
def test_nested_hits_are_written_without_sorting(spark, tmp_path, name):
    rows = make_group_hits(2, day=DAY - timedelta(days=8)) + make_group_hits(2)
    write(
        tmp_path / "web_hits.parquet",
        [row | {"received_at": rows[-1]["received_at"]} for row in rows],
    )
    write(tmp_path / "hit_feed.parquet", feed_lines([payload(hit())]), FEED_LINE_SCHEMA)
    write(tmp_path / "tracking_codes.parquet", [], TRACKING_CODE_SCHEMA)
    with measured(spark, tmp_path) as metrics:
        named_queries()[name](spark, str(tmp_path)).collect()
    assert metrics.planned(r"WriteFiles\nInput .*event_params") and not metrics.planned(
        r"\[(shard|delivery)#\d+ ASC"
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_task_writes_all_partitions_when_days_exceed_open_file_limit(spark, tmp_path):
    days = [DAY - timedelta(days=offset) for offset in range(OPEN_FILES_PER_TASK + 3)]
    write_shards(
        create_df(spark, [hit(day=day) for day in days * 2]).coalesce(1),
        str(tmp_path / "shards"),
    )
    shards = Export(spark, str(tmp_path / "shards"))
    assert shards.days() == sorted(days)
    assert rows_of(shards.read(), "event_date") == sorted(
        (f"{day:%Y%m%d}",) for day in days * 2
    )


def test_tracked_funnel_shuffles_new_partial_aggregates_three_times(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = TrackedFunnel(spark, str(tmp_path / "job"))
    with measured(spark, tmp_path) as metrics:
        job.update_sessions(
            create_df(
                spark,
                make_group_hits(1)
                + [hit(at=3 + n, visitor="v0") for n in range(1, HITS)],
            ),
            0,
        )
    assert rows_of(
        job.sessions.current(),
        "page_views",
        "unique_page_views",
        "pages_before_purchase",
    ) == [(HITS, 1, 1)]
    assert metrics.shuffled_rows < 3.1 * HITS


def test_large_graph_iterations_do_not_broadcast_state_or_shuffle_edges(
    spark, tmp_path
):
    num_nodes, degree = 12_000, 10
    nodes_df = spark.range(num_nodes).selectExpr("id AS node", "1D AS base")
    edges_df = spark.range(num_nodes * degree).selectExpr(
        f"id div {degree} AS source", f"id % {num_nodes} AS target", ".05D weight"
    )
    with measured(spark, tmp_path) as metrics:
        solution_df = solve_linear(nodes_df, edges_df, tolerance=1e-6)
    assert [value for _, value in rows_of(solution_df)] == pytest.approx(
        [2] * num_nodes
    )
    iteration_metrics = metrics.of_plans("change_0")
    assert not iteration_metrics.planned("BroadcastExchange")
    assert (
        0
        < iteration_metrics.shuffled_rows
        < len(iteration_metrics.plans) * STEPS_PER_PASS * num_nodes * degree / 2
    )


def test_edge_indexing_does_not_broadcast_node_names(spark, tmp_path):
    nodes_df = spark.range(50).selectExpr("string(id) AS node", "1D AS base")
    edges_df = spark.range(100).selectExpr(
        "string(id div 2) AS source", "string(id % 50) AS target", "0.1D AS weight"
    )
    passthrough_columns = {"base": F.col("base"), "weight": F.col("weight")}
    with measured(spark, tmp_path) as metrics, prepared_network(
        nodes_df, edges_df, **passthrough_columns
    ) as network:
        assert network.links.count() == 150
    indexing_metrics = metrics.of_plans(r"\bsource#")
    assert indexing_metrics.plans and not indexing_metrics.planned("BroadcastExchange")


@pytest.mark.parametrize(
    "name", ["funnel_per_settings", "session_facts", "visitor_cohorts"]
)
def test_session_sort_input_per_task_does_not_grow_with_file_count(
    spark, tmp_path, set_conf, name
):
    # Each file has a 10 MiB open cost, and by default Spark packs files into input partitions of up to 128 MiB.
    set_conf("spark.sql.files.openCostInBytes", "10m")
    set_conf("spark.sql.files.minPartitionNum", "1")
    for file_id in range(8):
        write(
            tmp_path / "web_hits.parquet" / f"{file_id}.parquet",
            make_group_hits(10, label=f"f{file_id}v"),
        )
    profile = dict(
        zip(
            FUNNEL_PROFILE_SCHEMA.names,
            ["all", ["internet"], ["fibre"], [], "purchase", True, "type_page", 1],
        )
    )
    write(tmp_path / "funnel_settings.parquet", [profile], FUNNEL_PROFILE_SCHEMA)
    with measured(spark, tmp_path) as metrics:
        assert named_queries()[name](spark, str(tmp_path)).collect()
    assert (
        0
        < metrics.of_plans("event_params").most_rows_scanned
        <= 2 * len(make_group_hits(10))
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_funnels_are_cached_across_reports_by_date_range_and_settings(spark, tmp_path):
    source_path = write(tmp_path / "hits.parquet", make_group_hits(2))
    cache = daily.FunnelCache()

    def append_and_read_report(report_name, min_sessions=2, end_date=DAY):
        settings = Settings(
            start_min_sessions=min_sessions, tracked_min_sessions=min_sessions
        )
        daily.append_funnels(
            spark,
            source_path,
            str(tmp_path / report_name),
            last=end_date,
            settings=settings,
            computed=cache,
        )
        return rows_of(open_report_folder(spark, str(tmp_path / report_name)).read())

    rows = append_and_read_report("first")
    with measured(spark, tmp_path) as metrics:
        assert append_and_read_report("second") == rows and len(rows) == 2
    assert not metrics.planned("ReadSchema.*event_params")
    assert (
        append_and_read_report("stricter", min_sessions=3)
        == append_and_read_report("earlier", end_date=DAY - timedelta(days=1))
        == []
    )


def test_imported_and_merged_hits_are_compressed(spark, tmp_path):
    rows = generate_large_hits()
    with measured(spark, tmp_path) as metrics:
        hits_table = import_hits(
            create_df(spark, rows[: HITS // 2]), str(tmp_path / "hits")
        )
        merge_hits(hits_table, create_df(spark, rows))
    assert rows_of(Export(spark, hits_table.path).read()) == rows_of(
        create_df(spark, rows)
    )
    assert 0 < metrics.written_bytes < 0.7 * HITS * FILLER_BYTES


def test_daily_shards_are_compressed(spark, tmp_path):
    raw_df = create_df(spark, generate_large_hits())
    with measured(spark, tmp_path) as metrics:
        write_shards(raw_df, str(tmp_path / "shards"))
    assert rows_of(Export(spark, str(tmp_path / "shards")).read()) == rows_of(raw_df)
    assert 0 < metrics.written_bytes < 0.7 * HITS * FILLER_BYTES


def test_replay_input_files_are_compressed(spark, tmp_path):
    with measured(spark, tmp_path) as metrics:
        job = replay(LiveTraffic, create_df(spark, generate_large_hits()))
    assert rows_of(job.result(), "hits", "visitors") == [(HITS, HITS)] * 3
    assert 0 < metrics.written_bytes < 0.7 * HITS * FILLER_BYTES


def test_live_traffic_does_not_shuffle_visitors_once_per_window(spark, tmp_path):
    job = LiveTraffic(spark, str(tmp_path / "job"))
    rows = [hit(visitor=f"v{n}") for n in range(HITS)]
    with measured(spark, tmp_path) as metrics:
        job.process(
            create_df(spark, [*rows, hit(at=600, visitor="v0"), hit(visitor=None)]), 0
        )
    assert rows_of(job.result(), "hits", "visitors") == [
        (1, 1),
        (HITS + 1, HITS),
        *[(HITS + 2, HITS)] * 2,
    ]
    assert metrics.shuffled_rows < 3.5 * HITS


def test_touches_are_sorted_only_for_sessions_with_purchases(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = PurchaseLastTouch(spark, str(tmp_path / "job"))
    touches = [tracking(f"c{n}", at=n % 10, visitor=f"v{n // 10}") for n in range(HITS)]
    with measured(spark, tmp_path) as metrics:
        job.process(create_df(spark, [*touches, purchase(5, visitor="v0")]), 0)
    job.process(create_df(spark, [purchase(60, visitor="v1")]), 1)
    assert rows_of(job.result(), "session_key", "id_tracking") == [
        ("v0-1", "c5"),
        ("v1-1", "c19"),
    ]
    assert metrics.shuffled_rows < 4 * HITS


def test_only_returning_visitors_are_compared_with_stored_visits(spark, tmp_path):
    job = InactivityVisits(spark, str(tmp_path / "job"))
    job.process(create_df(spark, [hit(visitor="v0")]), 0)
    with measured(spark, tmp_path) as metrics:
        job.process(
            create_df(spark, [hit(at=60, visitor=f"v{n}") for n in range(HITS)]), 1
        )
    assert rows_of(job.result(), "user_pseudo_id", "hits") == sorted(
        (f"v{n}", 1 if n else 2) for n in range(HITS)
    )
    assert 0 < metrics.of_plans(r"\bold#").shuffled_rows < 3.5 * HITS


def test_visits_are_correct_with_saturated_bloom_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("entrylens.operators.sieve.WORDS", 1)
    job = InactivityVisits(spark, str(tmp_path / "job"))
    for batch_id, visitor_ids in enumerate([range(600), range(300, 900)]):
        job.process(
            create_df(spark, [hit(at=batch_id, visitor=f"v{n}") for n in visitor_ids]),
            batch_id,
        )
    expected = sorted((f"v{n}", 2 if 300 <= n < 600 else 1) for n in range(900))
    assert rows_of(job.result(), "user_pseudo_id", "hits") == expected


def test_upsert_does_not_shuffle_unchanged_session_summaries(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = StartSessions(spark, str(tmp_path / "job"))
    initial_urls = {
        f"v{n}": "/?" + Random(n).randbytes(FILLER_BYTES // 2).hex()
        for n in range(HITS)
    }
    late_urls = {"v0": "/earlier"} | {f"w{n}": "/new" for n in range(HITS)}
    job.process(
        create_df(
            spark,
            [
                hit("session_start", 5, visitor=visitor, url=url)
                for visitor, url in initial_urls.items()
            ],
        ),
        0,
    )
    with measured(spark, tmp_path) as metrics:
        job.process(
            create_df(
                spark,
                [
                    hit("session_start", visitor=visitor, url=url)
                    for visitor, url in late_urls.items()
                ],
            ),
            1,
        )
    expected = sorted(
        (f"{visitor}-1", url) for visitor, url in (initial_urls | late_urls).items()
    )
    assert rows_of(job.result(), "session_key", "entry_url") == expected
    assert metrics.shuffled_bytes < HITS * FILLER_BYTES / 4


def test_sessions_are_correct_with_saturated_bloom_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("entrylens.operators.sieve.WORDS", 1)
    job = StartSessions(spark, str(tmp_path / "job"))
    for batch_id, visitor_ids in enumerate([range(600), range(300, 900)]):
        rows = [
            hit(event_name, visitor=f"v{n}")
            for n in visitor_ids
            for event_name in ("session_start", "page_view")
        ]
        job.process(create_df(spark, rows), batch_id)
    expected = sorted((f"v{n}-1", 2 if 300 <= n < 600 else 1) for n in range(900))
    assert rows_of(job.result(), "session_key", "page_views") == expected
