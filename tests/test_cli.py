import json
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from entrylens.catalog import named_queries
from entrylens.cli import main
from entrylens.sources.schemas import (
    ERASURE_REQUEST_SCHEMA,
    FEED_LINE_SCHEMA,
    REPORT_SCHEMA,
)
from tests.builders import (
    DAY,
    make_group_hits,
    feed_lines,
    create_df,
    hit,
    payload,
    report_row,
    make_session_hits,
    write,
)
from tests.checking import rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    (tmp_path / "settings.json").write_text(
        json.dumps({"start_min_sessions": 2, "tracked_min_sessions": 2})
    )
    write(tmp_path / "web_hits.parquet", make_group_hits(2))
    prefix = f"{tmp_path}/"
    return lambda command: main(
        [
            arg.replace("@", prefix)
            for arg in f"--settings @settings.json {command}".split()
        ]
    )


def test_list_prints_all_queries_without_starting_spark():
    command = [sys.executable, "-m", "entrylens", "list"]
    output = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    assert [line.partition(":")[0] for line in output.splitlines()] == list(
        named_queries()
    )


def test_load_and_compact_report(spark, tmp_path, run):
    create_df(spark, [report_row()], REPORT_SCHEMA).write.parquet(
        str(tmp_path / "report"), partitionBy="event_date"
    )
    assert run("shard --source @web_hits.parquet --target @shards") == 0
    assert (
        run(
            "nightly --source @shards --target @report --run-date 2024-04-08 --funnels start"
        )
        == 0
    )
    assert (
        run(
            "daily --funnel start --source @shards --target @report --run-date 2024-04-08"
        )
        == 0
    )
    assert (
        run(
            "reload --funnel tracked --source @shards --target @report --first 2024-04-07"
        )
        == 0
    )
    assert (
        run("compact-report --source @report --target @report --removed @removed") == 0
    )
    report_rows = rows_of(
        spark.read.parquet(str(tmp_path / "report")),
        "total_sessions",
        "id_tracking_page",
    )
    assert report_rows == [(2, None), (2, "/home")]
    assert spark.read.parquet(str(tmp_path / "removed")).count() == 1


def test_restate_report_after_late_hits(spark, tmp_path, run):
    write(
        tmp_path / "feed.parquet",
        feed_lines(
            [*map(payload, make_session_hits("late") + make_session_hits("v0")), ""]
        ),
        FEED_LINE_SCHEMA,
    )
    assert run("import-hits --source @web_hits.parquet --target @hits") == 0
    assert run("backfill --funnel start --source @hits --target @report") == 0
    assert (
        run("merge --source @feed.parquet --target @hits --quarantine @rejected") == 0
    )
    assert (
        run("restate --funnel start --source @hits --target @report --changes @changes")
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "report")), "total_sessions") == [
        (3,)
    ]
    assert (
        run("ingest --source @feed.parquet --target @only-feed --quarantine @rejected")
        == 0
    )
    assert run("visitors --source @only-feed --target @visitors --fold") == 0
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("visitors", "rejected")
    ] == [2, 1]


def test_query_and_stream_write_to_target_paths(spark, tmp_path, run):
    write(tmp_path / "landing" / "hits.parquet", [hit(), hit()])
    assert (
        main(
            [
                "query",
                "session_facts",
                "--source",
                str(tmp_path),
                "--target",
                str(tmp_path / "facts"),
            ]
        )
        == 0
    )
    assert (
        run("stream deduplication --source @landing --target @job --snapshot @kept")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "facts" / "session_facts")).count() == 2
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("job/hits", "kept")
    ] == [1, 1]


def test_queries_use_custom_keys_and_prune_shards_outside_date_range(
    spark, tmp_path, run
):
    settings = {
        "keys": {"page_location": "address"},
        "universes": ["books"],
        "dates": {"scan_last": "2024-04-07"},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    write(
        tmp_path / "shards/events_20240407/hits.parquet",
        make_group_hits(10, 2, address="/novels", univers_affichage="books"),
    )
    for suffix in ("20240404", "20240408", "invalid"):
        # Corrupted on purpose: reading this shard would fail.
        Path(write(tmp_path / f"shards/events_{suffix}/hits.parquet", [])).write_text(
            "not parquet"
        )
    command = "query top_entry_pages shard_hits_and_scan_range --source @ --hits @shards --target @results"
    assert [
        run(f"{command} --first 2024-04-05 --last 2024-04-07") for _ in range(2)
    ] == [0, 1]
    top_pages_df = spark.read.parquet(str(tmp_path / "results/top_entry_pages"))
    assert rows_of(top_pages_df.drop("lower_bound")) == [
        ("books", "fibre", 1, "/novels", 10, 2)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "results/shard_hits_and_scan_range")).count()
        == 4
    )


def test_erase_and_expire_print_obsolete_directories_without_deleting_them(
    tmp_path, run, capsys
):
    write(
        tmp_path / "requests.parquet",
        [{"user_pseudo_id": "v0"}],
        ERASURE_REQUEST_SCHEMA,
    )
    assert run("import-hits --source @web_hits.parquet --target @hits") == 0
    assert run("append --source @hits --target @report --funnels start") == 0
    assert (
        run(
            "erase --requests @requests.parquet --hits @hits --visitors @visitors --report @report"
        )
        == 0
    )
    assert (
        run(
            f"expire --source @hits --target @archives --run-date {DAY + timedelta(days=8)}"
        )
        == 0
    )
    obsolete_dirs = capsys.readouterr().out.split()
    assert obsolete_dirs == [
        f"{tmp_path}/hits/_replaced",
        f"{tmp_path}/hits/shard=20240407",
    ]
    assert all(Path(directory).exists() for directory in obsolete_dirs)


def test_invalid_data_returns_nonzero_exit_code(tmp_path, run, capsys):
    write(tmp_path / "bad.parquet", [hit(columns={"event_date": "2024-04-07"})])
    assert run("audit --source @bad.parquet --quarantine @quarantine") == 1
    assert json.loads(capsys.readouterr().out)["valid_date"] is False
    assert (
        run("compact-report --source @bad.parquet --target @report --removed @removed")
        == 1
    )
    assert run("nightly --source @nowhere --target @report") == 1
    assert run("nightly --source @web_hits.parquet --target @bad.parquet") == 1


@pytest.mark.parametrize(
    "line",
    [
        "--settings @missing.json list",
        "--settings @unknown.json list",
        "query unknown --source @",
    ],
)
def test_rejects_unknown_settings_and_queries(tmp_path, run, line):
    (tmp_path / "unknown.json").write_text(
        json.dumps({"dates": {"no_such_day": "2024-04-07"}})
    )
    with pytest.raises(SystemExit, match="2"):
        run(line)
