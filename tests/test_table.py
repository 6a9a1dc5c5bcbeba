from datetime import date

import pytest

from entrylens.sources.schemas import DATE, INTEGER, SchemaMismatchError, build_schema
from entrylens.sources.table import (
    Table,
    TableLayoutError,
    day_markers,
    unfinished_days,
)
from tests.builders import create_df, write
from tests.checking import Stopped, list_files, rows_of

SCHEMA = build_schema(day=DATE, number=INTEGER)
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
WEDNESDAY = date(2024, 4, 3)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "numbers"), SCHEMA, "day", single_files=True
    )


@pytest.fixture
def seen(spark, tmp_path):
    """Return a function that reads the table's rows as plain Parquet, as an external reader would."""
    return lambda: rows_of(
        spark.read.parquet(str(tmp_path / "numbers")), "day", "number"
    )


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


def test_replace_overwrites_only_given_partitions_and_retains_old_files(
    open_table, rows, seen
):
    table = open_table()
    table.append(rows((MONDAY, 1), (TUESDAY, 2)))
    original_filenames = {path.name for path in list_files(table.path)}
    assert table.superseded_folders() == []
    load = table.replace(
        [TUESDAY], table.read([TUESDAY]).selectExpr("number * 10 AS number", "day")
    )
    assert (load.row_count, load.written, rows_of(table.read_load(load))) == (
        1,
        ["2024-04-02"],
        [(TUESDAY, 20)],
    )
    assert seen() == [(MONDAY, 1), (TUESDAY, 20)]
    table.replace([MONDAY], rows())
    assert seen() == [(TUESDAY, 20)]
    assert original_filenames < {path.name for path in list_files(table.path)}
    assert table.superseded_folders() == [f"{table.path}/_replaced"]


def test_append_once_is_idempotent_and_append_is_not(open_table, rows, seen):
    for _ in range(2):
        open_table().append_once(rows((MONDAY, 1)), "job/first")
        open_table().append(rows((MONDAY, 2)), day_markers("other", [MONDAY, TUESDAY]))
    assert seen() == [(MONDAY, 1), (MONDAY, 2), (MONDAY, 2)]
    assert unfinished_days(open_table(), "other", [WEDNESDAY, TUESDAY]) == [WEDNESDAY]


def test_load_interrupted_before_commit_is_not_visible(
    open_table, rows, seen, stop_before_publishing
):
    open_table().append(rows((MONDAY, 1)))
    stop_before_publishing("numbers")
    with pytest.raises(Stopped):
        open_table().replace([MONDAY], rows((MONDAY, 2), (TUESDAY, 3)), ["job/second"])
    assert open_table().finished("job/second") is None and seen() == [(MONDAY, 1)]


@pytest.mark.parametrize("renames", range(1, 6))
def test_next_job_recovers_load_interrupted_at_any_rename(
    open_table, rows, seen, stop_after_renames, renames
):
    open_table().append(rows((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    stop_after_renames(renames)
    with pytest.raises(Stopped):
        open_table().replace(
            [MONDAY, WEDNESDAY],
            rows((MONDAY, 4), (TUESDAY, 5), (TUESDAY, 6)),
            ["job/second"],
        )
    assert [number for day, number in seen() if day == TUESDAY] in ([2], [2, 5, 6])
    assert [number for day, number in seen() if day == MONDAY] in ([1], [], [4])
    assert open_table().finished("job/second").row_count == 3
    assert seen() == [(MONDAY, 4), (TUESDAY, 2), (TUESDAY, 5), (TUESDAY, 6)]


def test_rejects_mismatched_schema_and_invalid_layout(
    spark, tmp_path, open_table, rows
):
    with pytest.raises(
        SchemaMismatchError, match="number is missing; extra is unexpected"
    ):
        open_table().append(rows().toDF("day", "extra"))
    unpartitioned_file = write(tmp_path / "plain" / "rows.parquet", [], SCHEMA)
    for path in (unpartitioned_file, str(tmp_path / "plain")):
        with pytest.raises(TableLayoutError):
            Table(spark, path, SCHEMA, "day")
