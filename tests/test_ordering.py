"""Tests that compare the sliced operators with reference loops over each key's rows."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from entrylens.operators import duplicates
from entrylens.operators.steps import step_times
from entrylens.operators.timeline import Timeline
from tests.builders import flat, create_df, hit, micros
from tests.checking import rows_of


@pytest.mark.parametrize(
    ("slice_width", "marks_heavy_keys"),
    [(1, False), (7, False), (1000, False), (7, True)],
)
def test_timeline_matches_reference_loop_for_any_slice_width(
    spark, slice_width, marks_heavy_keys
):
    rng, rows, expected = Random(slice_width), [], {}
    for key, size in {"hot": 300, "few": 5, "single": 1, None: 20}.items():
        sort_keys = sorted(
            {(rng.randrange(-40, 40), rng.randrange(4)) for _ in range(size)}
        )
        values = [
            rng.choice([None, rng.randrange(-9, 9 + index)])
            for index in range(len(sort_keys))
        ]
        running_sums = list(accumulate(value or 0 for value in values))
        for index, ((time, tiebreaker), value) in enumerate(zip(sort_keys, values)):
            rows.append(
                {"key": key, "time": time, "tie": tiebreaker or None, "value": value}
            )
            running_max = max(
                (x for x in values[: index + 1] if x is not None), default=None
            )
            neighbours = [None, *values][index], [*values, None][index + 1]
            expected[key, time, tiebreaker or None] = (
                *neighbours,
                running_sums[index],
                running_sums[-1],
                running_max,
            )
    rng.shuffle(rows)

    timeline = Timeline(["key"], ["time", "tie"], slice_width)
    flag_columns = (
        {"is_heavy": F.col("key").eqNullSafe("hot")} if marks_heavy_keys else {}
    )
    result_df = create_df(
        spark, rows, "key string, time bigint, tie int, value bigint"
    ).withColumns(flag_columns)
    result_df = timeline.with_neighbours(result_df, "value")
    result_df = timeline.with_running_sum(
        result_df, F.coalesce("value", F.lit(0)), "sum", total="total"
    )
    for tiebreakers in ([None, 1, 2, 3], [2]):
        output_filter = F.coalesce("tie", F.lit(0)).isin(
            [tiebreaker or 0 for tiebreaker in tiebreakers]
        )
        actual = rows_of(
            timeline.as_of(result_df, F.col("value"), "greatest", output_filter).drop(
                "is_heavy"
            )
        )
        assert {row[:3]: row[4:] for row in actual} == {
            key: row for key, row in expected.items() if key[2] in tiebreakers
        }


def test_step_times_match_reference_loop(spark):
    rng = Random(3)
    steps = "abcd"
    hits = []
    expected = {}
    for session in range(300):
        events = [
            (rng.randrange(12) * 20, "".join(rng.sample(steps, rng.randrange(3))))
            for _ in range(12)
        ]
        hits += [
            hit(at=offset, session=session, type_page=matched_steps)
            for offset, matched_steps in events
        ]
        times, step_offset = [], 0
        for step in steps:
            candidates = [
                offset
                for offset, matched_steps in events
                if step in matched_steps
                and step_offset is not None
                and offset >= step_offset
            ]
            step_offset = min(candidates, default=None)
            times.append(None if step_offset is None else micros(step_offset))
        if times[0] is not None:
            expected[f"v-{session}"] = times
    result_df = step_times(
        flat(spark, hits), [F.col("type_page").contains(step) for step in steps]
    )
    assert dict(rows_of(result_df, "session_key", "times")) == expected


def test_repeat_rows_expands_counts_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "COPIES_PER_BLOCK", 3)
    counts_df = create_df(
        spark, [{"copies": copies} for copies in (1, 3, 7)], "copies bigint"
    )
    expected = [
        (copies, copy_number)
        for copies in (1, 3, 7)
        for copy_number in range(1, copies + 1)
    ]
    assert rows_of(duplicates.repeat_rows(counts_df, "copies")) == expected
