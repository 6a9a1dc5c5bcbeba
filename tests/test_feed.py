"""Feed validation and ingestion tests. All payloads are synthetic, and most are intentionally malformed."""

import pytest

from entrylens.plans.ingest import ingest_feed, line_quarantine, validate_feed
from entrylens.sources.feed import (
    accepted_hits,
    validate_lines,
    allow_duplicate_json_keys,
)
from entrylens.sources.schemas import HIT_PAYLOAD_SCHEMA
from tests.builders import entry, feed, create_df, hit, payload, purchase
from tests.checking import Stopped, rows_of


def line(date='"20240407"', time="17", name='"page_view"', more=""):
    return f'{{"event_date":{date},"event_timestamp":{time},"event_name":{name}{more}}}'


PAYLOADS_BY_VERDICT = {
    "ok": [
        f" {line()}\r\n",
        line(time='"000000000000000017"'),
        line(time="999999999999999999"),
        line(time="0"),
        line(time="0", more=',"x":{"event_timestamp":-0.5}'),
        line(date='"2024040\\u0037"', name='" "'),
        line(
            more=',"event_params":null,"user_properties":[1,null,"x"],"device":5,"unknown":{"deep":[1e999]}'
        ),
        line(more=',"event_name":"again","extra":{"a":1,"a":2}'),
    ],
    "not_json": [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        f"[{line()}]",
        line()[:-1],
        line().replace('"', "'"),
    ]
    + [line() + suffix for suffix in ("x", "}", "]", ",", ",1]", line(), f",{line()}")]
    + [line(more=","), line(time="017"), line(more=',"a":NaN'), line(name='"a\tb"')],
    "bad_date": ["{}", line().replace("event_date", "Event_Date")]
    + [
        line(date=date, time='"x"')
        for date in ("20240407", "null", '"20240230"', '"20240407 "', '["20240407"]')
    ],
    "bad_timestamp": [
        line(time=time, name='""')
        for time in (
            "null",
            "-1",
            "-0",
            "1.0",
            "1e3",
            "true",
            '""',
            '"17\\n"',
            '"+17"',
            '"１７"',
            "1" + "0" * 18,
            "[17]",
        )
    ],
    "no_name": [
        line(name=name, more=',"event_params":1') for name in ('""', "null", "7", "{}")
    ],
    "bad_bag": [
        line(more=f',"{field}":{value}')
        for field in ("event_params", "user_properties")
        for value in ("{}", '"[]"')
    ],
}


def test_reports_first_validation_error_per_line(spark):
    expected = {
        text: verdict
        for verdict, payloads in PAYLOADS_BY_VERDICT.items()
        for text in payloads
    }
    with allow_duplicate_json_keys(spark):
        assert (
            dict(rows_of(validate_lines(feed(spark, expected)), "payload", "verdict"))
            == expected
        )


def test_validation_accepts_duplicate_keys_and_restores_spark_conf(spark, tmp_path):
    validated_df = validate_feed(
        feed(spark, PAYLOADS_BY_VERDICT["ok"][-1:]), str(tmp_path / "quarantine")
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert rows_of(validated_df, "verdict") == [("ok",)]


def test_hit_round_trips_with_numeric_or_quoted_integers(spark):
    source_hit = purchase(
        session=4242,
        url='/déménagement?q="😀"',
        logged="oui",
        columns={"device": {"category": "tablet"}},
    )
    source_hit["event_params"] += [
        entry("value", 0.1),
        None,
        entry("type_page", None),
        entry("type_page", ""),
    ]
    timestamp = str(source_hit["event_timestamp"])
    quoted_payload = (
        payload(source_hit)
        .replace("4242", '"4242"')
        .replace(timestamp, f'"{timestamp}"')
    )
    parsed_df = accepted_hits(
        validate_lines(feed(spark, [payload(source_hit), quoted_payload]))
    ).select(*HIT_PAYLOAD_SCHEMA.names)
    assert (
        parsed_df.collect()
        == create_df(spark, [source_hit, source_hit])
        .select(*HIT_PAYLOAD_SCHEMA.names)
        .collect()
    )


def test_ingests_lines_exactly_once_across_interrupted_and_overlapping_runs(
    spark, tmp_path, stop_before_publishing
):
    payloads = [payload(hit()), payload(hit()), "cut {", None, payload(hit(at=1)), "{}"]
    target = str(tmp_path / "hits")
    quarantine = str(tmp_path / "quarantine")
    stop_before_publishing("hits")
    with pytest.raises(Stopped):
        ingest_feed(feed(spark, payloads[:3]), target, quarantine)
    ingest_feed(feed(spark, payloads[:4]), target, quarantine)
    hits_table = ingest_feed(
        feed(spark, payloads[1:], first_line=1), target, quarantine
    )
    assert rows_of(hits_table.read(), "line_id", "shard") == [
        (0, "20240407"),
        (1, "20240407"),
        (4, "20240407"),
    ]
    rejected_rows = rows_of(
        line_quarantine(spark, quarantine).read(), "line_id", "payload", "verdict"
    )
    assert rejected_rows == [
        (2, "cut {", "not_json"),
        (3, None, "not_json"),
        (5, "{}", "bad_date"),
    ]
