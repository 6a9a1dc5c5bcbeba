from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from entrylens.functions.ratios import rounded_ratio
from entrylens.functions.times import (
    MICROS_PER_DAY,
    day_before,
    day_suffix,
    epoch_day,
    parse_day,
    utc_micros,
)
from entrylens.functions.urls import extract_query_param, without_query
from tests.builders import create_df
from tests.checking import rows_of


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_df(spark, [{"x": value} for value in inputs], f"x {data_type}")
    return dict(rows_of(df.select("x", column_fn(F.col("x")).alias("y"))))


def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark):
    invalid_dates = [
        "20230229",
        "2024-02-29",
        "2024229",
        "202402290",
        " 20240229",
        "20240229\n",
        "+2024229",
        "00000101",
    ]
    invalid_dates += ["", None]
    assert evaluate(spark, parse_day, ["20240229", *invalid_dates]) == {
        "20240229": date(2024, 2, 29)
    } | dict.fromkeys(invalid_dates)


def test_report_date_is_day_before_run_date():
    assert day_suffix(day_before(date(2024, 3, 1))) == "20240229"


def test_utc_micros_ignores_dst_gap_in_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Europe/Paris")
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    assert evaluate(spark, utc_micros, [timestamp], "timestamp_ntz") == {
        timestamp: 1_711_852_200_000_001
    }


def test_epoch_day_floors_negative_timestamps(spark):
    expected = {
        -MICROS_PER_DAY - 1: -2,
        -1: -1,
        0: 0,
        MICROS_PER_DAY - 1: 0,
        MICROS_PER_DAY: 1,
    }
    assert evaluate(spark, epoch_day, expected, "bigint") == expected


def test_without_query_truncates_at_first_question_mark(spark):
    expected = {"p?x=1?y": "p", "p": "p", "?x=1": "", "p#a?b": "p#a", None: None}
    assert evaluate(spark, without_query, expected) == expected


def test_extract_query_param_returns_raw_value(spark):
    expected = {
        "p?a=1&tag=x%20y&tag=z": "x%20y",
        "p?tag=&tag=z": "",
        "p?tag=a?b=c#d": "a?b=c",
        "p?xtag=1&Tag=2&tag": None,
        "p#top?tag=1": None,
        "p&tag=1": None,
        None: None,
    }
    assert (
        evaluate(spark, lambda url: extract_query_param(url, "tag"), expected)
        == expected
    )


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    pairs = [{"a": a, "b": b} for a in range(0, 420) for b in (3, 8, 40, 200)]
    input_df = create_df(spark, [*pairs, {"a": 1, "b": 0}], "a bigint, b bigint")
    for a, b, ratio in rows_of(
        input_df.withColumn("ratio", rounded_ratio(F.col("a"), F.col("b")))
    ):
        assert ratio == (
            float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if b
            else None
        )
