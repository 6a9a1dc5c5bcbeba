"""Edge-case tests for each analysis, using small inputs with hand-computed expected results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from entrylens.catalog import named_queries
from entrylens.sources import schemas
from tests.builders import (
    DAY,
    make_group_hits,
    hit,
    purchase,
    report_row,
    tracking,
    write,
)
from tests.checking import rows_of

SCHEMAS = {
    "web_hits": schemas.HIT_SCHEMA,
    "funnel_report": schemas.REPORT_SCHEMA,
    "tracking_codes": schemas.TRACKING_CODE_SCHEMA,
    "funnel_settings": schemas.FUNNEL_PROFILE_SCHEMA,
}
ONE_MICROSECOND = 0.000001


def days_ago(days):
    return DAY - timedelta(days)


def device_columns(device, **columns):
    return {"device": {"category": device}, **columns}


def codes(*rows):
    return [dict(zip(schemas.TRACKING_CODE_SCHEMA.names, row)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, web_hits=(), **other_tables):
        for table, rows in {"web_hits": list(web_hits), **other_tables}.items():
            write(tmp_path / f"{table}.parquet", rows, SCHEMAS[table])
        return rows_of(named_queries()[name](spark, str(tmp_path)))

    return run_query


def test_attribution_window_covers_168_hours_up_to_purchase_inclusive(run):
    hits = [
        tracking("too early", -ONE_MICROSECOND, day=days_ago(7)),
        *[tracking("first", day=days_ago(7), session=None)] * 2,
        tracking("a"),
        tracking("b"),
        tracking("a", -5),
        tracking("too late", ONE_MICROSECOND),
        purchase(),
        purchase(visitor="untouched"),
    ]
    expected = [
        (None, 1, 1, 1.0),
        ("a", 0, 0, 0.5),
        ("b", 0, 1, 0.25),
        ("first", 1, 0, 0.25),
    ]
    assert run("multi_touch_attribution", hits) == expected


def test_robot_detection_requires_20_views_in_under_60_seconds(run):
    def make_views(visitor, last_offset):
        return [
            hit(at=offset, visitor=visitor, url=f"/p?{offset}")
            for offset in (*range(19), last_offset)
        ]

    hits = (
        make_views("fast", 60 - ONE_MICROSECOND)
        + make_views("slow", 60)
        + make_views("repeats", 18)
        + [hit(at=999, visitor="fast", url=None)]
    )
    assert run("robot_visitors", hits) == [("fast", DAY, 20, 21, 1)]


def test_robot_is_excluded_from_funnel_only_on_flagged_day(run):
    hits = (
        make_group_hits(11)
        + make_group_hits(10, day=days_ago(1))
        + [hit(at=offset, visitor="v0", session=None) for offset in range(20)]
    )
    assert [
        (row[1], row[8], row[11]) for row in run("funnel_without_robots", hits)
    ] == [(days_ago(1), 10, 1), (DAY, 10, 0)]


def test_session_repair_uses_latest_session_within_30_minutes_and_breaks_ties_by_max_id(
    run,
):
    sessionless_hits = [
        hit(at=offset, session=None)
        for offset in (-ONE_MICROSECOND, 0, 1800, 1800, 1800 + ONE_MICROSECOND)
    ]
    actual = run(
        "repair_missing_session_ids",
        [hit(session=10), hit(session=9), *sessionless_hits, hit(visitor=None)],
    )
    assert [row[-1] for row in actual] == [None, "v-9", "v-9", "v-9", None]


def test_repaired_hit_can_convert_session_or_remove_it_from_its_group(run):
    sessionless_hits = [
        purchase(9, visitor="a1", session=None),
        tracking("before", 0.5, visitor="b1", session=None),
    ]
    actual = run(
        "funnel_after_session_repair",
        make_group_hits(10, 1, "a", url="/a")
        + make_group_hits(10, 1, "b", url="/b")
        + sessionless_hits,
    )
    assert [(*row[:2], *row[9:11], *row[15:17]) for row in actual] == [
        ("tracked", "/a", 10, 10, 1, 2),
        ("tracked", "/b", 10, None, 1, None),
    ]


def test_orders_are_deduplicated_by_earliest_hit_then_highest_revenue(run):
    def make_order_hit(transaction_id, revenue, offset=0, **options):
        ecommerce = {"transaction_id": transaction_id, "purchase_revenue": revenue}
        return hit("purchase", offset, columns={"ecommerce": ecommerce}, **options)

    hits = [
        hit(url="/a"),
        make_order_hit("T", None),
        make_order_hit("T", 7.5),
        make_order_hit("T", 99.0, 1, visitor="w"),
    ]
    hits += [
        make_order_hit("U", None, visitor="w"),
        make_order_hit("", 5.0),
        make_order_hit("(not set)", 5.0),
        make_order_hit("V", 5.0, session=None),
    ]
    assert run("revenue_by_entry_page", hits) == [(None, 1, 0, 0.0), ("/a", 1, 2, 7.5)]


def test_channel_lookup_uses_effective_date_and_exact_code_match(run):
    conflicting_rows = [
        ("c", DAY, channel) for channel in ("social", "email", "email", None)
    ]
    tracking_codes = codes(
        ("c", days_ago(1), "sms"), *conflicting_rows, ("d", None, "sms")
    )
    hits = [tracking("c", day=days_ago(days)) for days in range(3)] + [
        purchase(1, type_page="tunnel")
    ]
    hits += [tracking("C", session=2), tracking("d", session=3), hit(session=4)]
    assert run("funnel_by_channel", hits, tracking_codes=tracking_codes) == [
        (days_ago(2), "unknown", 1, 0, 0, 0.0),
        (days_ago(1), "sms", 1, 0, 0, 0.0),
        (DAY, "email", 1, 1, 1, 100.0),
        (DAY, "unknown", 2, 0, 0, 0.0),
        (DAY, "untracked", 1, 0, 0, 0.0),
    ]


def test_tracking_register_gaps_are_classified_by_likely_cause(run):
    tracking_codes = codes(
        ("fine", DAY, "sms"),
        ("late", days_ago(-1), "sms"),
        ("bare", DAY, None),
        (" Typo", DAY, "sms"),
    )
    hits = [
        tracking(code, visitor=code) for code in ("fine", "late", "bare", "typo", "new")
    ]
    hits += [purchase(visitor="new")]
    assert run("tracking_register_gaps", hits, tracking_codes=tracking_codes) == [
        ("bare", DAY, 1, 0, "incomplete", None),
        ("late", DAY, 1, 0, "entered_late", None),
        ("new", DAY, 1, 1, "missing", None),
        ("typo", DAY, 1, 0, "misspelt", " Typo"),
    ]


def test_url_variants_are_grouped_ignoring_case_fragment_and_trailing_slash(run):
    urls = ["/a/", "/a/?x", "/A", "/a#top", "/b", "/b?x"]
    hits = [hit(url=url, session=session) for session, url in enumerate(urls)] + [
        purchase(1, session=2)
    ]
    assert run("entry_page_spellings", hits) == [("/a", 3, "/a/", 4, 1, 2)]


def test_each_profile_applies_its_own_scope_conversion_and_breakdown(run):
    rows = [
        *(
            (
                f"cart{n}",
                ["tv", None, "tv"],
                ["fibre"],
                ["%"],
                "add_to_cart",
                False,
                "colour",
                1,
            )
            for n in range(9)
        ),
        ("strict", ["internet"], ["fibre"], [], "add_to_cart", True, "absent", 1),
        ("too small", ["internet"], ["fibre"], [], "purchase", True, "absent", 2),
    ]
    hits = [hit(colour="red"), hit("add_to_cart")]
    hits += [hit("add_to_cart", 1, url="/tv", univers_affichage="tv", type_page="5%")]
    profiles = [dict(zip(schemas.FUNNEL_PROFILE_SCHEMA.names, row)) for row in rows]
    assert run("funnel_per_settings", hits, funnel_settings=profiles) == [
        *((f"cart{n}", DAY, "/tv", "red", 1, 1, 1, 100.0) for n in range(9)),
        ("strict", DAY, "/home", None, 1, 0, 0, 0.0),
    ]


def test_subtotals_distinguish_data_nulls_and_count_distinct_visitors(run):
    actual = run(
        "funnel_subtotals",
        [
            hit(logged="oui"),
            purchase(session=2, columns=device_columns("tablet")),
            hit(day=days_ago(1)),
        ],
    )
    assert [row for row in actual if row[0] >= 6] == [
        (6, None, None, None, 2, 1, 0, 0, 1, 0.0),
        (6, None, None, "tablet", 1, 0, 0, 1, 1, 100.0),
        (7, None, None, None, 3, 1, 0, 1, 1, 33.33),
    ]
    assert [sum(row[4] for row in actual if row[0] == level) for level in range(8)] == [
        3
    ] * 8


def test_top_entry_pages_require_10_sessions_and_a_conversion_and_break_ties_by_name(
    run,
):
    groups = {
        "/b": (10, 5),
        "/a": (10, 5),
        "/large": (100, 40),
        "/small": (9, 9),
        "/none": (10, 0),
    }
    hits = [
        row
        for url, (sessions, converted) in groups.items()
        for row in make_group_hits(sessions, converted, url, url=url)
    ]
    assert [row[2:] for row in run("top_entry_pages", hits)] == [
        (1, "/large", 100, 40, pytest.approx(0.30940, abs=1e-5)),
        (2, "/a", 10, 5, pytest.approx(0.23659, abs=1e-5)),
        (3, "/b", 10, 5, pytest.approx(0.23659, abs=1e-5)),
    ]


def test_monthly_shards_use_overridden_settings_and_run_independently(run):
    options = {
        "page_referrer": "/from?x",
        "univers_affichage": "tv",
        "sous_univers": "bouquet",
    }
    hits = make_group_hits(10, 5, day=date(2024, 4, 1), **options) + make_group_hits(
        9, 3, day=date(2024, 3, 31), **options
    )
    march = date(2024, 3, 1)
    april = date(2024, 4, 1)
    lower_bound = pytest.approx(0.23659, abs=1e-5)
    assert run(
        "run_analyses_on_shards", hits, tracking_codes=codes(("code", april, "sms"))
    ) == [
        (
            march,
            "funnel_by_channel",
            *[None] * 4,
            date(2024, 3, 31),
            "unknown",
            9,
            0,
            3,
            None,
            33.33,
        ),
        (april, "funnel_by_channel", *[None] * 4, april, "sms", 10, 0, 5, None, 50.0),
        (
            april,
            "top_entry_pages",
            "tv",
            "bouquet",
            1,
            "/from",
            None,
            None,
            10,
            None,
            5,
            lower_bound,
            None,
        ),
    ]


def test_rolling_window_includes_six_preceding_days_and_counts_distinct_visitors(run):
    hits = [
        hit(day=days_ago(7), visitor="w"),
        purchase(1, day=days_ago(7), visitor="w"),
        hit(day=days_ago(6)),
        hit(),
        hit(session=2),
    ]
    assert run("rolling_entry_page_conversion", hits) == [
        ("/home", days_ago(7), 1, 1, 1, 1, 100.0),
        ("/home", days_ago(6), 1, 2, 1, 2, 50.0),
        ("/home", DAY, 2, 3, 0, 1, 0.0),
    ]


def test_time_to_conversion_quantiles_use_nearest_rank(run):
    durations = [0, 0, 1, 2, 3, 4, 4, 5, 6, 70]
    hits = [
        row
        for n, duration in enumerate(durations)
        for row in (hit(session=n), purchase(duration, session=n))
    ]
    assert run("time_to_conversion_quantiles", hits) == [
        ("internet", None, 10, 3e6, 6e6, 70e6, 70e6)
    ]


def test_cohorts_include_inactive_days_and_conversions_are_cumulative(run):
    hits = [
        purchase(day=days_ago(2)),
        purchase(),
        hit(visitor="w", day=days_ago(2)),
        purchase(visitor="w"),
        hit(visitor="x"),
    ]
    expected = [
        (days_ago(2), 0, 2, 2, 1),
        (days_ago(2), 1, 2, 0, 1),
        (days_ago(2), 2, 2, 2, 2),
        (DAY, 0, 1, 1, 0),
    ]
    assert run("visitor_cohorts", hits) == expected


def test_page_view_counts_as_assist_at_or_before_purchase_time(run):
    hits = [hit(url="/faq", session=session) for session in (*range(9), 0)]
    for session, viewed_at in ((10, 5), (11, 5 + ONE_MICROSECOND)):
        hits += [
            hit(session=session),
            purchase(5, session=session),
            hit(at=viewed_at, url="/faq", session=session),
        ]
    assert run("page_conversion_lift", hits) == [
        ("/faq", 10, 1, 1, pytest.approx(0.1 / (2 / 11)))
    ]


def test_cross_device_conversions_count_each_user_once_by_first_session_and_purchase(
    run,
):
    hits = [
        hit(visitor="phone", columns=device_columns("mobile", user_id="account")),
        hit(at=1, visitor="phone", session=2),
        purchase(
            2, visitor="laptop", columns=device_columns("desktop", user_id="account")
        ),
        purchase(3, visitor="phone", session=3, columns=device_columns("mobile")),
        purchase(visitor="alone"),
    ]
    assert run("cross_device_conversions", hits) == [
        (None, None, 1, 0, 1.0),
        ("mobile", "desktop", 1, 1, 3.0),
    ]


@pytest.mark.parametrize(("converted", "is_frequent"), [(20, True), (21, False)])
def test_frequent_sequences_require_five_percent_support_and_allow_gaps(
    run, converted, is_frequent
):
    hits = [
        row
        for n in range(converted)
        for row in (hit(type_page="a", session=n), purchase(session=n))
    ]
    hits += [
        hit(at=offset, type_page=page_type, session=0)
        for offset, page_type in ((1, "b"), (2, "c"), (3, "a"))
    ]
    hits += [
        hit(at=offset, type_page=page_type, visitor="w")
        for offset, page_type in enumerate("ac")
    ]
    metrics_by_pattern = {
        "ab": (1, 100.0),
        "abc": (1, 100.0),
        "ac": (2, 50.0),
        "bc": (1, 100.0),
    }
    expected = [
        (list(pattern), 1, *metrics) for pattern, metrics in metrics_by_pattern.items()
    ]
    assert run("frequent_converting_sequences", hits) == expected * is_frequent


def test_orphaned_conversion_requires_tracking_code_on_earlier_day(run):
    hits = [
        purchase(day=days_ago(3)),
        tracking(day=days_ago(2)),
        purchase(),
        purchase(),
        hit(visitor="w"),
    ]
    assert run("midnight_split_sessions", hits) == [
        ("v-1", days_ago(3), DAY, 3, 4, True, 1)
    ]


def test_load_calendar_classifies_missing_conflicting_duplicate_and_valid_loads(run):
    report = [
        report_row(days_ago(2)),
        report_row(days_ago(2)),
        *[report_row()] * 2,
        report_row(conversion_rate=1.0),
    ]
    assert run(
        "report_load_calendar", funnel_report=[*report, report_row(tracked=False)]
    ) == [
        ("start", days_ago(2), 0, 0, "missing"),
        ("start", days_ago(1), 0, 0, "missing"),
        ("start", DAY, 1, 1, "ok"),
        ("tracked", days_ago(2), 2, 1, "doubled"),
        ("tracked", days_ago(1), 0, 0, "missing"),
        ("tracked", DAY, 3, 1, "conflicting"),
    ]


def test_weekly_trend_uses_weighted_means_and_exact_seven_day_lag(run):
    metrics_by_age = {
        0: (30, 3, 2.0),
        5: (60, 7, None),
        6: (10, 0, 6.0),
        7: (10, 5, None),
        21: (0, 0, 1.0),
    }
    metric_columns = [
        "total_sessions",
        "converted_sessions",
        "average_pages_per_session",
    ]
    report = [
        report_row(days_ago(age), **dict(zip(metric_columns, values)))
        for age, values in metrics_by_age.items()
    ]
    assert [
        row[2:] for row in run("weekly_report_trend", funnel_report=report * 2)
    ] == [
        (days_ago(27), 1, 0, 0, None, None, None),
        (days_ago(13), 1, 10, 5, None, 50.0, None),
        (days_ago(6), 3, 100, 10, 3.0, 10.0, 50.0),
    ]


def test_alert_requires_history_on_7_of_previous_14_days(run):
    def make_page_rows(entry_page, ages, converted):
        history = [
            report_row(
                days_ago(age),
                entry_page=entry_page,
                total_sessions=10,
                converted_sessions=2,
            )
            for age in ages
        ]
        return [
            *history,
            report_row(
                entry_page=entry_page, total_sessions=100, converted_sessions=converted
            ),
        ]

    report = (
        make_page_rows("/alert", range(8, 15), 34)
        + make_page_rows("/within", range(8, 15), 33)
        + make_page_rows("/short", range(9, 16), 90)
    )
    z_score = pytest.approx((34 - 20) / sqrt(16))
    assert run("conversion_rate_alerts", funnel_report=report) == [
        ("/alert", DAY, 100, 34, 0.2, z_score)
    ]
