from entrylens import Settings
from entrylens.analysis.queries import session_exclusion_reasons
from entrylens.operators.funnels import START, TRACKED
from entrylens.operators.queries import tracked_entry_funnel
from tests.builders import make_group_hits, create_df, hit
from tests.checking import rows_of

NO_THRESHOLD_SETTINGS = Settings(start_min_sessions=1, tracked_min_sessions=1)


def run_both_funnels(spark, hits, *columns, settings=NO_THRESHOLD_SETTINGS):
    return tuple(
        rows_of(funnel.report(create_df(spark, hits), settings), *columns)
        for funnel in (START, TRACKED)
    )


def test_default_min_sessions_is_21_for_start_and_10_for_tracked(spark):
    hits = [
        row
        for size in (9, 10, 20, 21)
        for row in make_group_hits(size, label=f"g{size}-", url=f"/{size}")
    ]
    assert run_both_funnels(spark, hits, "total_sessions", settings=Settings()) == (
        [(21,)],
        [(10,), (20,), (21,)],
    )


def test_conversion_rates_round_half_up_to_one_or_two_decimals(spark):
    hits = (
        make_group_hits(3, url="/thirds")
        + make_group_hits(16, label="s", url="/sixteenths")
        + make_group_hits(32, label="t", url="/more")
    )
    assert run_both_funnels(spark, hits, "conversion_rate") == (
        [(3.1,), (6.3,), (33.3,)],
        [(3.13,), (6.25,), (33.33,)],
    )


def test_start_funnel_excludes_unconverted_groups_by_default(spark):
    hits = make_group_hits(21, converted=0)
    columns = ["conversion_rate", "min_pages_to_conversion", "avg_pages_to_conversion"]
    assert run_both_funnels(spark, hits, *columns) == ([], [(0.0, None, None)])
    report_df = START.report(
        create_df(spark, hits), Settings(keep_unconverted_groups=True)
    )
    assert rows_of(report_df, *columns) == [(0.0, None, None)]


def test_keeps_empty_entry_page_and_null_dimensions_but_drops_null_entry_page(spark):
    hits = make_group_hits(1, url="?only=query") + make_group_hits(
        1, label="n", url=None
    )
    assert (
        run_both_funnels(spark, hits, "entry_page", "type_page", "demande_intention")
        == ([("", None, None)],) * 2
    )


def test_pages_to_conversion_includes_post_purchase_pages_only_in_start_funnel(spark):
    hits = make_group_hits(2) + [hit(at=9, visitor="v0"), hit(at=10, visitor="v0")]
    assert run_both_funnels(
        spark, hits, "average_pages_per_session", "max_pages_to_conversion"
    ) == ([(2.0, 3)], [(2.0, 1)])


def test_report_is_sorted_and_metrics_are_consistent(spark, shop):
    report_rows = tracked_entry_funnel(spark, shop.folder).collect()
    sort_keys = [(row.event_date, -row.total_sessions) for row in report_rows]
    assert len(report_rows) > 10 and sort_keys == sorted(sort_keys)
    for row in report_rows:
        assert (
            row.logged_converted_sessions
            <= min(row.logged_sessions, row.converted_sessions)
            <= row.total_sessions
        )
        assert row.average_unique_pages_per_session <= row.average_pages_per_session
        if row.converted_sessions:
            assert (
                row.min_pages_to_conversion
                <= row.avg_pages_to_conversion
                <= row.max_pages_to_conversion
            )


def test_exclusion_reasons_reconcile_report_with_all_sessions(spark, shop):
    reason_counts = rows_of(
        session_exclusion_reasons(spark, shop.folder), "reason", "sessions"
    )
    reported_count = sum(
        count for reason, count in reason_counts if reason == "reported"
    )
    assert [(reported_count,)] == shop.select(
        "SELECT sum(total_sessions) FROM start_funnel", "start_funnel"
    )
    assert (
        sum(count for _, count in reason_counts)
        == shop.expected("all_sessions").num_rows
    )
