"""Tests for the two session definitions and the differences between them."""

from datetime import timedelta

from entrylens import Settings, all_sessions, start_sessions, tracked_sessions
from tests.builders import DAY, flat, hit, purchase, tracking, make_session_hits
from tests.checking import rows_of

OPENING_HITS = [hit("session_start", -2), tracking(at=-1)]


def build_both_session_tables(spark, hits, *columns):
    hits = flat(spark, hits)
    return rows_of(start_sessions(hits), *columns), rows_of(
        tracked_sessions(hits), *columns
    )


def test_entry_is_first_session_start_or_first_in_scope_hit_even_with_null_url(spark):
    hits = [
        hit("session_start", 0, url=None),
        hit("session_start", 1, url="/second"),
        tracking(at=2, url="/banner?x", univers_affichage="tv"),
        hit(at=3, url="/offer?campaign=1"),
    ]
    assert build_both_session_tables(spark, hits, "entry_page") == (
        [(None,)],
        [("/offer",)],
    )


def test_ties_resolve_to_smallest_record_regardless_of_row_order(spark):
    hits = [
        tracking("b", url="/a", sous_univers="terminal"),
        tracking("a", url="/b", univers_affichage="mobile"),
    ]
    columns = [
        "entry_page",
        "univers_affichage",
        "sous_univers",
        "id_tracking",
        "id_tracking_page",
    ]
    for ordered_hits in (hits, hits[::-1]):
        assert rows_of(tracked_sessions(flat(spark, ordered_hits)), *columns) == [
            ("/a", "internet", "terminal", "a", "/b")
        ]


def test_uses_only_confirmed_codes_from_tracking_events(spark):
    hits = [
        hit("session_start", 0, is_id_tracking="true", id_tracking="other event"),
        tracking("unconfirmed", 1, is_id_tracking="false"),
        tracking(None, 2),
        tracking("valid", 3),
        tracking("later", 4),
    ]
    assert build_both_session_tables(spark, hits, "id_tracking") == (
        [("valid",)],
        [("valid",)],
    )


def test_explicit_intent_overrides_earlier_unspecified_intent(spark):
    intents_by_visitor = {
        "a": ["nr", "migration", "achat"],
        "b": ["nr", "nr"],
        "c": [None],
    }
    hits = [
        tracking(at=offset, visitor=visitor, demande_intention=intent)
        for visitor, intents in intents_by_visitor.items()
        for offset, intent in enumerate(intents)
    ]
    actual = rows_of(
        tracked_sessions(flat(spark, hits)), "session_key", "demande_intention"
    )
    assert actual == [("a-1", "migration"), ("b-1", "nr"), ("c-1", None)]


def test_out_of_scope_hits_affect_flags_and_counts_only_in_start_funnel(spark):
    hits = [
        *OPENING_HITS,
        hit(logged="oui", type_page="tunnel_panier", sous_univers="adsl"),
    ]
    start_rows, tracked_rows = build_both_session_tables(
        spark, hits, "is_user_logged", "is_progressed", "page_views"
    )
    assert (start_rows, tracked_rows) == ([(True, True, 1)], [(False, False, 0)])


def test_page_view_counts_differ_between_definitions_for_no_views_and_null_urls(spark):
    hits = OPENING_HITS + make_session_hits("w", url=None)
    assert build_both_session_tables(spark, hits, "session_key", "page_views") == (
        [("v-1", None), ("w-1", 0)],
        [("v-1", 0), ("w-1", 1)],
    )


def test_conversion_requires_in_scope_purchase_with_transaction_id(spark):
    hits = [
        *OPENING_HITS,
        purchase(1, None),
        purchase(2, univers_affichage="tv"),
        *make_session_hits("w"),
        purchase(5, "", visitor="w"),
    ]
    assert (
        build_both_session_tables(spark, hits, "session_key", "is_converted")
        == ([("v-1", False), ("w-1", True)],) * 2
    )


def test_pages_before_purchase_counts_views_at_or_before_first_purchase(spark):
    page_views = [
        hit(at=offset, url=f"/p?{offset % 2}")
        for offset in (0, 0, 61, 130, 140, 140.000001, 150, 500)
    ]
    sessions_df = tracked_sessions(
        flat(spark, [*OPENING_HITS, *page_views, purchase(140), purchase(510)])
    )
    assert rows_of(
        sessions_df, "page_views", "unique_page_views", "pages_before_purchase"
    ) == [(8, 3, 5)]


def test_only_start_funnel_excludes_test_visitors(spark):
    start_rows, tracked_rows = build_both_session_tables(
        spark,
        make_session_hits("000001")
        + make_session_hits("u00000")
        + make_session_hits(None),
        "session_key",
    )
    assert (start_rows, tracked_rows) == (
        [("u00000-1",)],
        [("000001-1",), ("u00000-1",)],
    )
    assert (
        start_sessions(
            flat(spark, make_session_hits("000001"), Settings(test_visitor_prefix=""))
        ).count()
        == 1
    )


def test_session_spanning_midnight_must_qualify_on_each_day(spark):
    next_day = DAY + timedelta(days=1)
    hits = make_session_hits("v") + [hit(day=next_day), purchase(1, day=next_day)]
    assert (
        build_both_session_tables(spark, hits, "event_date", "is_converted")
        == ([(DAY, False)],) * 2
    )
    assert rows_of(all_sessions(flat(spark, hits)), "event_date", "is_converted") == [
        (DAY, False),
        (next_day, True),
    ]
