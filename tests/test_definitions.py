"""Check each exact query against its reference SQL definition in DuckDB."""

import pytest

from entrylens.catalog import named_queries
from tests.checking import assert_same_rows

QUERIES = named_queries()

DEFINITIONS = {
    "flatten_hits": "exported_flat_hits",
    "unnest_parameters": "parameter_rows",
    "parameter_catalog": "parameter_catalog",
    "session_facts": "all_sessions",
    "first_in_scope_hit": "first_in_scope_hits",
    "start_session_facts": "start_sessions",
    "tracked_session_facts": "tracked_sessions",
    "start_entry_funnel": "start_funnel",
    "tracked_entry_funnel": "tracked_funnel",
    "funnel_per_settings": "funnel_per_profile",
    "daily_start_funnel_load": "daily_start_rows",
    "daily_tracked_funnel_load": "daily_tracked_rows",
    "nightly_funnel_run": "nightly_rows",
    "backfill_start_funnel": "start_funnel",
    "backfill_tracked_funnel": "tracked_funnel",
    "reload_report_days": "reloaded_report",
    "compact_funnel_report": "compacted_report",
    "shard_hits_and_scan_range": "shard_contents",
    "audit_hit_shards": "shard_findings",
    "validate_hit_feed": "line_verdicts",
    "ingest_hit_feed": "ingested_hits",
    "merge_late_hits": "merge_balance",
    "restate_funnel_after_late_hits": "report_changes",
    "upsert_visitor_profiles": "visitor_profiles",
    "erase_visitors": "erasure_balance",
    "expire_hit_shards": "expiry_balance",
    "funnel_after_session_repair": "funnels_after_repair",
    "start_session_rollup": "traffic_rollup",
    "start_conversion_rollup": "conversion_rollup",
    "session_exclusion_reasons": "exclusion_reasons",
    "funnel_variant_comparison": "variant_comparison",
    "ordered_step_funnel": "step_funnel",
    "pages_to_conversion_distribution": "pages_to_conversion",
    "time_to_conversion_quantiles": "wait_quantiles",
    "universe_cross_sell": "cross_sell",
    "funnel_subtotals": "subtotals",
    "rolling_entry_page_conversion": "rolling_conversion",
    "top_entry_pages": "best_entry_pages",
    "revenue_by_entry_page": "entry_page_revenue",
    "entry_page_spellings": "entry_page_spellings",
    "funnel_by_channel": "channel_funnel",
    "tracking_register_gaps": "register_gaps",
    "tracking_first_vs_last": "first_and_last_codes",
    "entry_url_campaign_tags": "campaign_tags",
    "multi_touch_attribution": "touch_credits",
    "converted_session_hits": "converted_trails",
    "session_journeys": "journeys",
    "frequent_converting_sequences": "converting_sequences",
    "intent_changes": "intent_paths",
    "page_transitions": "transitions",
    "page_engagement": "engagement",
    "page_conversion_lift": "conversion_lift",
    "clicks_to_purchase": "purchase_distances",
    "stitch_identities": "persons",
    "cross_device_conversions": "cross_device",
    "visitor_cohorts": "cohorts",
    "late_arrival_profile": "late_arrivals",
    "repair_missing_session_ids": "repaired_sessions",
    "midnight_split_sessions": "midnight_splits",
    "robot_visitors": "robots",
    "funnel_without_robots": "funnel_without_robots",
    "report_load_calendar": "load_calendar",
    "weekly_report_trend": "weekly_trend",
    "conversion_rate_alerts": "conversion_alerts",
    "shrunk_conversion_rates": "shrunk_rates",
    "stream_feed_ingest": "stored_lines",
    "stream_dedupe_hits": "distinct_hits",
    "stream_session_upsert": "start_sessions",
    "stream_tracked_funnel": "tracked_funnel",
    "stream_live_traffic": "live_traffic",
    "stream_purchase_last_touch": "purchase_last_touches",
    "stream_abandoned_tunnels": "abandoned_tunnels",
    "stream_inactivity_visits": "inactivity_visits",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward, name):
    expected = awkward.expected(DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward.folder), expected)


@pytest.mark.parametrize(
    "name",
    [
        "flatten_hits",
        "session_facts",
        "start_entry_funnel",
        "tracked_entry_funnel",
        "ingest_hit_feed",
    ],
)
def test_core_query_matches_reference_sql_on_shop_data(spark, shop, name):
    assert_same_rows(
        QUERIES[name](spark, shop.folder), shop.expected(DEFINITIONS[name])
    )


@pytest.mark.parametrize(
    "name", ["flatten_hits", "late_arrival_profile", "validate_hit_feed"]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward, set_conf, name
):
    set_conf("spark.sql.session.timeZone", "Europe/Paris")
    set_conf("spark.sql.ansi.enabled", "false")
    assert_same_rows(
        QUERIES[name](spark, awkward.folder), awkward.expected(DEFINITIONS[name])
    )


@pytest.mark.parametrize("max_ordinary_hits", [30, 10**6, 0])
def test_tracked_sessions_are_independent_of_skew_threshold(
    spark, awkward, monkeypatch, max_ordinary_hits
):
    monkeypatch.setattr(
        "entrylens.operators.heavy_visitors.MAX_ORDINARY_HITS", max_ordinary_hits
    )
    assert_same_rows(
        QUERIES["tracked_session_facts"](spark, awkward.folder),
        awkward.expected("tracked_sessions"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_engagement",
        "converted_session_hits",
        "multi_touch_attribution",
        "repair_missing_session_ids",
    ],
)
def test_order_dependent_queries_are_unchanged_by_skew_handling(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr("entrylens.operators.heavy_visitors.MAX_ORDINARY_HITS", 30)
    assert_same_rows(
        QUERIES[name](spark, awkward.folder), awkward.expected(DEFINITIONS[name])
    )
