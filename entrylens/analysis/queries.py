"""Named queries for the exact analyses. Each takes a `SparkSession` and a `Source`."""

from pyspark.sql import DataFrame, SparkSession

from entrylens.analysis import (
    attribution,
    campaigns,
    channel_paths,
    conversion,
    data_quality,
    entry_pages,
    journeys,
    monitoring,
    navigation,
    pages,
    people,
    reconciliation,
)
from entrylens.dataset import Dataset, Source
from entrylens.operators.first_conversion import SESSION_ORDER
from entrylens.operators.funnels import tracked_funnel
from entrylens.operators.queries import (
    session_facts,
    start_session_facts,
    tracked_session_facts,
)
from entrylens.operators.tracked_sessions import tracked_sessions


def start_session_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all start funnel traffic, including the groups filtered out of its report."""
    return reconciliation.traffic_rollup(start_session_facts(spark, source))


def start_conversion_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate start funnel conversions over the whole period, split by login status."""
    return reconciliation.conversion_rollup(start_session_facts(spark, source))


def session_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sessions and conversions excluded by each start funnel rule."""
    dataset = Dataset(spark, source)
    return reconciliation.exclusion_reasons(dataset.hits(), dataset.settings)


def funnel_variant_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Count session-level mismatches between the two funnel definitions."""
    return reconciliation.compare_variants(
        start_session_facts(spark, source), tracked_session_facts(spark, source)
    )


def ordered_step_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute drop-off and elapsed time at each step from entry page to purchase."""
    dataset = Dataset(spark, source)
    return conversion.step_funnel(dataset.hits(), dataset.settings)


def pages_to_conversion_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the full distribution of pages viewed up to the first purchase."""
    return conversion.pages_to_conversion(tracked_session_facts(spark, source))


def time_to_conversion_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quantiles of the time to purchase, by universe and device."""
    sessions = session_facts(
        spark,
        source,
        ["univers_affichage", "device", "start_time", "purchase_time", "is_converted"],
    )
    return conversion.wait_quantiles(sessions)


def universe_cross_sell(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often sessions purchase outside their entry universe."""
    return conversion.cross_sell(Dataset(spark, source).hits())


def funnel_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute funnel subtotals for every dashboard filter on day, universe and device."""
    flags = ["is_user_logged", "is_progressed", "is_converted"]
    sessions = session_facts(
        spark,
        source,
        ["event_date", "univers_affichage", "device", "user_pseudo_id", *flags],
    )
    return conversion.subtotals(sessions)


def rolling_entry_page_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each entry page's conversion rate and visitor count over a rolling seven-day window."""
    sessions = session_facts(
        spark, source, ["entry_page", "user_pseudo_id", "event_date", "is_converted"]
    )
    return entry_pages.rolling_conversion(sessions)


def top_entry_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten entry pages per universe, ranked by a conservative estimate of conversion rate."""
    return entry_pages.best_entry_pages(tracked_session_facts(spark, source))


def revenue_by_entry_page(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deduplicated orders and their revenue by entry page."""
    return entry_pages.revenue(Dataset(spark, source).hits())


def entry_page_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Find entry pages whose sessions are split across URL variants differing in case, fragment or trailing slash."""
    sessions = session_facts(spark, source, ["entry_page", "is_converted"])
    return entry_pages.spellings(sessions)


def funnel_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the funnel per marketing channel, using a point-in-time lookup in the tracking code registry."""
    sessions = session_facts(
        spark, source, ["event_date", "id_tracking", "is_progressed", "is_converted"]
    )
    return campaigns.channel_funnel(sessions, Dataset(spark, source).tracking_codes())


def tracking_register_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the tracking codes in use that have no channel in the registry, with the reason."""
    sessions = session_facts(
        spark, source, ["event_date", "id_tracking", "is_converted"]
    )
    return campaigns.register_gaps(sessions, Dataset(spark, source).tracking_codes())


def tracking_first_vs_last(spark: SparkSession, source: Source) -> DataFrame:
    """Compare first and last tracking codes within sessions to show what first-touch attribution omits."""
    return campaigns.first_and_last_codes(Dataset(spark, source).hits())


def entry_url_campaign_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions, and those missing a tracking hit, by the campaign tags in their entry URL."""
    return campaigns.campaign_tags(start_session_facts(spark, source))


def multi_touch_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute conversions to tracking codes using first-touch, last-touch and linear models."""
    dataset = Dataset(spark, source)
    return attribution.touch_credits(
        dataset.hits(), dataset.heavy_visitors(by_day=False)
    )


def channel_removal_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute conversions to channels by removal effect."""
    sessions = session_facts(
        spark, source, [*SESSION_ORDER, "user_pseudo_id", "id_tracking", "is_converted"]
    )
    return channel_paths.compute_removal_effects(
        sessions, Dataset(spark, source).tracking_codes()
    )


def converted_session_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hits of each converted session, numbered in order."""
    dataset = Dataset(spark, source)
    return journeys.converted_trails(dataset.hits(), dataset.heavy_visitors())


def session_journeys(spark: SparkSession, source: Source) -> DataFrame:
    """List the page types viewed in each session, in order of first view."""
    return journeys.journeys(Dataset(spark, source).hits())


def frequent_converting_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequent page type sequences in converted sessions."""
    return journeys.converting_sequences(session_journeys(spark, source))


def intent_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise how the declared intent changes within sessions."""
    return journeys.intent_paths(Dataset(spark, source).hits())


def page_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    dataset = Dataset(spark, source)
    return pages.transitions(dataset.hits(), dataset.heavy_visitors())


def page_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute views, entrances, exits, bounces and time spent for each page."""
    dataset = Dataset(spark, source)
    return pages.engagement(dataset.hits(), dataset.heavy_visitors())


def page_conversion_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute conversion lift and assisted conversions for each page."""
    return pages.conversion_lift(Dataset(spark, source).hits())


def page_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each page's PageRank from observed transitions."""
    dataset = Dataset(spark, source)
    return navigation.compute_pagerank(dataset.hits(), dataset.heavy_visitors())


def page_conversion_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the probability that navigation from each page ends in a purchase."""
    dataset = Dataset(spark, source)
    return navigation.compute_purchase_probability(
        dataset.hits(), dataset.heavy_visitors()
    )


def clicks_to_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each page's shortest-path distance to a purchase page over observed transitions."""
    dataset = Dataset(spark, source)
    return navigation.purchase_distances(dataset.hits(), dataset.heavy_visitors())


def stitch_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve visitor ids to persons through shared login accounts."""
    return people.persons(Dataset(spark, source).raw_hits())


def cross_device_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Count converted persons by first device and purchase device, with average sessions to conversion."""
    sessions = session_facts(
        spark, source, [*SESSION_ORDER, "user_pseudo_id", "device", "is_converted"]
    )
    return people.cross_device(sessions, stitch_identities(spark, source))


def visitor_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute visitor retention and conversion, in cohorts by first visit date."""
    sessions = session_facts(
        spark, source, ["user_pseudo_id", "event_date", "is_converted"]
    )
    return people.cohorts(sessions)


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the late-arriving data that the morning jobs miss."""
    return data_quality.late_arrivals(Dataset(spark, source).hits())


def repair_missing_session_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign hits without a session id to their visitor's latest session."""
    dataset = Dataset(spark, source)
    return data_quality.repaired_sessions(
        dataset.hits(), dataset.heavy_visitors(by_day=False)
    )


def funnel_after_session_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute both funnels after repairing missing session ids, and compare them with the published metrics."""
    dataset = Dataset(spark, source)
    return data_quality.funnels_after_repair(
        dataset.hits(), dataset.heavy_visitors(by_day=False), dataset.settings
    )


def midnight_split_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Report sessions that daily runs split at midnight, and conversions that lose their tracking code as a result."""
    sessions = session_facts(
        spark,
        source,
        ["session_key", "event_date", "id_tracking", "hits", "is_converted"],
    )
    return data_quality.midnight_splits(sessions)


def robot_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Detect bots by their page view rate."""
    return data_quality.robots(Dataset(spark, source).hits())


def funnel_without_robots(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the tracked funnel with bot traffic excluded."""
    dataset = Dataset(spark, source)
    human_hits = data_quality.remove_bot_hits(dataset.hits().filter("is_tracked_event"))
    return tracked_funnel(
        tracked_sessions(human_hits, dataset.heavy_visitors()), dataset.settings
    )


def report_load_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each funnel's daily loads as missing, duplicated or valid."""
    return monitoring.load_calendar(Dataset(spark, source).report())


def weekly_report_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the stored report by week, with a week-over-week comparison."""
    return monitoring.weekly_trend(Dataset(spark, source).report())


def conversion_rate_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect daily conversion anomalies per entry page against a trailing two-week baseline."""
    return monitoring.conversion_alerts(Dataset(spark, source).report())
