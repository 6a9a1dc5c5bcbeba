"""Tests that approximate results match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

from pyspark.sql import functions as F

from entrylens.dataset import Dataset
from entrylens.sketches import distributions, queries, reach, sampling
from tests.builders import DAY, flat, hit
from tests.checking import rows_of


def assert_close(estimates, exact_counts, scales=None):
    errors = [
        (abs(estimate - exact), scale)
        for estimate, exact, scale in zip(
            estimates, exact_counts, scales or exact_counts, strict=True
        )
    ]
    assert errors and all(error <= max(0.15 * scale, 3) for error, scale in errors)
    assert sum(error <= max(0.05 * scale, 2) for error, scale in errors) >= 0.95 * len(
        errors
    )


def generate_hits(spark, num_rows, **column_exprs):
    """Generate flattened hits from row IDs, to test sketches beyond the sizes at which they are exact."""
    literal_columns = {
        "is_page_view": F.lit(True),
        "is_tracking": F.lit(True),
        "event_date": F.lit(DAY),
    }
    derived_columns = {name: F.expr(sql) for name, sql in column_exprs.items()}
    return spark.range(num_rows, numPartitions=8).withColumns(
        literal_columns | derived_columns
    )


def test_page_reach(spark, site):
    exact = site.select(
        """SELECT page, count(*), count(DISTINCT user_pseudo_id), count(DISTINCT session_key || event_date)
           FROM dated_hits WHERE is_view AND page IS NOT NULL GROUP BY page""",
        "dated_hits",
    )
    estimated = list(zip(*rows_of(queries.approx_page_reach(spark, site.folder))))
    exact = list(zip(*sorted(exact)))
    assert estimated[:2] == exact[:2]
    assert_close(estimated[2], exact[2])
    assert_close(estimated[3], exact[3])


def test_page_reach_ignores_null_visitor_id_and_counts_empty_id(spark):
    hits_df = flat(
        spark, [hit(url="/anonymous", visitor=None), hit(url="/empty", visitor="")]
    )
    assert rows_of(reach.page_reach(hits_df)) == [
        ("/anonymous", 1, 0, 0),
        ("/empty", 1, 1, 1),
    ]


def test_rolling_reach(spark, site):
    exact = site.select(
        """WITH seen AS (SELECT DISTINCT id_tracking, event_date, user_pseudo_id AS visitor
                         FROM dated_hits WHERE is_tracking AND user_pseudo_id IS NOT NULL)
           SELECT id_tracking, day, count(DISTINCT visitor) FILTER (event_date = day),
                  count(DISTINCT visitor) FILTER (event_date > day - 7), count(DISTINCT visitor)
           FROM (SELECT DISTINCT id_tracking, event_date AS day FROM seen) JOIN seen USING (id_tracking)
           WHERE event_date <= day GROUP BY id_tracking, day""",
        "dated_hits",
    )
    estimated = list(zip(*rows_of(queries.approx_rolling_reach(spark, site.folder))))
    exact = list(zip(*sorted(exact)))
    assert estimated[:2] == exact[:2]
    for estimates, exact_counts in zip(estimated[2:], exact[2:]):
        assert_close(estimates, exact_counts)


def test_large_audience_sketches_are_compact_and_reload_is_idempotent(spark, tmp_path):
    hits_df = generate_hits(
        spark, 300_000, id_tracking="'code'", user_pseudo_id="string(id % 200000)"
    )
    audience_table = reach.audience_table(spark, str(tmp_path / "audiences"))
    reach.load_audiences(audience_table, hits_df.coalesce(1))
    (initial_row,) = rows_of(reach.rolling_reach(audience_table))
    assert_close(initial_row[2:], [200_000] * 3)
    reach.load_audiences(audience_table, hits_df.repartition(3))
    assert rows_of(reach.rolling_reach(audience_table)) == [initial_row]
    assert len(audience_table.read().first().visitors) < 17_000


def test_high_cardinality_page_reach_is_unaffected_by_duplicates_or_partitioning(spark):
    hits_df = generate_hits(
        spark,
        100_000,
        page="'/'",
        user_pseudo_id="string(id % 60000)",
        session_key="string(id)",
    )
    (baseline_row,) = rows_of(reach.page_reach(hits_df.coalesce(1)))
    (row_with_duplicates,) = rows_of(reach.page_reach(hits_df.union(hits_df)))
    assert_close(baseline_row[2:], [60_000, 100_000])
    assert baseline_row[2:] == row_with_duplicates[2:]


def test_tracking_overlap(spark, site):
    audiences = site.select(
        """SELECT id_tracking, list(user_pseudo_id) FROM dated_hits WHERE is_tracking AND user_pseudo_id IS NOT NULL
           GROUP BY id_tracking ORDER BY count(*) DESC, id_tracking LIMIT 20""",
        "dated_hits",
    )
    pairs = combinations(
        [(code, set(visitors)) for code, visitors in sorted(audiences)], 2
    )
    exact = list(
        zip(
            *(
                (a, b, len(visitors_a | visitors_b), len(visitors_a & visitors_b))
                for (a, visitors_a), (b, visitors_b) in pairs
            )
        )
    )
    estimated = list(zip(*rows_of(queries.approx_tracking_overlap(spark, site.folder))))
    assert estimated[:2] == exact[:2]
    assert_close(estimated[2], exact[2])
    assert_close(estimated[3], exact[3], scales=exact[2])


def test_overlap_of_large_audiences(spark):
    hits_df = generate_hits(
        spark,
        200_000,
        id_tracking="string(id div 100000)",
        user_pseudo_id="string(id % 170000)",
    )
    ((_, _, *estimates),) = rows_of(reach.audience_overlap(hits_df))
    assert_close(estimates, [170_000, 30_000], scales=[170_000] * 2)


def test_session_quantiles(spark, site):
    daily_values = site.select(
        """SELECT event_date, list_sort(list(end_time - start_time)), list_sort(list(page_views))
           FROM all_sessions GROUP BY event_date""",
        "all_sessions",
    )
    result = rows_of(queries.approx_session_quantiles(spark, site.folder))
    for (day, durations, page_views), row in zip(
        sorted(daily_values), result, strict=True
    ):
        assert row[:2] == (day, len(page_views))
        for estimate, values, quantile in zip(
            row[2:], [durations, durations, page_views, page_views], [0.5, 0.95] * 2
        ):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def assert_heavy_hitters(estimated: dict, exact: dict):
    total_views = sum(exact.values())
    assert (
        estimated
        and {url for url, count in exact.items() if count > 0.002 * total_views}
        <= estimated.keys()
    )
    assert all(
        exact[url] >= 0.001 * total_views >= abs(estimate - exact[url])
        for url, estimate in estimated.items()
    )


def test_frequent_urls(spark, site):
    count_query = "SELECT page_location, count(*) FROM dated_hits WHERE is_view AND page IS NOT NULL GROUP BY ALL"
    exact = site.select(count_query, "dated_hits")
    assert_heavy_hitters(
        dict(rows_of(queries.approx_frequent_urls(spark, site.folder))), dict(exact)
    )


def test_frequent_urls_are_retained_when_followed_by_many_unique_urls(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hits_df = generate_hits(
        spark,
        600_000,
        page_location="if(id < 40000, 'page' || int(sqrt(id) / 5), string(id))",
    )
    exact = dict(rows_of(hits_df.groupBy("page_location").count()))
    assert_heavy_hitters(dict(rows_of(distributions.frequent_urls(hits_df))), exact)
    assert distributions.frequent_urls(hits_df.filter("id < 0")).count() == 0


def test_sampled_totals_are_within_five_standard_errors(spark, site):
    visitor_counts = site.select(
        """SELECT count(*), count_if(is_user_logged), count_if(is_progressed), count_if(is_converted)
           FROM all_sessions GROUP BY user_pseudo_id""",
        "all_sessions",
    )
    exact = dict(
        zip(["sessions", "logged", "progressed", "converted"], zip(*visitor_counts))
    )
    result = rows_of(queries.sampled_funnel_estimate(spark, site.folder))
    assert [metric for metric, *_ in result] == sorted(exact)
    for metric, sample_count, estimate in result:
        assert 0 < estimate == 10 * sample_count
        assert (
            abs(estimate - sum(exact[metric]))
            <= 15 * sum(count**2 for count in exact[metric]) ** 0.5
        )


def test_sample_contains_all_hits_for_about_ten_percent_of_visitors(spark, shop):
    raw_df = Dataset(spark, shop.folder).raw_hits()
    sample_df = sampling.sample_visitors(raw_df)
    full_counts, sample_counts = (
        dict(rows_of(df.groupBy("user_pseudo_id").count()))
        for df in (raw_df, sample_df)
    )
    assert sample_counts.items() <= full_counts.items() and None not in sample_counts
    assert 0.07 < len(sample_counts) / len(full_counts) < 0.13
