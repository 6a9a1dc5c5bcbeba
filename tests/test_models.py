"""Tests that compare models with simple baselines on held-out days and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from entrylens import all_sessions
from entrylens.models import propensity, queries
from entrylens.models.forecast import forecast_sessions
from entrylens.models.intent import IntentModel
from entrylens.models.next_page import NextPageModel
from entrylens.models.odds import FEATURES, compute_odds_ratios
from entrylens.models.segments import segments
from entrylens.models.shift import DIMENSIONS, explain_shifts
from entrylens.models.shrinkage import shrunk_rates
from entrylens.operators.tracked_sessions import (
    enriched_tracked_sessions,
    tracked_sessions,
)
from entrylens.settings import DEFAULT_SETTINGS
from tests.builders import (
    DAY,
    make_group_hits,
    flat,
    create_df,
    hit,
    purchase,
    tracking,
)
from tests.checking import rows_of

FIRST_SCORED_DAY = DEFAULT_SETTINGS.dates.first_scored_day
FIRST_FORECAST_DAY = DEFAULT_SETTINGS.dates.first_forecast_day


def area_under_curve(outcomes, scores):
    outcomes = np.array(outcomes)
    scores = np.array(scores)
    return (np.sign(scores[outcomes][:, None] - scores[~outcomes]).mean() + 1) / 2


def most_common_label(counts: Counter):
    return min(counts, key=lambda label: (-counts[label], label))


def test_propensity_holdout_auc_is_no_worse_than_device_and_login_baseline(spark, site):
    sessions = site.select(
        """SELECT session_key, event_date, is_converted,
                  (first(h.device ORDER BY event_timestamp, h.device) FILTER (h.device IS NOT NULL), bool_or(is_logged))
           FROM session_hits h JOIN all_sessions USING (session_key, event_date)
           WHERE event_timestamp <= start_time + 10000000 AND (purchase_time > start_time + 10000000) IS NOT FALSE
           GROUP BY ALL""",
        "session_hits",
        "all_sessions",
    )
    train_outcomes = defaultdict(list)
    holdout_rows = sorted(row for row in sessions if row[1] >= FIRST_SCORED_DAY)
    for _, day, converted, group in sessions:
        train_outcomes[group] += [converted] * (day < FIRST_SCORED_DAY)
    result = rows_of(queries.conversion_propensity(spark, site.folder))
    assert [row[:3] for row in result] == [row[:3] for row in holdout_rows]
    *_, outcomes, scores = zip(*result)
    baseline_auc = area_under_curve(
        outcomes, [mean(train_outcomes[group] or [0]) for *_, group in holdout_rows]
    )
    assert all(0 < score < 1 for score in scores)
    assert area_under_curve(outcomes, scores) >= baseline_auc - 0.03


def test_early_features_ignore_later_hits_and_single_class_model_still_scores(
    spark, tmp_path
):
    tablet = {"device": {"category": "tablet"}}
    post_cutoff_hit = tracking(
        at=10.000001, visitor="busy", logged="oui", type_page="tunnel", columns=tablet
    )
    hits = [hit(visitor=name) for name in ("idle", "busy", "fast")] + [
        post_cutoff_hit,
        purchase(10, visitor="fast"),
    ]
    features_df = propensity.build_early_session_features(flat(spark, hits))
    busy_row, idle_row = rows_of(features_df)
    assert busy_row[1:] == idle_row[1:]
    propensity.train(features_df, str(tmp_path / "model"))
    unseen_df = propensity.build_early_session_features(flat(spark, [post_cutoff_hit]))
    assert 0 < propensity.score(unseen_df, str(tmp_path / "model")).first().score < 0.5


def test_odds_ratios_minimise_penalised_loss(spark, site):
    sessions = site.select(
        """SELECT t.is_user_logged, device = 'desktop', device = 'tablet', t.univers_affichage = 'mobile',
                  t.sous_univers = 'terminal', demande_intention <> 'nr', true, t.is_converted
           FROM tracked_sessions t JOIN all_sessions USING (session_key, event_date)""",
        "tracked_sessions",
        "all_sessions",
    )
    values = np.array([[bool(value) for value in row] for row in sessions], dtype=float)
    design_matrix = values[:, :-1]
    outcomes = values[:, -1]
    result = {
        name: rest
        for name, *rest in rows_of(queries.conversion_drivers(spark, site.folder))
    }
    counts, ratios = zip(*(result[name] for name in [*FEATURES, "intercept"]))
    coefficients = np.log(ratios)
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ coefficients)) - outcomes
    ) + np.append(coefficients[:-1], 0)
    assert list(counts) == list(design_matrix.sum(axis=0))
    assert np.abs(gradient).max() < 1e-8


def test_odds_ratios_are_empty_for_single_class_input(spark):
    assert (
        compute_odds_ratios(
            enriched_tracked_sessions(flat(spark, make_group_hits(3, converted=0)))
        ).count()
        == 0
    )


def test_intent_imputation_is_no_worse_than_per_universe_majority_baseline(spark, site):
    columns = [
        "session_key",
        "event_date",
        "demande_intention",
        "univers_affichage",
        "sous_univers",
    ]
    counts_by_universe = defaultdict(Counter)
    scoring_rows = []
    for row in rows_of(site.expected("tracked_sessions"), *columns):
        if row[2] not in (None, "nr") and row[1] < FIRST_SCORED_DAY:
            counts_by_universe[row[3:]][row[2]] += 1
        else:
            scoring_rows.append(row)
    global_counts = sum(counts_by_universe.values(), Counter())
    result = rows_of(queries.intent_imputation(spark, site.folder))
    assert [row[:3] for row in result] == [row[:3] for row in scoring_rows]
    assert {row[3] for row in result} <= global_counts.keys()
    correct_count = sum(row[2] == row[3] for row in result)
    assert (
        correct_count
        >= sum(
            row[2] == most_common_label(counts_by_universe[row[3:]] or global_counts)
            for row in scoring_rows
        )
        > 0
    )


def test_no_intent_is_predicted_without_training_sessions(spark):
    sessions_df = tracked_sessions(flat(spark, make_group_hits(1)))
    assert rows_of(
        IntentModel.train(sessions_df.limit(0)).predict(sessions_df), "predicted_intent"
    ) == [(None,)]


def test_next_page_model_beats_transition_count_baseline(spark, site):
    transitions = rows_of(site.expected("page_moves"))
    counts_by_source = defaultdict(Counter)
    global_counts = Counter()
    for _, day, _, source, target in transitions:
        if day < FIRST_SCORED_DAY:
            counts_by_source[source][target] += 1
            global_counts[target] += 1
    result = rows_of(queries.next_page_prediction(spark, site.folder))
    assert [row[:5] for row in result] == [
        transition for transition in transitions if transition[1] >= FIRST_SCORED_DAY
    ]
    for *_, source, _, predicted in result:
        assert len(predicted) == len((global_counts.keys() & predicted) - {source}) == 3
    baseline = {
        source: sorted(
            global_counts.keys() - {source},
            key=lambda page: (
                -counts_by_source[source][page],
                -global_counts[page],
                page,
            ),
        )[:3]
        for source in {row[3] for row in result}
    }
    assert sum(row[4] in row[5] for row in result) > sum(
        row[4] in baseline[row[3]] for row in result
    )


def test_unseen_pages_fall_back_to_section_then_site_predictions(spark):
    train_transitions = [("/tv/a", "/tv/b")] + [("/x", "/home")] * 5
    model = NextPageModel.train(
        spark.createDataFrame(train_transitions, "from_page string, to_page string")
    )
    expected = {
        "/tv/new": ["/tv/b", "/home"],
        "/radio/new": ["/home", "/tv/b"],
        "/home": ["/tv/b"],
    }
    input_df = create_df(
        spark, [{"from_page": page} for page in expected], "from_page string"
    )
    assert dict(rows_of(model.predict(input_df))) == expected


def test_segments_have_low_inertia_and_report_distances_to_centroids(spark, site):
    sessions = site.select(
        """SELECT session_key, event_date, is_converted,
                  [ln(1 + page_views), ln(1 + (end_time - start_time) / 6e7), is_user_logged::INT, is_progressed::INT]
           FROM all_sessions""",
        "all_sessions",
    )
    result = rows_of(queries.session_segments(spark, site.folder))
    assert [(*row[:2], row[4]) for row in result] == [
        row[:3] for row in sorted(sessions)
    ]
    points = np.array([row[3] for row in sorted(sessions)])
    labels = np.array([row[2] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = [row[3] for row in result]
    assert squared_distances == pytest.approx(
        ((points - centroids[labels]) ** 2).sum(axis=1)
    )
    assert sum(squared_distances) <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("durations", "expected"),
    [([5, 5, 9], 2), ([1e-6 * n for n in range(6)] + [80_000], 5)],
)
def test_segment_count_is_capped_by_distinct_points_regardless_of_distance(
    spark, durations, expected
):
    hits = [
        hit(at=offset, session=session)
        for session, duration in enumerate(durations)
        for offset in (0, duration)
    ]
    assert sorted(
        set(rows_of(segments(all_sessions(flat(spark, hits))), "segment"))
    ) == [(n,) for n in range(expected)]


@pytest.mark.parametrize("seed", range(2))
def test_segment_inertia_is_within_20_percent_of_brute_force_optimum(spark, seed):
    rng = np.random.default_rng(seed)
    raw_features = rng.integers([9, 9, 2, 2], size=(8, 4))
    weights = rng.integers(1, 60, 8)
    points = np.column_stack([np.log1p(raw_features[:, :2]), raw_features[:, 2:]])
    membership_weights = (
        np.indices([5] * 8).reshape(8, -1).T[:, None] == np.arange(5)[:, None]
    ) * weights
    explained_sum_squares = ((membership_weights @ points) ** 2).sum(
        axis=2
    ) / membership_weights.sum(axis=2).clip(1)
    min_inertia = (
        weights @ (points**2).sum(axis=1) - explained_sum_squares.sum(axis=1).max()
    )
    rows = [
        {"kind": features} for features in raw_features.repeat(weights, axis=0).tolist()
    ]
    sessions_df = create_df(spark, rows, "kind array<bigint>").selectExpr(
        *(
            "'' AS session_key",
            "current_date AS event_date",
            "false AS is_converted",
            "0L AS start_time",
        ),
        *("kind[0] AS page_views", "kind[1] * 60000000 AS end_time"),
        *("kind[2] = 1 AS is_user_logged", "kind[3] = 1 AS is_progressed"),
    )
    assert (
        min_inertia - 1e-9
        <= segments(sessions_df).agg(F.sum("squared_distance")).first()[0]
        <= 1.2 * min_inertia
    )


def test_forecasts_beat_weekday_means(spark, site):
    history, actual = defaultdict(list), {}
    for page, day, session_count, _ in rows_of(site.expected("tracked_page_days")):
        history[page] += [(day.weekday(), session_count)] * (day < FIRST_FORECAST_DAY)
        actual[page, day] = session_count
    forecast_days = [FIRST_FORECAST_DAY + timedelta(offset) for offset in range(7)]
    result = rows_of(queries.forecast_entry_page_sessions(spark, site.folder))
    pages = sorted(
        page for page, observations in history.items() if len(observations) >= 14
    )
    assert [row[:3] for row in result] == [
        (page, day, actual.get((page, day))) for page in pages for day in forecast_days
    ]

    def predict_baseline(page, day):
        return mean(
            [n for weekday, n in history[page] if weekday == day.weekday()]
            or [n for _, n in history[page]]
        )

    eval_rows = [row for row in result if row[2] is not None]
    assert sum(abs(row[2] - row[3]) for row in eval_rows) < sum(
        abs(row[2] - predict_baseline(*row[:2])) for row in eval_rows
    )


def test_forecasts_skip_missing_days_and_ignore_future_data(spark):
    days = [
        day
        for offset in range(-28, 7)
        if (day := FIRST_FORECAST_DAY + timedelta(offset)).weekday() < 5
    ]
    series = {"/steady": (days, 40), "/idle": (days, 0), "/young": (days[7:], 40)}
    rows = [
        {
            "entry_page": page,
            "event_date": day,
            "total_sessions": level if day < FIRST_FORECAST_DAY else 999,
        }
        for page, (observed_days, level) in series.items()
        for day in observed_days
    ]
    page_days_df = create_df(
        spark, rows, "entry_page string, event_date date, total_sessions bigint"
    )
    forecasts = rows_of(
        forecast_sessions(page_days_df, FIRST_FORECAST_DAY),
        "entry_page",
        "forecast_sessions",
    )
    assert forecasts == [("/idle", 0.0)] * 7 + [("/steady", pytest.approx(40.0))] * 7


def test_shrinkage_is_skipped_when_large_groups_have_zero_rate_variance(spark):
    hits = [
        row
        for scale in (1, 2, 3)
        for row in make_group_hits(10 * scale, scale, f"g{scale}-", url=f"/{scale}")
    ] + make_group_hits(2)
    assert rows_of(
        shrunk_rates(tracked_sessions(flat(spark, hits))), "shrunk_rate"
    ) == [(10.0,)] * 3 + [(50.0,)]


def test_injected_conversion_drop_is_top_ranked_explanation(spark):
    rng, rows = Random(5), []
    for day in (date(2024, 4, 1), DAY - timedelta(days=1), DAY):
        for _ in range(12_000):
            row = {name: rng.choice([None, "a", "b"]) for name in DIMENSIONS}
            is_anomalous = day == DAY and (row["entry_page"], row["device"]) == (
                "a",
                None,
            )
            rows.append(
                row
                | {
                    "event_date": day,
                    "is_converted": rng.random() < (0.01 if is_anomalous else 0.2),
                }
            )
    sessions_df = create_df(
        spark,
        rows,
        " string, ".join([*DIMENSIONS, "event_date date, is_converted boolean"]),
    )
    top_row, *other_rows = explain_shifts(sessions_df).collect()
    assert [top_row[name] for name in ["event_date", "place", *DIMENSIONS]] == [
        DAY,
        1,
        "a",
        None,
        None,
        None,
        "(none)",
    ]
    assert top_row.segment == "entry_page = a and device = (none)"
    assert top_row.z_score > 10 and all(
        row.z_score < 4 and row.event_date == DAY for row in other_rows
    )

    rates = dict(
        rows_of(
            sessions_df.groupBy("event_date").agg(
                F.avg(F.col("is_converted").cast("int"))
            )
        )
    )
    baseline_rate = rates[DAY - timedelta(days=1)]
    segment_rows = [
        row
        for row in rows[12_000:]
        if (row["entry_page"], row["device"]) == ("a", None)
    ]
    excess_conversions = sum(
        (row["is_converted"] - baseline_rate) * (1 if row["event_date"] == DAY else -1)
        for row in segment_rows
    )
    assert top_row.rate_change == pytest.approx(100 * (rates[DAY] - baseline_rate))
    assert (
        top_row.contribution
        == pytest.approx(100 * excess_conversions / 12_000)
        == top_row.mix_effect + top_row.rate_effect
    )
    assert abs(top_row.mix_effect) < abs(top_row.rate_effect) / 20


def test_explanations_exclude_sessions_covered_by_higher_ranked_segments(
    spark, awkward
):
    sessions = awkward.select(
        """SELECT event_date, is_converted, [entry_page, id_tracking, univers_affichage, intent, device]
           FROM all_sessions LEFT JOIN (
               SELECT session_key, event_date,
                      first(demande_intention ORDER BY event_timestamp, demande_intention) AS intent
               FROM session_hits WHERE demande_intention <> 'nr' GROUP BY ALL) USING (session_key, event_date)""",
        "session_hits",
        "all_sessions",
    )
    result = queries.explain_conversion_shift(spark, awkward.folder).collect()
    covered_by_date = defaultdict(set)
    assert result
    for row in result:
        counts = Counter()
        for index, (day, converted, values) in enumerate(sessions):
            labels = ["(none)" if value is None else value for value in values]
            if index not in covered_by_date[row.event_date] and all(
                row[dim] in (None, label) for dim, label in zip(DIMENSIONS, labels)
            ):
                covered_by_date[row.event_date].add(index)
                lag_days = (row.event_date - day).days
                counts.update({(lag_days, "all"): 1, (lag_days, "won"): converted})
        actual = [
            row.sessions,
            row.converted_sessions,
            row.previous_sessions,
            row.previous_converted_sessions,
        ]
        assert actual == [
            counts[lag_days, metric] for lag_days in (0, 1) for metric in ("all", "won")
        ]
        assert row.contribution * row.rate_change > 0
