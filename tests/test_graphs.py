"""Check graph operators and analyses against dense linear algebra and graph search reference implementations."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from entrylens import all_sessions
from entrylens.analysis import channel_paths
from entrylens.analysis.queries import (
    channel_removal_attribution,
    page_conversion_probability,
    page_importance,
)
from entrylens.operators import network, propagation
from entrylens.operators.components import connected_components
from entrylens.sources.schemas import TRACKING_CODE_SCHEMA
from tests.builders import DAY, flat, create_df, purchase, tracking
from tests.checking import rows_of

BUY, LEAVE, START = object(), object(), object()


def create_edges_df(spark, edges):
    rows = [dict(zip(("source", "target", "weight"), edge)) for edge in edges]
    return create_df(spark, rows, "source bigint, target bigint, weight double")


def exact_purchase_probabilities(transition_counts: Counter) -> dict:
    """Return the exact probability of reaching BUY from each Markov chain state, given the transition counts."""
    state_index = {
        state: i for i, state in enumerate({source for source, _ in transition_counts})
    }
    matrix = np.zeros((len(state_index), len(state_index)))
    purchase_counts = np.zeros(len(state_index))
    for (source, target), count in transition_counts.items():
        matrix[state_index[source], state_index[source]] += count
        purchase_counts[state_index[source]] += count * (target is BUY)
        if target in state_index:
            matrix[state_index[source], state_index[target]] -= count
    return dict(zip(state_index, np.linalg.solve(matrix, purchase_counts)))


@pytest.mark.parametrize(
    ("edges_per_batch", "edges_per_chunk"), [("1", 20), ("10000", 200_000)]
)
def test_connected_components_on_long_chain_star_and_ring(
    spark, set_conf, monkeypatch, edges_per_batch, edges_per_chunk
):
    monkeypatch.setattr(
        "entrylens.operators.components.EDGES_PER_CHUNK", edges_per_chunk
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    node_ids = Random(1).sample(range(10_000), 900)
    chain = node_ids[:600]
    star = node_ids[600:880]
    ring = node_ids[880:899]
    isolated_node = node_ids[899]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring * 2),
        (isolated_node, isolated_node),
        (isolated_node, None),
    ]
    edges_df = create_df(
        spark,
        [{"left": left, "right": right} for left, right in edges],
        "left bigint, right bigint",
    )
    component_rows = rows_of(connected_components(edges_df), "component", "node")
    components = [
        sorted(node for _, node in members)
        for _, members in groupby(component_rows, key=lambda row: row[0])
    ]
    assert sorted(components) == sorted(map(sorted, [chain, star, ring]))


def test_hop_distances_on_long_chain_ladder_and_unreachable_ring(spark):
    ladder = [
        (node, node + offset) for node in range(700, 720) for offset in (1, 2, -1)
    ]
    edges = [*pairwise(range(701)), *ladder, (800, 801), (801, 802), (802, 800)]
    expected = dict.fromkeys({node for edge in edges for node in edge}) | {
        0: 0,
        300: 0,
        900: 0,
    }
    queue = [0, 300, 900]
    nodes_df = create_df(
        spark,
        [{"node": n, "is_origin": n in queue} for n in expected],
        "node bigint, is_origin boolean",
    )
    for node in queue:
        for target in [
            target
            for source, target in edges
            if source == node and expected[target] is None
        ]:
            expected[target] = expected[node] + 1
            queue.append(target)
    assert (
        dict(
            rows_of(propagation.hop_distances(nodes_df, create_edges_df(spark, edges)))
        )
        == expected
    )


def test_solve_linear_on_hub_long_chain_and_near_singular_cycle_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(network, "BROADCAST_NODES", 0)
    monkeypatch.setattr(network, "EDGES_PER_LANE", 150)
    edges = [(0, 1, 1.0), (1, 0, 0.5), (0, 0, 0.49999), (2, 1, 0.5)]
    edges += [(0, leaf, 0.001) for leaf in range(3, 400)] + [
        (node, node + 1, 1.0) for node in range(399, 699)
    ]
    base = np.random.default_rng(1).random(700) / 1e5
    matrix = np.eye(700)
    for source, target, weight in edges:
        matrix[target, source] -= weight
    nodes_df = create_df(
        spark,
        [{"node": node, "base": value} for node, value in enumerate(base)],
        "node bigint, base double",
    )
    values = [
        value
        for _, value in rows_of(
            propagation.solve_linear(nodes_df, create_edges_df(spark, edges))
        )
    ]
    assert values == pytest.approx(np.linalg.solve(matrix, base), abs=1e-9)


def test_page_importance_matches_exact_pagerank(spark, site):
    edges = rows_of(site.expected("transitions"), "from_page", "to_page", "share")
    page_index = {
        page: i for i, page in enumerate({page for edge in edges for page in edge[:2]})
    }
    num_pages = len(page_index)
    transition_matrix = np.zeros((num_pages, num_pages))
    for source, target, share in edges:
        transition_matrix[page_index[target], page_index[source]] = share
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / num_pages
    expected = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_matrix,
        np.full(num_pages, 0.15 / num_pages),
    )
    assert dict(rows_of(page_importance(spark, site.folder))) == pytest.approx(
        dict(zip(page_index, expected)), rel=1e-8
    )


def test_conversion_probability_matches_exact_markov_chain_solution(spark, awkward):
    paths = awkward.select(
        """SELECT list(page ORDER BY event_timestamp, page), is_converted
           FROM session_hits JOIN all_sessions USING (session_key, event_date)
           WHERE is_view AND page IS NOT NULL AND (NOT is_converted OR event_timestamp <= purchase_time)
           GROUP BY session_key, event_date, is_converted""",
        "session_hits",
        "all_sessions",
    )
    walks = [
        [page for page, _ in groupby(pages)] + [BUY if converted else LEAVE]
        for pages, converted in paths
    ]
    result = rows_of(page_conversion_probability(spark, awkward.folder))
    assert {page: count for page, count, _ in result} == Counter(
        page for walk in walks for page in walk[:-1]
    )
    expected = exact_purchase_probabilities(
        Counter(transition for walk in walks for transition in pairwise(walk))
    )
    assert {page: probability for page, _, probability in result} == pytest.approx(
        expected, abs=1e-9
    )


def test_removal_effects_match_markov_chain_solved_without_each_channel(spark, site):
    visitor_histories = site.select(
        """SELECT list((channel, is_converted) ORDER BY start_time, session_key, event_date)
           FROM session_channels GROUP BY user_pseudo_id""",
        "session_channels",
    )
    transition_counts = Counter()
    for (sessions,) in visitor_histories:
        channels, converted = zip(*sessions)
        path = (
            [*channels[: converted.index(True) + 1], BUY]
            if any(converted)
            else [*channels, LEAVE]
        )
        transition_counts.update(pairwise([START, *path]))
    expected_effects = {}
    for channel in {source for source, _ in transition_counts} - {START}:
        remaining_counts = Counter(
            {
                transition: count
                for transition, count in transition_counts.items()
                if transition[0] != channel
            }
        )
        expected_effects[channel] = (
            1
            - exact_purchase_probabilities(remaining_counts)[START]
            / exact_purchase_probabilities(transition_counts)[START]
        )
    credit_per_effect = sum(
        count for (_, target), count in transition_counts.items() if target is BUY
    ) / sum(expected_effects.values())
    result = rows_of(channel_removal_attribution(spark, site.folder))
    assert {channel: effect for channel, effect, _ in result} == pytest.approx(
        expected_effects
    )
    assert [credit for *_, credit in result] == pytest.approx(
        [effect * credit_per_effect for _, effect, _ in result]
    )


def test_removal_effects_with_non_converting_channels_or_no_purchases(spark):
    tracking_codes_df = create_df(
        spark,
        [{"id_tracking": "code", "valid_from": DAY, "channel": "email"}],
        TRACKING_CODE_SCHEMA,
    )

    def collect_effects(hits):
        return rows_of(
            channel_paths.compute_removal_effects(
                all_sessions(flat(spark, hits)), tracking_codes_df
            )
        )

    assert collect_effects([tracking(), purchase(visitor="w")]) == [
        ("email", 0.0, 0.0),
        ("untracked", 1.0, 1.0),
    ]
    assert collect_effects([tracking()]) == [("email", None, None)]
    assert collect_effects([]) == []


def test_removal_effects_with_501_channels(spark):
    """Each of 500 channels starts two paths: one drops off and the other converts through a shared channel."""
    codes = ["shared", *(f"c{i:03}" for i in range(500))]
    code_rows = [
        {"id_tracking": code, "valid_from": DAY, "channel": code} for code in codes
    ]
    tracking_codes_df = create_df(spark, code_rows, TRACKING_CODE_SCHEMA)
    hits = [
        row
        for code in codes[1:]
        for row in (
            tracking(code, visitor=f"leaves-{code}"),
            tracking(code, visitor=code),
            tracking("shared", 10, visitor=code, session=2),
            purchase(11, visitor=code, session=2),
        )
    ]
    result = rows_of(
        channel_paths.compute_removal_effects(
            all_sessions(flat(spark, hits)), tracking_codes_df
        )
    )
    assert [row[0] for row in result] == sorted(codes)
    assert np.array([row[1:] for row in result]) == pytest.approx(
        np.array([(1 / 500, 0.5)] * 500 + [(1, 250)])
    )
