import math

import numpy as np
import pytest

from entrylens.llm.corpus import read_table
from entrylens.llm.kd_tree import KdTree, PointIndex
from entrylens.llm.neighbours import (
    _Cells,
    chi_square_quantile,
    find_nearest_neighbours,
)
from entrylens.llm.queries import similar_embeddings
from tests.checking import rows_of
from tests.llm.corpora import table, with_clashing_columns


def embeddings(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def recall(neighbours_df, vectors, k):
    """Return recall@k using every 20th vector as a query, and assert that scores and ordering match brute force."""
    rows = rows_of(neighbours_df, "query_id", "rank", "vec_id", "score")
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranking = [
            vec_id
            for vec_id in np.lexsort((np.arange(len(vectors)), -scores))
            if vec_id != query_id
        ]
        _, ranks, ids, actual_scores = zip(*(row for row in rows if row[0] == query_id))
        assert list(ranks) == list(range(1, k + 1)) and list(ids) == [
            vec_id for vec_id in ranking if vec_id in ids
        ]
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(ranking[:k]))
    return hits / len(rows)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 16) == pytest.approx(26.296, abs=1e-3)
    assert chi_square_quantile(0.99, 1) == pytest.approx(6.635, abs=1e-3)


def test_index_returns_all_points_sorted_by_distance():
    rng = np.random.default_rng(7)
    points = np.vstack([rng.normal(size=(900, 4)), np.ones((100, 4))])
    for query in rng.normal(size=(5, 4)) * 2:
        distances, indices = map(
            np.concatenate,
            zip(*PointIndex(points, leaf_size=8).nearest_points(query, step=5)),
        )
        assert sorted(indices) == list(range(1000))
        assert distances == pytest.approx(np.sort(((points - query) ** 2).sum(axis=1)))


def test_leaf_distances_are_lower_bounds_that_prune_most_leaves():
    points = np.random.default_rng(8).random((2000, 3))
    tree = KdTree(points, leaf_size=10)
    bounds = {leaf: distance for distance, leaf in tree.nearest_leaves(points[0])}
    distances = ((points - points[0]) ** 2).sum(axis=1)
    assert all(
        bounds[leaf] <= distance + 1e-12
        for leaf, distance in zip(tree.leaves_of(points), distances)
    )
    assert (
        len(bounds) == tree.leaves
        and np.mean(np.array(list(bounds.values())) < 0.01) < 0.1
    )


def test_query_meets_recall_target_on_shop_embeddings(spark, shop):
    vectors = np.array(
        [
            row[1]
            for row in rows_of(
                read_table(spark, shop.folder, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert recall(similar_embeddings(spark, shop.folder), vectors, 20) >= 0.95


def test_meets_recall_target_with_many_cells_unequal_norms_and_skew(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=3000)] + 0.4 * rng.normal(
        size=(3000, 24)
    )
    vectors *= rng.uniform(0.5, 1.5, (3000, 1))
    vectors[::3] = 1.5 * vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        df,
        df.filter("vec_id % 20 = 0"),
        10,
        projections=8,
        cell_rows=150,
        max_sample=300,
    )
    assert recall(neighbours_df, vectors, 10) >= 0.95


def test_skewed_queries_are_split_across_blocks_and_return_correct_neighbours(
    spark, monkeypatch
):
    block_dfs, original_blocks = [], _Cells.blocks
    monkeypatch.setattr(
        _Cells,
        "blocks",
        lambda *args: block_dfs.append(original_blocks(*args)) or block_dfs[-1],
    )
    vectors = np.random.default_rng(10).normal(size=(200, 8))
    query_ids = range(1000, 1600)
    queries_df = embeddings(
        spark, [(query_id, vectors[0].tolist()) for query_id in query_ids]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, enumerate(vectors.tolist())),
        queries_df,
        3,
        0.9999,
        cell_rows=50,
    )
    top_ids = np.argsort(-vectors @ vectors[0])[:3].tolist()
    expected = [
        (query_id, *neighbour)
        for query_id in query_ids
        for neighbour in enumerate(top_ids, 1)
    ]
    assert rows_of(neighbours_df, "query_id", "rank", "vec_id") == expected
    for block_df in block_dfs:
        assert max(
            rows_of(
                block_df.filter("floor IS NOT NULL").groupBy("block").count(), "count"
            )
        ) < (100,)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (8, [2.0]),
        (7, [0.0, 2.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid),
    ]
    input_df = with_clashing_columns(embeddings(spark, rows))
    expected = [
        (7, 1, 9, 2.0),
        (7, 2, 8, 0.0),
        (8, 1, 9, 2.0),
        (8, 2, 7, 0.0),
        (9, 1, 7, 2.0),
        (9, 2, 8, 2.0),
    ]
    assert rows_of(find_nearest_neighbours(input_df, input_df)) == expected


def test_empty_corpus_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    assert [
        find_nearest_neighbours(*dfs).count()
        for dfs in ((empty_df, single_row_df), (single_row_df, empty_df))
    ] == [0, 0]
