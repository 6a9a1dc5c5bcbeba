import random
from itertools import combinations

import numpy as np
import pytest

from entrylens.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from entrylens.llm.prefix_filter import select_prefix_shingles
from entrylens.llm.queries import near_duplicates
from entrylens.llm.set_links import confirmed_links
from entrylens.llm.similarity_sketch import EMPTY_BIN, sketch_sets
from tests.checking import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    lowered_words_of,
    generate_text,
    table,
    with_clashing_columns,
)


def reference_clusters(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(lowered_words_of, texts)
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged_labels = {labels[left_id], labels[right_id]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_fill_all_bins_and_match_minhash_accuracy(size):
    elements = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    full_sketches = sketch_sets(list(elements), 128)
    subset_sketches = sketch_sets(list(elements[:, : size * 4 // 5]), 128)
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert (full_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    assert similarity.mean() == pytest.approx(
        0.8, abs=0.01
    ) and similarity.std() < 1.15 * np.sqrt(0.8 * 0.2 / 128)


def test_sketch_is_batch_independent_and_union_is_elementwise_minimum():
    elements = np.arange(400, dtype=np.uint64)
    singleton, rest, empty, union = sketch_sets(
        [elements[:1], elements[1:], elements[:0], elements], 64
    )
    assert (singleton != EMPTY_BIN).all() and (empty == EMPTY_BIN).all()
    assert (union == np.minimum(singleton, rest)).all() and (
        singleton == sketch_sets([elements[:1]], 64)
    ).all()


@pytest.mark.parametrize("tile_shingles", [1500, 500_000])
def test_clusters_match_brute_force_on_chains_templates_and_threshold_cases(
    spark, monkeypatch, tile_shingles
):
    monkeypatch.setattr("entrylens.llm.set_links.BROADCAST_ROWS", tile_shingles // 100)
    words = [f"w{i}" for i in range(400)]
    texts = [
        *(
            apply_random_edits(generate_text(1, 120), seed % 6, seed)
            for seed in range(90)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            generate_text(2, 70) + " " + generate_text(seed, 4 + seed % 20)
            for seed in range(100, 160)
        ),
        *(" ".join(words[300:end]) for end in (324, 320)),
        *(" ".join(words[340:end]) for end in (364, 359)),
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
    ]
    random.Random(13).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(tile_shingles=tile_shingles),
    )
    assert rows_of(clusters_df) == reference_clusters(texts, 5)


def test_clusters_templated_pages_without_oversized_candidate_groups(
    spark, monkeypatch
):
    def make_page(template_seed, prefix, num_unique_words):
        return " ".join(
            [
                generate_text(template_seed, 84),
                *(f"{prefix}.{i}" for i in range(num_unique_words)),
            ]
        )

    def confirmed_links_spy(tiling, *args):
        captured_tilings.append(tiling)
        return confirmed_links(tiling, *args)

    captured_tilings = []
    monkeypatch.setattr(
        "entrylens.llm.near_duplicates.confirmed_links", confirmed_links_spy
    )
    below_threshold_texts = [make_page(1, f"a{i}", 11 + i % 10) for i in range(200)]
    near_duplicate_texts = [f"{text} again" for text in below_threshold_texts[::20]]
    hub_and_spoke_texts = [
        *(make_page(2, f"b{i}", 11 + i % 10) for i in range(200)),
        make_page(2, "hub", 5),
    ]
    texts = [*below_threshold_texts, *near_duplicate_texts, *hub_and_spoke_texts]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_shingles=1500)
    )
    assert rows_of(clusters_df) == reference_clusters(texts, 5)
    assert [tiling.crowded_count for tiling in captured_tilings] == [0, 0, 0]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_always_share_a_prefix_shingle(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(300)]
    input_df = table(
        spark, enumerate(map(list, shingle_sets)), "node long, shingles array<long>"
    )
    prefixes = [set() for _ in shingle_sets]
    for node, shingle in rows_of(
        select_prefix_shingles(input_df, percent), "node", "shingle"
    ):
        prefixes[node].add(shingle)
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        assert prefixes[left_id] & prefixes[right_id] or 100 * len(
            left & right
        ) < percent * len(left | right)


def test_query_matches_reference_sql(spark, shop):
    assert_same_rows(
        near_duplicates(spark, shop.folder),
        run_reference_sql("shingle_classes", shop.folder),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(3, 40_000)
    rows = [
        (None, "a b"),
        (None, "alone"),
        (1, "A  b"),
        (1, "A  b"),
        (1, "c"),
        (2, None),
        (3, None),
        (4, long_text),
    ]
    input_df = with_clashing_columns(
        documents(spark, [*rows, (5, apply_random_edits(long_text, 50, 1))])
    )
    deduped_df = remove_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert rows_of(deduped_df, "doc_id", "text", "kept") == [
        (*row, "mine") for row in (rows[1], *rows[3:])
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
