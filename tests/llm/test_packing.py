import random
import zlib
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from entrylens.llm.arrays import to_bytes
from entrylens.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from entrylens.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from entrylens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_plan,
)
from entrylens.llm.word_cache import CutTexts, WordCache
from tests.checking import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


@cache
def tokenizer(file_name):
    return Tokenizer.from_file(tokenizer_path(file_name))


def encode_text(text, file_name=BYTE_BPE_FILE):
    return [*tokenizer(file_name).encode(text or "", add_special_tokens=False).ids, 0]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def optimal_bin_count(sizes, capacity):
    @cache
    def find_min_bins(item_index, free_space):
        if item_index == len(sizes):
            return len(free_space)
        size = sizes[item_index]
        states = [
            (*free_space[:i], free - size, *free_space[i + 1 :])
            for i, free in enumerate(free_space)
            if free >= size
        ]
        return min(
            find_min_bins(item_index + 1, tuple(sorted(state)))
            for state in [*states, (*free_space, capacity - size)]
        )

    return find_min_bins(0, ())


def assert_valid(bins, sizes, capacity):
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def assert_gapless(packed_df, capacity):
    for _, chunks in groupby(
        rows_of(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        total_length = 0
        for _, offset, length in chunks:
            assert offset == total_length
            total_length += length
        assert total_length <= capacity


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=11)
    | st.lists(st.integers(7, 21), min_size=7, max_size=12)
)
def test_exhaustive_search_is_optimal_and_respects_lower_bound(sizes):
    bins = complete_bins(sizes, 40, effort=10**6)
    assert_valid(bins, sizes, 40)
    assert (
        bin_count_lower_bound(sizes, 40)
        <= len(bins)
        == optimal_bin_count(sorted(sizes, reverse=True), 40)
    )


@pytest.mark.parametrize("effort", [0, 1, 50, 20_000])
def test_bin_completion_is_never_worse_than_best_fit_and_better_at_high_effort(effort):
    sizes = random.Random(1).choices(range(300, 1000), k=900)
    bins = complete_bins(sizes, 2048, effort)
    best_fit = best_fit_decreasing(sizes, 2048)
    assert_valid(bins, sizes, 2048)
    assert len(bins) < len(best_fit) if effort == 20_000 else len(bins) <= len(best_fit)


def test_chunks_match_tokenizer_ids_and_only_long_documents_are_split(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000),
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "another")]
    expected = []
    for doc_id, text in rows:
        ids = encode_text(text)
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(as_bytes(ids[start:end])),
                )
            )
    packed_df = build_packing_plan(
        with_clashing_columns(documents(spark, rows)), tokenizer_path(BYTE_BPE_FILE)
    )
    actual = rows_of(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_gapless(packed_df, 2048)


@pytest.mark.parametrize("file_name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_whitespace_heavy_texts_match_full_text_tokenization(spark, file_name):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x1c",
        "a",
        "é",
        "'s",
        "1",
        "!",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(14)))
        for _ in range(1500)
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, enumerate(texts)).coalesce(1), tokenizer_path(file_name)
    )
    assert rows_of(chunks_df, "doc_id", "ids") == list(
        enumerate(as_bytes(encode_text(text, file_name)) for text in texts)
    )


def test_sequences_from_multiple_pools_contain_every_chunk_at_its_offset(spark):
    input_df = documents(
        spark,
        [(7, "the same row")] * 40
        + [(seed, generate_text(seed, seed % 30)) for seed in range(80)],
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(input_df, tokenizer_path(BYTE_BPE_FILE), 64),
        64,
        pool_size=40,
    )
    assert_gapless(packed_df, 64)
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    chunks = rows_of(packed_df, "sequence_id", "offset", "ids")
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, ids in chunks
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(len(ids) for *_, ids in chunks)
        > 0.9 * 4 * 64 * len(sequences)
    )


def test_word_cache_eviction_preserves_token_ids():
    cache_misses = []
    word_cache = WordCache(
        lambda words: cache_misses.extend(words)
        or [list(word.encode()) for word in words],
        capacity=4,
    )
    for text in [" a b a", " a c d e", " a b f"]:
        content, offsets = to_bytes(pa.array([text, None]))
        assert word_cache.encode(
            CutTexts.at(content, offsets, content == 32)
        ).to_pylist() == [list(text.encode()), []]
    assert cache_misses.count(" a") == 1


def test_empty_input_returns_no_chunks_and_invalid_lengths_raise(spark):
    assert (
        build_packing_plan(documents(spark, []), tokenizer_path(BYTE_BPE_FILE)).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(table(spark, [(5,), (None,), (9,)], "length long"), capacity=8)
