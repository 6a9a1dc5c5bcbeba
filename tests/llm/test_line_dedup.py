import random
from os.path import commonprefix

import pytest

from entrylens.llm.line_dedup import dedupe_lines, remove_duplicate_lines
from entrylens.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from tests.checking import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def longest_previous_factors(sequences):
    """Return, in position order, the length of each suffix's longest common prefix with any earlier suffix."""
    suffixes = {
        (seq_id, i): symbols[i:]
        for seq_id, symbols in enumerate(sequences)
        for i in range(len(symbols))
    }
    return {
        pos: max(
            (
                len(commonprefix([suffix, other]))
                for other_pos, other in suffixes.items()
                if other_pos < pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }


def reference_line_dedup(texts, min_chars):
    doc_lines = [(text or "").split("\n") for text in texts]
    nonblank_indices = [
        [i for i, line in enumerate(lines) if split_words(line)] for lines in doc_lines
    ]
    nonblank_lines = [
        [lines[i] for i in indices]
        for lines, indices in zip(doc_lines, nonblank_indices)
    ]
    removed_by_doc = [set() for _ in texts]
    for (doc_id, offset), length in longest_previous_factors(nonblank_lines).items():
        if (
            length
            and sum(map(len, nonblank_lines[doc_id][offset : offset + length]))
            >= min_chars
        ):
            removed_by_doc[doc_id].update(
                range(
                    nonblank_indices[doc_id][offset],
                    nonblank_indices[doc_id][offset + length - 1] + 1,
                )
            )
    return [
        (
            text
            and "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        )
        for text, lines, removed in zip(texts, doc_lines, removed_by_doc)
    ]


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    samples = [
        rng.choices([0, 1, 2], [6, 3, 1], k=rng.randint(1, 14)) for _ in range(25)
    ]
    return [
        *samples,
        [0] * 21,
        samples[3] + samples[4],
        samples[3] + samples[4] + [2],
        samples[5],
        [0, 1] * 8,
    ]


@pytest.fixture(scope="module")
def suffixes(spark, sequences):
    return build_suffix_array(
        table(spark, enumerate(sequences), "sequence long, symbols array<long>"),
        first_width=3,
    )


def test_suffix_array_is_sorted_with_exact_lcp(sequences, suffixes):
    slots, seq_ids, offsets, lcp = zip(
        *rows_of(suffixes.rows, "slot", "sequence", "offset", "lcp")
    )
    actual = [sequences[seq_id][offset:] for seq_id, offset in zip(seq_ids, offsets)]
    assert list(slots) == list(range(suffixes.size))
    assert actual == sorted(
        symbols[i:] for symbols in sequences for i in range(len(symbols))
    )
    assert list(lcp) == [len(commonprefix(pair)) for pair in zip([[], *actual], actual)]


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_finds_matches_across_block_boundaries(sequences, suffixes, block):
    expected = [
        (*pos, length)
        for pos, length in longest_previous_factors(sequences).items()
        if length
    ]
    assert rows_of(find_longest_previous_matches(suffixes, block)) == expected


def test_dedupe_lines_with_min_chars_matches_brute_force(spark):
    rng = random.Random(4)
    lines = [
        "",
        " \r",
        "}",
        "short",
        "twelve chars",
        "ünïcödé line ✓",
        generate_text(1, 9),
    ]
    texts = [
        "\n".join(rng.choices([*lines, generate_text(seed, 3)], k=rng.randrange(12)))
        for seed in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[7], "\n".join(["again"] * 14)]
    actual = rows_of(
        dedupe_lines(documents(spark, enumerate(texts)), min_chars=20),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert [row[1:] for row in actual] == reference_line_dedup(texts, 20)


def test_removes_short_lines_only_in_duplicate_spans_and_preserves_columns(spark):
    passage = generate_text(2, 60)
    rows = [
        (1, f"Title\n{passage}\nEnd"),
        (1, f"Title\n{passage}\nEnd"),
        (2, f"End\nown\nTitle\n\n{passage}\nother"),
        (3, f"{passage}\n"),
        (4, None),
        (None, f"{passage}\nlast"),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_duplicate_lines(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected = [(None, "last"), rows[0], rows[0], (2, "End\nown\nother"), (4, None)]
    assert rows_of(deduped_df, "doc_id", "text", "result") == [
        (*row, "mine") for row in expected
    ]


def test_keeps_frequent_short_headers_and_footers_only_in_first_document(spark):
    # The header and the 30-character footer are synthetic.
    texts = [
        f"Menu\n{generate_text(seed, 20)}\nAll rights kept by Kalo Minura"
        for seed in range(30)
    ]
    actual = rows_of(
        dedupe_lines(documents(spark, enumerate(texts))),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert actual == [
        (0, texts[0], 0),
        *((seed, generate_text(seed, 20), 2) for seed in range(1, 30)),
    ]


def test_keeps_duplicates_only_for_infrequent_short_single_words(spark):
    retained_cases = {"nine": 9, "w" * 15: 2}
    removed_cases = {"ten": 10, "w" * 16: 2, "a b": 2, "x\ny": 2}
    spans = [
        span
        for span, count in (retained_cases | removed_cases).items()
        for _ in range(count)
    ] + ["y\nx"]
    texts = [f"own {doc_id}\n{span}" for doc_id, span in enumerate(spans)]
    expected = [
        (
            doc_id,
            (
                f"own {doc_id}"
                if span in removed_cases and span in spans[:doc_id]
                else texts[doc_id]
            ),
        )
        for doc_id, span in enumerate(spans)
    ]
    assert (
        rows_of(dedupe_lines(documents(spark, enumerate(texts))), "doc_id", "text")
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats"), (2, None)]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert rows_of(dedupe_lines(documents(spark, rows))) == [
        (*row, 0, []) for row in rows
    ]
