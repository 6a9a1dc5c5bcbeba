import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from entrylens.llm.corpus import read_table
from entrylens.llm.decision_list import Condition, Rule, learn_rules
from entrylens.llm.quality import fit_quality_rules, evaluate_quality, passes_quality
from entrylens.llm.queries import quality_verdicts
from tests.checking import assert_same_rows, final_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
UPPERCASE_RULE = Rule((Condition("capital_share", True, 0.5),))


def reference_quality_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(5)
    repeated_phrase = "a b c d e f g h i "
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], [9, 2, 2, 1], k=length))
        for length in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        *(
            f"{repeated_phrase}{generate_text(1, n_words)} {repeated_phrase}"
            for n_words in (42, 41)
        ),
    ]
    texts += [generate_text(2, 30_000) + " " + generate_text(2, 5000)]
    verdicts_df = evaluate_quality(
        with_clashing_columns(documents(spark, enumerate(texts))), []
    )
    assert rows_of(verdicts_df, *BASE_COLUMNS) == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_quality_verdicts_matches_reference_sql_without_python_udfs_or_shuffles(
    spark, shop
):
    verdicts_df = quality_verdicts(spark, shop.folder)
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS),
        run_reference_sql("base_text_counts", shop.folder),
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", final_plan(verdicts_df))


def test_fitted_rules_generalise_to_held_out_documents(spark, shop):
    documents_df, labels_df = (
        read_table(spark, shop.folder, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(documents_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = evaluate_quality(documents_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    verdicts = [
        row[1:]
        for row in rows_of(held_out_df, "base_failed", "kept", "quality")
        if not row[0]
    ]
    assert np.mean([kept for kept, quality in verdicts if quality]) > 0.97
    assert np.mean([kept for kept, quality in verdicts if not quality]) < 0.1


def test_learn_rules_recovers_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(6)
    features = dict(zip("xyzw", rng.random((4, 6000))))
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.99
    )
    assert sorted(
        sorted({condition.measure for condition in rule.conditions})
        for rule in rules[:2]
    ) == [["x", "y"], ["z"]]
    assert len(rules) <= 3 and learn_rules(features, rng.random(6000) < 0.1) == ()


def test_evaluate_quality_reports_first_matching_rule_and_agrees_with_filter(spark):
    rules = [
        UPPERCASE_RULE,
        Rule((Condition("n_words", True, 30), Condition("digit_share", False, 0.0))),
    ]
    rows = [
        (None, generate_text(1, 25)),
        (1, generate_text(2, 40).upper()),
        (2, generate_text(3, 40)),
        (3, None),
        (None, generate_text(1, 25)),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    assert rows_of(evaluate_quality(input_df, rules), "doc_id", "kept", "rule") == [
        *[(None, True, None)] * 2,
        (1, False, "capital_share > 0.5"),
        (2, False, "n_words > 30 and digit_share <= 0"),
        (3, False, None),
    ]
    assert (
        rows_of(input_df.where(passes_quality(F.col("text"), rules)), "doc_id", "kept")
        == [(None, "mine")] * 2
    )


def test_fit_returns_no_rules_without_both_label_classes(spark):
    documents_df = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(9)]
    )
    for labels in (
        [],
        [(1, 1), (2, None), (None, 0), (99, 0)],
        [(1, 0), (1, 1), (2, 0)],
    ):
        assert (
            fit_quality_rules(
                documents_df, table(spark, labels, "doc_id long, quality int")
            )
            == ()
        )
    assert evaluate_quality(documents(spark, []), [UPPERCASE_RULE]).count() == 0
