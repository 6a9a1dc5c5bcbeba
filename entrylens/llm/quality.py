"""Quality filtering with interpretable rules: two fixed rules, followed by a decision list learned from labels.

Features and rules are evaluated with built-in Spark expressions during the scan, without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.llm.columns import let
from entrylens.llm.decision_list import Rule, first_match, learn_rules
from entrylens.llm.text_statistics import text_counts, text_features

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> tuple[Rule, ...]:
    """Learn rejection rules from at most `max_examples` labelled documents, sampled by id hash.

    Label 0 marks a bad document. Null ids and labels are ignored, an id with multiple labels uses the lowest, and
    rows are deduplicated. Returns no rules unless the sample contains both good and bad examples.
    """
    sample_order = F.xxhash64("id"), "id"
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"),
            (F.col(label_column).cast("int") == 0).alias("is_bad"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("is_bad").alias("is_bad"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "id")
    text_stats = labelled_texts.select(
        "id", "is_bad", text_counts(F.col("text")).alias("counts")
    )
    features = text_features(F.col("counts"))
    examples = (
        text_stats.distinct()
        .orderBy(*sample_order, "counts")
        .limit(max_examples)
        .select("is_bad", *features.values())
    )
    is_bad, *feature_values = (
        np.array(examples.collect(), float).reshape(-1, 1 + len(features)).T
    )
    return learn_rules(dict(zip(features, feature_values)), is_bad.astype(bool))


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `text_counts` fields, `base_failed`, `kept`, and the first matching learned `rule`.

    Text fails the base rules if it has fewer than 20 words (including null or empty text) or over 30 percent of its
    words in repeated windows. A row is kept if it passes the base rules and matches no learned rule. Rows are
    evaluated independently on their full text, even with null or duplicate ids. Other columns are dropped.
    """
    text_stats = documents.select(
        F.col(id_column).alias("id"), text_counts(F.col(text_column)).alias("counts")
    )
    result_columns = _build_verdict_columns(F.col("counts"), rules)
    return text_stats.select(
        F.col("id").alias(id_column),
        "counts.*",
        *(result_columns[name].alias(name) for name in result_columns),
    )


def passes_quality(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the `kept` predicate of `evaluate_quality`, for filtering a DataFrame while preserving its columns."""
    return let(
        text_counts(text), lambda counts: _build_verdict_columns(counts, rules)["kept"]
    )


def _build_verdict_columns(counts: Column, rules: Sequence[Rule]) -> dict[str, Column]:
    word_count = counts["n_words"]
    base_failed = (word_count < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )
    matched_rule = first_match(rules, text_features(counts))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rule": matched_rule,
    }
