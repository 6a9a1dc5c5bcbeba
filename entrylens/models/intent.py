"""Intent imputation for sessions with no stated intent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import most_frequent_value, sum_columns
from entrylens.operators.sessions import UNIVERSE_COLUMNS
from entrylens.runtime import materialise

# Grouping columns for tracked sessions, from coarsest to finest; each level extends the previous one.
CONTEXTS = (
    UNIVERSE_COLUMNS,
    [*UNIVERSE_COLUMNS, "is_user_logged"],
    [*UNIVERSE_COLUMNS, "is_user_logged", "id_tracking"],
)


@dataclass(frozen=True)
class IntentModel:
    """A pruned decision tree with a fixed split order, stored as one rule table per level.

    Training uses aggregations and prediction uses joins, so both labels and contexts can have high cardinality.
    """

    fallback: str | None
    rules: Sequence[DataFrame] = ()

    @classmethod
    def train(cls, labelled_sessions: DataFrame, min_z: float = 2.0) -> IntentModel:
        """Learn the most frequent `demande_intention` per context.

        Below the first level, a context gets a rule only if its most frequent label leads the inherited one by more
        than `min_z` standard errors. This stops noisy, small contexts from overriding rules learned from larger ones.
        """
        label = F.col("demande_intention").alias("label")
        label_counts = materialise(
            labelled_sessions.groupBy(*CONTEXTS[-1], label).agg(
                F.count("*").alias("votes")
            ),
            "intents",
        )
        model = cls(
            label_counts.groupBy("label")
            .agg(*sum_columns("votes"))
            .agg(most_frequent_value("label", "votes"))
            .first()[0]
        )
        for level, columns in enumerate(CONTEXTS):
            rules = model._rules_for(columns, label_counts, min_z if level else 0.0)
            model = cls(model.fallback, [*model.rules, materialise(rules, "rules")])
        return model

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add `predicted_intent` from the most specific matching rule, falling back to the most frequent label."""
        sessions = sessions.withColumn(
            "predicted_intent", F.lit(self.fallback).cast("string")
        )
        for columns, rules in zip(CONTEXTS, self.rules):
            sessions = (
                sessions.withColumn("context", F.struct(*columns))
                .join(rules, "context", "left")
                .withColumn("predicted_intent", F.coalesce("rule", "predicted_intent"))
                .drop("context", "rule")
            )
        return sessions

    def _rules_for(
        self, columns: Sequence[str], label_counts: DataFrame, min_z: float
    ) -> DataFrame:
        """Build rules for next-level contexts whose top label significantly outnumbers the current prediction."""
        top_count = F.max("votes")
        inherited_count = F.sum(
            F.when(
                F.col("label") == F.col("predicted_intent"), F.col("votes")
            ).otherwise(0)
        )
        z_score = (top_count - inherited_count) / F.sqrt(top_count + inherited_count)
        return (
            self.predict(
                label_counts.groupBy(*columns, "label").agg(*sum_columns("votes"))
            )
            .groupBy(F.struct(*columns).alias("context"))
            .agg(
                most_frequent_value("label", "votes").alias("rule"),
                z_score.alias("lead"),
            )
            .filter(F.col("lead") > min_z)
            .drop("lead")
        )
