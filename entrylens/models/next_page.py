"""Next-page prediction from page transition counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.aggregates import sum_columns
from entrylens.operators.joins import join_lookup
from entrylens.operators.sessions import SESSION_KEYS
from entrylens.operators.timeline import Timeline
from entrylens.runtime import materialise

TOP_K = 3


@dataclass(frozen=True)
class NextPageModel:
    """The most likely next pages per source page, per site section, and overall.

    A section is the directory of a page's URL. The section and overall lists hold one extra target because the
    current page is excluded from its own predictions.
    """

    by_page: DataFrame
    by_section: DataFrame
    overall: list[str]

    @classmethod
    def train(
        cls, transitions: DataFrame, section_weight: float = 30.0
    ) -> NextPageModel:
        """Count transitions per page, smoothed with `section_weight` pseudo-counts from its section's distribution."""
        edges = transitions.groupBy("from_page", "to_page").agg(
            F.count("*").alias("moves")
        )
        edges = materialise(edges.withColumn("section", _section()), "moves")
        shares = materialise(_section_shares(edges), "sections")
        by_section = _get_top_targets(shares, "section", F.col("share"), TOP_K + 1)

        # Among targets never observed from a page, only its section's top targets can rank in the page's top K.
        section_candidates = (
            join_lookup(
                edges.select("from_page", "section").distinct(), by_section, "section"
            )
            .select(
                "from_page",
                "section",
                F.explode("targets").alias("to_page"),
                F.lit(0).alias("moves"),
            )
            .filter(F.col("to_page") != F.col("from_page"))
        )
        candidates = (
            edges.unionByName(section_candidates)
            .groupBy("from_page", "section", "to_page")
            .agg(*sum_columns("moves"))
        )
        score = F.col("moves") + section_weight * F.col("share")
        by_page = _get_top_targets(
            candidates.join(shares, ["section", "to_page"]), "from_page", score, TOP_K
        )

        popular_targets = (
            edges.groupBy("to_page")
            .agg(*sum_columns("moves"))
            .orderBy(F.desc("moves"), "to_page")
        )
        return cls(
            by_page,
            by_section,
            [row.to_page for row in popular_targets.take(TOP_K + 1)],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, the top distinct targets for each row's `from_page`, including pages unseen in training."""
        joined = df.withColumn("section", _section())
        joined = join_lookup(
            joined,
            self.by_page.withColumnRenamed("targets", "of_page"),
            "from_page",
            "left",
        )
        joined = join_lookup(
            joined,
            self.by_section.withColumnRenamed("targets", "of_section"),
            "section",
            "left",
        )
        empty_array = F.array().cast("array<string>")
        ranked = F.concat(
            F.coalesce("of_page", empty_array),
            F.coalesce("of_section", empty_array),
            F.lit(self.overall),
        )
        predicted = F.slice(
            F.array_remove(F.array_distinct(ranked), F.col("from_page")), 1, TOP_K
        )
        return joined.select(*df.columns, predicted.alias("predicted"))


def numbered(transitions: DataFrame) -> DataFrame:
    """Return the transitions with a 1-based `move_number` within each session."""
    numbered_transitions = Timeline(
        SESSION_KEYS, ["event_timestamp", "from_page"]
    ).with_running_sum(transitions, F.lit(1), "move_number")
    return numbered_transitions.select(
        *SESSION_KEYS, "move_number", "from_page", "to_page"
    )


def _section() -> Column:
    return F.regexp_extract("from_page", r"(?s)\A(.*)/", 1)


def _section_shares(edges: DataFrame) -> DataFrame:
    """Compute each target's `share` of the transitions from a section's pages."""
    target_counts = edges.groupBy("section", "to_page").agg(*sum_columns("moves"))
    section_totals = edges.groupBy("section").agg(F.sum("moves").alias("total"))
    return join_lookup(target_counts, section_totals, "section").selectExpr(
        "section", "to_page", "moves / total AS share"
    )


def _get_top_targets(df: DataFrame, key: str, score: Column, top_k: int) -> DataFrame:
    """Return the highest-scoring `targets` per key. Spark limits each key to `top_k` rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(score.desc(), "to_page"))
    return (
        df.withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "to_page")))["to_page"].alias(
                "targets"
            )
        )
    )
