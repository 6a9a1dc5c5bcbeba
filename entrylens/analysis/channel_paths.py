"""Markov chain attribution of conversions to channels using removal effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.analysis.campaigns import with_channel
from entrylens.functions.aggregates import sum_columns
from entrylens.operators.first_conversion import (
    SESSION_ORDER,
    filter_through_first_conversion,
)
from entrylens.operators.numbering import numbered
from entrylens.operators.propagation import solve_linear
from entrylens.operators.timeline import Timeline
from entrylens.runtime import materialise

# Sentinel for `after` that matches any purchase, regardless of which channels preceded it.
_ANY = -1


def count_channel_transitions(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Count transitions from `previous` (null at the start of a path) to `channel`, and the resulting purchases.

    A visitor's path is the sequence of their session channels, up to and including the first converted session.
    """
    channel_sessions = with_channel(sessions, registry).select(
        "user_pseudo_id", *SESSION_ORDER, "channel", "is_converted"
    )
    return (
        Timeline(["user_pseudo_id"], SESSION_ORDER)
        .with_neighbours(
            filter_through_first_conversion(channel_sessions, "user_pseudo_id"),
            "channel",
        )
        .groupBy("previous", "channel")
        .agg(F.count("*").alias("steps"), F.count_if("is_converted").alias("purchases"))
    )


def compute_removal_effects(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and attributed conversions.

    The removal effect is the share of conversions lost if visitors dropped off on reaching the channel. Transitions
    form a first-order Markov chain, where the probability of purchasing after visiting a channel is given by one linear
    system per channel. Spark solves them as a single system, for any number of channels.
    """
    transitions = materialise(count_channel_transitions(sessions, registry), "steps")
    channels, num_channels = numbered(
        transitions.groupBy("channel").agg(*sum_columns("steps", "purchases")),
        "number",
        "channel",
    )
    probabilities = solve_linear(
        *_build_purchase_equations(transitions, channels, num_channels), tolerance=1e-13
    ).select("node.*", "value")
    path_starts = transitions.filter("previous IS NULL").join(
        channels.selectExpr("channel", "number AS at"), "channel"
    )
    expected_buyers = (
        probabilities.join(path_starts, "at")
        .groupBy("after")
        .agg(F.sum(F.col("steps") * F.col("value")).alias("buyers"))
    )
    lost_conversions = channels.join(expected_buyers, F.col("number") == F.col("after"))
    lost_conversions = materialise(
        lost_conversions.withColumn("buyers", F.greatest("buyers", F.lit(0.0))),
        "removal",
    )
    # The expected number of purchases in the full chain equals the observed number.
    total_purchases, total_lost = lost_conversions.agg(
        F.sum("purchases"), F.sum("buyers")
    ).first()
    return lost_conversions.select(
        "channel",
        F.try_divide("buyers", F.lit(total_purchases)).alias("removal_effect"),
        (F.try_divide("buyers", F.lit(total_lost)) * total_purchases).alias(
            "attributed_conversions"
        ),
    )


def _build_purchase_equations(
    transitions: DataFrame, channels: DataFrame, num_channels: int
) -> tuple[DataFrame, DataFrame]:
    """Build the nodes and edges of the linear system for purchase probabilities.

    Each node represents the probability that a visitor in channel `at` visits channel `after` and then purchases.
    When the two channels are the same, this equals the probability of any purchase.
    """

    def build_node(after: str | Column, at: str) -> Column:
        return F.named_struct(F.lit("after"), after, F.lit("at"), at)

    any_channel = F.lit(_ANY).cast("bigint")
    channel_ids = F.explode(F.sequence(any_channel, F.lit(num_channels - 1)))
    direct_purchase_prob = F.when(
        F.col("after") == _ANY, F.col("purchases") / F.col("steps")
    ).otherwise(0.0)
    nodes = channels.withColumn("after", channel_ids).select(
        build_node("after", "number"), direct_purchase_prob
    )
    transition_edges = (
        transitions.join(
            channels.selectExpr(
                "channel AS previous", "number AS origin", "steps AS arrivals"
            ),
            "previous",
        )
        .join(channels.select("channel", "number"), "channel")
        .withColumn("after", channel_ids)
        .filter(F.col("after") != F.col("origin"))
        .select(
            build_node("after", "number"),
            build_node("after", "origin"),
            F.col("steps") / F.col("arrivals"),
        )
    )
    boundary_edges = channels.select(
        build_node(any_channel, "number"), build_node("number", "number"), F.lit(1.0)
    )
    return nodes.toDF("node", "base"), transition_edges.union(boundary_edges).toDF(
        "source", "target", "weight"
    )
