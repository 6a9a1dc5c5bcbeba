"""Navigation graph analysis: PageRank, purchase probability and shortest paths to a purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.analysis.pages import (
    VIEW_ORDER,
    deduplicate_page_views,
    moves,
    with_transition_shares,
)
from entrylens.functions.aggregates import purchase_time
from entrylens.operators.heavy_visitors import HeavyVisitorLookup
from entrylens.operators.propagation import hop_distances, solve_linear
from entrylens.operators.sessions import SESSION_KEYS, group_by_session
from entrylens.runtime import materialise


def compute_pagerank(
    hits: DataFrame, heavy_visitors: HeavyVisitorLookup = None, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each page, with edges weighted by transition share. Scores sum to 1.

    Dangling nodes distribute their score uniformly across all pages, as teleportation does. This only scales the
    solution, so the system is solved without that term and then normalised.
    """
    edges = _build_edges(hits, heavy_visitors)
    nodes = _get_page_nodes(edges).distinct().withColumn("base", F.lit(1.0))
    weighted_edges = with_transition_shares(edges).select(
        F.col("from_page").alias("source"),
        F.col("to_page").alias("target"),
        (damping * F.col("share")).alias("weight"),
    )
    # Every value is at least 1, so this also acts as a relative tolerance.
    scores = solve_linear(nodes, weighted_edges, tolerance=1e-8)
    total_score = scores.agg(F.sum("value")).scalar()
    return scores.select(
        F.col("node").alias("page"), (F.col("value") / total_score).alias("score")
    )


def compute_purchase_probability(
    hits: DataFrame, heavy_visitors: HeavyVisitorLookup = None
) -> DataFrame:
    """Compute each page's probability that a random walk over observed transitions ends in a purchase, not an exit."""
    purchases = materialise(
        group_by_session(hits.filter("is_converting")).agg(purchase_time()), "purchases"
    )
    purchased_at = F.col("purchase_time")
    page_views = (
        deduplicate_page_views(hits, heavy_visitors)
        .join(purchases, SESSION_KEYS, "left")
        .filter(purchased_at.isNull() | (F.col("event_timestamp") <= purchased_at))
    )
    ends_in_purchase = F.col("following").isNull() & purchased_at.isNotNull()
    edges = materialise(
        VIEW_ORDER.with_neighbours(page_views, "page")
        .filter(~F.col("page").eqNullSafe(F.col("following")))
        .groupBy(F.col("page").alias("from_page"), F.col("following").alias("to_page"))
        .agg(F.count("*").alias("moves"), F.count_if(ends_in_purchase).alias("buys")),
        "steps",
    )
    nodes = edges.groupBy(F.col("from_page").alias("node")).agg(
        F.sum("moves").alias("steps_out"),
        (F.sum("buys") / F.sum("moves")).alias("base"),
    )
    rev_edges = with_transition_shares(edges).selectExpr(
        "to_page AS source", "from_page AS target", "share AS weight"
    )
    solution = solve_linear(nodes, rev_edges.filter(F.col("source").isNotNull()))
    probability = F.greatest(F.lit(0.0), F.least("value", F.lit(1.0))).alias(
        "probability"
    )
    return nodes.join(solution, "node").select(
        F.col("node").alias("page"), "steps_out", probability
    )


def purchase_distances(
    hits: DataFrame, heavy_visitors: HeavyVisitorLookup = None
) -> DataFrame:
    """Find each page's hop count and next hop to the nearest purchase page; ties go to the smallest next page."""
    edges = _build_edges(hits, heavy_visitors)
    purchase_pages = hits.filter("is_converting AND page IS NOT NULL").selectExpr(
        "page AS node", "true AS is_origin"
    )
    nodes = (
        _get_page_nodes(edges)
        .withColumn("is_origin", F.lit(False))
        .unionByName(purchase_pages)
    )
    distances = hop_distances(
        nodes.groupBy("node").agg(F.max("is_origin").alias("is_origin")),
        edges.selectExpr("to_page AS source", "from_page AS target"),
    ).withColumnRenamed("node", "page")
    next_hops = (
        edges.join(
            distances.filter(F.col("distance").isNotNull()).withColumnRenamed(
                "page", "to_page"
            ),
            "to_page",
        )
        .groupBy(F.col("from_page").alias("page"))
        .agg(F.min(F.struct("distance", "to_page"))["to_page"].alias("nearest"))
    )
    next_page = F.when(F.col("distance") > 0, F.col("nearest")).alias("next_page")
    return distances.join(next_hops, "page", "left").select(
        "page", "distance", next_page
    )


def _build_edges(hits: DataFrame, heavy: HeavyVisitorLookup) -> DataFrame:
    return materialise(
        moves(hits, heavy)
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("moves")),
        "edges",
    )


def _get_page_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("from_page", "to_page")).alias("node"))
