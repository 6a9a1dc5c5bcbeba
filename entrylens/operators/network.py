"""A directed graph partitioned for iterative message passing.

Edges and node state stay distributed. Each step is one join and one aggregation. A pass runs several steps, after
which the caller materialises the state to shared storage.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.operators.joins import repartition_evenly
from entrylens.runtime import materialise, materialise_with_metrics

STEPS_PER_PASS = 8
EDGES_PER_LANE = 200_000
# Broadcasts go through the driver at every step, so only broadcast state up to about 1 MB.
BROADCAST_NODES = 10_000


@dataclass(frozen=True)
class PartitionedGraph:
    """A graph with integer node ids, partitioned once so that its edges are never reshuffled.

    The edges of a high-degree node are salted into buckets (`lane`), and its state is replicated to each. Every node
    also has a zero-weight self-loop that carries its `own` state to the next step.
    """

    nodes: DataFrame
    links: DataFrame
    node_count: int

    def first_state(self, *columns: Column) -> DataFrame:
        """Build the initial state with one row per node. `columns` may reference the node's `base`."""
        return self.nodes.select("id", "lanes", *columns)

    def run_pass(self, state: DataFrame, aggregates: list[Column]) -> DataFrame:
        """Run `STEPS_PER_PASS` steps, each sending node state along the edges and aggregating it at the targets."""
        target_id = F.col("target_id").alias("id")
        num_buckets = own("lanes").alias("lanes")
        for _ in range(STEPS_PER_PASS):
            state = self._send(state).groupBy(target_id).agg(num_buckets, *aggregates)
        return state

    def named(self, state: DataFrame, result: Column) -> DataFrame:
        """Map integer ids back to `node` names and select `result` from each node's state."""
        return self.nodes.select("id", "node").join(state, "id").select("node", result)

    def _send(self, state: DataFrame) -> DataFrame:
        if self.node_count <= BROADCAST_NODES:
            return self.links.join(F.broadcast(state), "id")
        replicated = state.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        return self.links.join(replicated.hint("shuffle_hash"), ["id", "lane"])


def own(column: str) -> Column:
    """Return an aggregate for `PartitionedGraph.run_pass` that gives the target node's value from the previous step."""
    return F.max(F.when(F.col("is_own"), F.col(column)))


@contextmanager
def prepared_network(
    nodes: DataFrame, edges: DataFrame, *, base: Column, weight: Column
) -> Iterator[PartitionedGraph]:
    """Yield a graph of nodes (`node`, `base`) and edges (`source`, `target`, `weight`), cached within the context.

    Chains, such as a crawler's path through otherwise unvisited pages, would take one step per node, so they are
    replaced with shortcut edges. The `weight` and `base` expressions give the weight of an edge that skips its source
    and the new base of its target. They may reference the current values as well as `source_weight` and
    `source_base`, which come from the source's incoming edge.
    """
    indexed_nodes = nodes.select(
        "node", "base", F.monotonically_increasing_id().alias("id")
    )
    nodes, (node_count,) = materialise_with_metrics(
        indexed_nodes, "nodes", F.count("*")
    )
    edges, (edge_count,) = materialise_with_metrics(
        _with_node_ids(edges, nodes), "edges", F.count("*")
    )

    shortcuts = _build_shortcut_edges(edges, base, weight)
    edges = edges.join(shortcuts, "target_id", "left_anti").unionByName(shortcuts)
    bucket_counts = edges.groupBy("id").agg(
        F.ceil(F.count("*") / EDGES_PER_LANE).cast("int").alias("lanes")
    )
    nodes = materialise(
        nodes.join(
            shortcuts.selectExpr("target_id AS id", "base AS new_base"), "id", "left"
        )
        .join(bucket_counts, "id", "left")
        .selectExpr(
            "node",
            "id",
            "coalesce(new_base, base) AS base",
            "coalesce(lanes, 1) AS lanes",
        ),
        "nodes",
    )
    # Unless the state is broadcast, use at least two partitions: Spark would reshuffle a single one on every join.
    num_partitions = max(
        1 if node_count <= BROADCAST_NODES else 2,
        1 + (node_count + edge_count) // EDGES_PER_LANE,
    )
    links = (
        materialise(_links(edges, nodes), "links")
        .repartition(num_partitions, "id", "lane")
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning once the cache is populated.
        links.count()
        yield PartitionedGraph(nodes, links, node_count)
    finally:
        links.unpersist()


def _with_node_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the node names in each edge with integer ids.

    Forces sort-merge joins: names such as URLs compress so well that Spark would underestimate the broadcast size.
    """
    return (
        repartition_evenly(edges)
        .join(nodes.selectExpr("node AS source", "id").hint("merge"), "source")
        .join(
            nodes.selectExpr("node AS target", "id AS target_id", "base").hint("merge"),
            "target",
        )
        .select("id", "target_id", "weight", "base")
    )


def _links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    self_loops = nodes.selectExpr(
        "id", "0 AS lane", "id AS target_id", "0D AS weight", "true AS is_own"
    )
    salted_edges = edges.join(nodes, "id").selectExpr(
        "id",
        "pmod(hash(target_id), lanes) AS lane",
        "target_id",
        "weight",
        "false AS is_own",
    )
    return self_loops.unionByName(salted_edges)


def _build_shortcut_edges(edges: DataFrame, base: Column, weight: Column) -> DataFrame:
    """Use pointer jumping to give each node with in-degree 1 a direct edge from the head of its chain."""
    updates = {"id": F.col("source_id"), "base": base, "weight": weight}
    edge_aggregates = [F.min(name).alias(name) for name in updates]
    incoming = edges.groupBy("target_id").agg(
        F.count("*").alias("edges"), *edge_aggregates
    )
    chains, (edge_count,) = materialise_with_metrics(
        incoming.filter("edges = 1").drop("edges"), "chains", F.count("*")
    )

    source_columns = [
        F.col("target_id").alias("id"),
        *(F.col(name).alias(f"source_{name}") for name in updates),
    ]
    at_head = F.col("source_id").isNull()
    new_columns = [
        F.when(at_head, F.col(name)).otherwise(value).alias(name)
        for name, value in updates.items()
    ]
    # Cap the iterations: a cycle has no head and would never converge.
    for _ in range(edge_count.bit_length()):
        joined = chains.join(chains.select(*source_columns), "id", "left").select(
            "target_id", *new_columns, "source_id"
        )
        chains, (updated_count,) = materialise_with_metrics(
            joined, "chains", F.count("source_id")
        )
        chains = chains.drop("source_id")
        if not updated_count:
            break
    return chains
