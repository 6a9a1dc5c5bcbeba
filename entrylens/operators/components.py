"""Distributed connected components."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.runtime import materialise, materialise_with_metrics

# Target number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 200_000

_EDGE_COLUMNS = ["left", "right"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`left`, `right`) with a `component`, the id of one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels every node with the id that
    has the smallest hash among itself and its neighbours, then drops self-loops. The graph shrinks by a constant
    factor per iteration, so even a long chain converges in O(log n) iterations. Neighbours are aggregated or joined,
    never collected into lists, so high-degree nodes are safe. Nodes with no edge to another node are omitted.
    """
    label_history: list[DataFrame] = []
    edges, (edge_count,) = materialise_with_metrics(
        _deduplicate_edges(edges), "edges", F.count("*")
    )
    for seed in count():
        # Coalesce the remaining edges into full chunks so that most can be contracted locally.
        edges = materialise(
            _contract_local_components(
                edges.coalesce(1 + edge_count // EDGES_PER_CHUNK), seed
            ),
            "edges",
        )
        labels = materialise(_find_min_neighbours(edges, seed), "components")
        label_history.append(labels)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "left", labels), "right", labels
        )
        edges, (edge_count,) = materialise_with_metrics(
            _deduplicate_edges(relabelled), "edges", F.count("*")
        )
        if not edge_count:
            break
    components = label_history.pop()
    for previous_labels in reversed(label_history):
        components = _relabel_nodes(previous_labels, "component", components)
    return components.select("node", "component")


def _rank(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least(*_EDGE_COLUMNS).alias("left"), F.greatest(*_EDGE_COLUMNS).alias(
        "right"
    )
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each connected component within a chunk of edges with a star centred on its lowest-ranked node.

    This never increases the edge count, and avoids a long tail of iterations over a few remaining chains.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def read_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk = []
        while (
            sum(map(len, chunk)) < EDGES_PER_CHUNK
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        return chunk

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := read_chunk(batches):
            endpoints = pa.concat_arrays(
                [batch[side] for side in _EDGE_COLUMNS for batch in chunk]
            )
            ranks = np.concatenate(
                [batch[f"{side}_rank"] for side in _EDGE_COLUMNS for batch in chunk]
            )
            nodes = endpoints.take(ranks.argsort()).unique()
            edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[edge_index[0]] != root[edge_index[1]]).any():
                np.minimum.at(
                    root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(root[leaves]), nodes.take(leaves)], names=_EDGE_COLUMNS
            )

    ranked = edges.withColumns(
        {f"{side}_rank": _rank(side, seed) for side in _EDGE_COLUMNS}
    )
    return ranked.mapInArrow(build_star_edges, edges.schema.toNullable())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_node = F.least(
        *(
            F.struct(_rank(side, seed).alias("rank"), F.col(side).alias("id"))
            for side in _EDGE_COLUMNS
        )
    )
    candidates = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labels = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )
