"""Near-duplicate clustering using similarity sketches, LSH banding, exact verification and connected components."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.llm.arrays import lengths_to_offsets, to_lists, to_structs
from entrylens.llm.columns import document_key
from entrylens.llm.prefix_filter import select_prefix_shingles
from entrylens.llm.set_links import Tiling, broadcast_if_small, confirmed_links
from entrylens.llm.similarity_sketch import band_buckets, shingle_sets, sketch_sets
from entrylens.llm.workers import apply_in_slices
from entrylens.operators.components import connected_components
from entrylens.operators.joins import SaltedGroups
from entrylens.runtime import materialise, materialise_with_metrics


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least `percent`.
    They become candidates if their sketches agree in any of `bands` bands of `band_bins` bins. With the defaults, the
    false negative rate at the threshold is three in a million. `tile_shingles` bounds memory use per comparison task.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 5
    tile_shingles: int = 500_000

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size and 128-bit digest of each text's shingle set, and the LSH buckets of its sketch."""
        sets = shingle_sets(texts, self.shingle_words)
        buckets = band_buckets(
            sketch_sets(sets, self.bands * self.band_bins), self.bands
        )
        return to_structs(
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=to_lists(
                buckets.view(np.int64).ravel(), self.bands * np.arange(len(sets) + 1)
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the full shingle set of each text."""
        sets = shingle_sets(texts, self.shingle_words)
        return to_lists(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept`.

    A row is kept if its id equals `component_id`. Words are split on ASCII whitespace, with A-Z lowercased. Null texts
    and texts without words never match. Duplicate rows get the same result, and different texts with the same id are
    separate documents. A row with a null id is kept only if all ids in its cluster are null. Other columns are dropped.
    """
    clusters = _cluster_documents(documents, similarity, id_column, text_column)
    return clusters.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def remove_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per `cluster_near_duplicates` cluster, preserving all columns."""
    retained = _cluster_documents(documents, similarity, id_column, text_column).filter(
        "kept"
    )
    representatives = retained.groupBy("component").agg(
        F.min("document").alias("document")
    )
    keyed = documents.select(
        document_key(id_column, text_column).alias("document"),
        F.struct("*").alias("row"),
    )
    return (
        keyed.dropDuplicates(["document"])
        .join(representatives, "document")
        .select("row.*")
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Cluster documents. Identical shingle sets share one `node`, so exact duplicates are searched only once."""
    texts = documents.select(
        F.col(id_column).alias("id"),
        document_key(id_column, text_column).alias("document"),
        F.col(text_column).cast("string").alias("text"),
    )
    digest_groups = SaltedGroups(_compute_sketches(texts, similarity), "digest", "row")
    first_row = F.min(
        F.struct(F.col("row").alias("node"), "document", "size", "buckets")
    ).alias("first")
    nodes = materialise(
        digest_groups.aggregate(first_row, F.min("id").alias("smallest_id")), "nodes"
    )
    sketches = nodes.select("first.*")
    nodes = nodes.select("first.node", "digest", "salts", "smallest_id")
    node_buckets = sketches.filter(F.col("size") > 0).select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    members = _find_shared_buckets(node_buckets, pivot=F.min("node"))
    node_shingles = _compute_candidate_shingles(
        texts, sketches.join(members, "node", "left_semi"), similarity
    )
    nodes = materialise(
        _with_component(nodes, _find_components(members, node_shingles, similarity)),
        "classes",
    )
    nodes = nodes.withColumnRenamed("salts", "copy_salts")
    nodes = SaltedGroups(nodes, "component", "node").annotate(
        F.min("smallest_id").alias("component_id")
    )
    clusters = digest_groups.join(nodes.withColumnRenamed("copy_salts", "salts"))
    return clusters.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign row ids and compute sketches. Empty sets use their document key as the digest, to keep them distinct."""
    sketch = apply_in_slices(
        similarity.sketch,
        "size long, digest binary, buckets array<long>",
        F.col("text"),
    )
    sketches = texts.select("id", "document", sketch.alias("sketch")).select(
        "id", "document", "sketch.*"
    )
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(
        F.col("document").cast("string").cast("binary")
    )
    return materialise(
        sketches.withColumns(
            {"digest": digest, "row": F.monotonically_increasing_id()}
        ),
        "sketches",
    )


def _find_shared_buckets(members: DataFrame, pivot: Column) -> DataFrame:
    """Return the members of all multi-node buckets, along with the node that the `pivot` aggregate selects in each."""
    buckets = SaltedGroups(members, "bucket", "node")
    shared_buckets = buckets.aggregate(
        pivot.alias("pivot"), F.count("*").alias("nodes")
    ).filter(F.col("nodes") > 1)
    return materialise(
        buckets.join(shared_buckets).select("bucket", "node", "size", "pivot"),
        "buckets",
    )


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the shingles of nodes that share a bucket, which is cheaper than storing them for every node."""
    keys, (n_keys,) = materialise_with_metrics(
        candidates.select("document", "node"), "wanted", F.count("*")
    )
    candidate_texts = texts.join(
        broadcast_if_small(keys, n_keys), "document"
    ).dropDuplicates(["node"])
    shingles = apply_in_slices(similarity.shingles, "array<long>", F.col("text"))
    return materialise(
        candidate_texts.select("node", shingles.alias("shingles")), "sets"
    )


def _find_components(
    members: DataFrame, node_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the same connected components as an all-pairs comparison per bucket, without enumerating the pairs.

    Step 1 compares each node with the pivots of its buckets, which connects most duplicates in linear time. Step 2
    takes each bucket that still spans multiple components and compares the nodes outside its largest component with
    all of its nodes.

    Where step 2 would produce an oversized group, those nodes repeat both steps, bucketed by their rarest shingles
    (prefix filtering, which loses no edges). The pivot of such a bucket is the node with the fewest rarer shingles,
    as it is the most likely to match.
    """

    def build_tiling(candidates: DataFrame) -> Tiling:
        return Tiling.of(candidates, similarity.tile_shingles)

    def find_edges(tiling: Tiling) -> DataFrame:
        return confirmed_links(tiling, node_shingles, similarity.percent)

    components = materialise(
        connected_components(find_edges(build_tiling(_get_pivot_candidates(members)))),
        "components",
    )
    remaining = build_tiling(_get_cross_component_candidates(members, components))
    if remaining.crowded_count:
        prefix_shingles = select_prefix_shingles(
            node_shingles.join(remaining.candidates(crowded=True), "node", "left_semi"),
            similarity.percent,
        )
        prefix_pivot = F.min(F.struct("rarer", "node"))["node"]
        members = _find_shared_buckets(
            prefix_shingles.withColumnRenamed("shingle", "bucket"), pivot=prefix_pivot
        )
        components = materialise(
            connected_components(
                find_edges(build_tiling(_get_pivot_candidates(members))).union(
                    components
                )
            ),
            "components",
        )
        remaining = build_tiling(
            remaining.candidates(crowded=False).unionByName(
                _get_cross_component_candidates(members, components)
            )
        )
    new_edges, (n_new_edges,) = materialise_with_metrics(
        find_edges(remaining), "links", F.count("*")
    )
    return (
        connected_components(new_edges.union(components)) if n_new_edges else components
    )


def _get_pivot_candidates(members: DataFrame) -> DataFrame:
    """Return candidates pairing each node with its buckets' pivots, in one comparison group (`arena`) per pivot."""
    node, pivot = F.col("node"), F.col("pivot")
    is_target = (node == pivot).alias("is_target")
    return members.select(
        pivot.alias("arena"), node, node.alias("component"), "size", is_target
    )


def _get_cross_component_candidates(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidates from multi-component buckets, grouped by each bucket's largest component (`arena`)."""
    members = materialise(_with_component(members.drop("pivot"), components), "members")
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("arena")
    )
    buckets = SaltedGroups(members, "bucket", "node")
    mixed_buckets = buckets.aggregate(
        (F.min("component") < F.max("component")).alias("is_mixed")
    ).filter("is_mixed")
    is_target = (F.col("component") != F.col("arena")).alias("is_target")
    return buckets.join(mixed_buckets.join(largest, "bucket")).select(
        "arena", "node", "component", "size", is_target
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
