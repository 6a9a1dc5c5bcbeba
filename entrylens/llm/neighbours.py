"""Approximate nearest neighbours by inner product, using low-dimensional stable projections (Sun et al., 2014).

Adding one coordinate maps all vectors onto a sphere, where maximising the inner product minimises the distance. A
Gaussian projection to m dimensions scales a squared distance by a chi-square variable with m degrees of freedom. The
search can therefore score candidates in order of projected distance and terminate early, once any vector closer than
the current k-th best would already have been visited with high probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.llm.kd_tree import KdTree, PointIndex
from entrylens.llm.workers import ship_package
from entrylens.runtime import materialise, materialise_with_metrics

# Added to squared distances on the unit sphere so that rounding errors cannot exclude a tied candidate.
_TOLERANCE = 1e-6

_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.95,
    projections: int = 16,
    cell_rows: int = 16_384,
    max_sample: int = 100_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product, as `query_id`, `rank`, the id and `score`.

    Each true neighbour is found with probability at least `confidence`. Scores are exact, in double precision, and
    ties are broken by the smaller id. The vector with the same id as the query is excluded.

    The upper levels of the kd-tree are built from at most `max_sample` projected vectors. Its leaves partition all
    vectors into cells, and cells with more than `cell_rows` vectors are sharded by id. A query searches its home cell
    first, then only the cells that the stopping condition cannot prune. Each cell's queries are split the same way,
    so a task gets at most about `cell_rows` vectors and `cell_rows` queries, even on skewed data.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Duplicate
    ids are deduplicated by keeping the smallest vector. Short vectors are zero-padded. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    max_dim_expr = F.max(F.size("vector"))
    max_norm_expr = F.max(F.aggregate("vector", F.lit(0.0), F.hypot))
    vectors = _limit_duplicate_vectors(
        _select_valid_vectors(vectors, id_column, vector_column), k + 1
    )
    vectors, (vector_count, max_vector_dim, max_norm) = materialise_with_metrics(
        vectors, "vectors", F.count("*"), max_dim_expr, max_norm_expr
    )
    queries, (max_query_dim,) = materialise_with_metrics(
        _select_valid_vectors(queries, id_column, vector_column),
        "queries",
        max_dim_expr,
    )
    dimensions = max(max_vector_dim or 1, max_query_dim or 1)
    matrix = np.random.default_rng(seed).standard_normal((dimensions + 1, projections))
    space = _ProjectionSpace(
        matrix, max_norm or 1.0, chi_square_quantile(confidence, projections)
    )
    cells = _Cells.build(vectors, vector_count, space, cell_rows, max_sample)

    queries = queries.withColumn("floor", F.lit(-math.inf))
    home_neighbours = materialise(
        _select_top_k(cells.search(queries, cells.home_of_query(), k), k),
        "home-neighbours",
    )
    kth_scores = home_neighbours.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), "score"
    )
    queries = queries.join(kth_scores, "id", "left").select(
        "id", "vector", F.coalesce("score", "floor").alias("floor")
    )
    neighbours = _select_top_k(
        home_neighbours.drop("rank").unionByName(
            cells.search(queries, cells.others_in_reach(), k)
        ),
        k,
    )
    return neighbours.select("query_id", "rank", F.col("id").alias(id_column), "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square inverse CDF by bisection on the incomplete gamma series."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 50))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _ProjectionSpace:
    """A Gaussian random projection and the distance bound used for early termination."""

    matrix: np.ndarray
    largest_norm: float
    quantile: float

    def dense(self, vectors: pa.ListArray) -> np.ndarray:
        padded = np.zeros((len(vectors), len(self.matrix) - 1))
        padded[
            np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return padded

    def project(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return (np.column_stack([scaled, extra_coordinate]) @ self.matrix).astype(
            np.float32
        )

    def project_query(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the projected query and an upper bound on its score against any vector."""
        norm = math.hypot(*query.tolist())
        return (query / norm @ self.matrix[:-1]).astype(
            np.float32
        ), norm * self.largest_norm

    def reach(self, min_score: float, max_score: float) -> float:
        """Bound the squared projected distance of a vector scoring at least `min_score`, at the chosen confidence."""
        return (
            self.quantile * (2 - 2 * min_score / max_score + _TOLERANCE)
            if 0 < max_score < math.inf
            else math.inf
        )


@dataclass(frozen=True)
class _Cells:
    """Vectors partitioned by kd-tree `cell`, with the number of `shards` per cell."""

    space: _ProjectionSpace
    tree: KdTree
    vectors: DataFrame
    shards: DataFrame
    cell_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vector_count: int,
        space: _ProjectionSpace,
        cell_rows: int,
        max_sample: int,
    ) -> "_Cells":
        @F.arrow_udf("array<float>")
        def project_vectors(batch: pa.Array) -> pa.Array:
            return pa.array(list(space.project(space.dense(batch))))

        sampled_vectors = vectors.filter(
            F.pmod(F.xxhash64("id"), F.lit(max(vector_count, 1))) < max_sample
        )
        sample = (
            sampled_vectors.select(project_vectors("vector").alias("point"))
            .limit(max_sample)
            .toArrow()["point"]
        )
        points = (
            sample.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, space.matrix.shape[1])
        )
        tree = KdTree(
            points, leaf_size=max(1, cell_rows * len(points) // max(vector_count, 1))
        )

        @F.arrow_udf("int")
        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(space.project(space.dense(batch))))

        vectors = materialise(
            vectors.withColumn("cell", assign_cells("vector")), "cells"
        )
        shard_counts = vectors.groupBy("cell").agg(
            F.ceil(F.count("*") / cell_rows).alias("shards")
        )
        return cls(space, tree, vectors, shard_counts, cell_rows)

    def home_of_query(self) -> Column:
        return self._cells_in_reach(0, 1)

    def others_in_reach(self) -> Column:
        return self._cells_in_reach(1, None)

    def search(self, queries: DataFrame, cells: Column, k: int) -> DataFrame:
        """Search all shards of each query's `cells`. A task holds one shard in memory and streams its queries."""
        space = self.space
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        candidates = (
            self.blocks(materialise(queries.withColumn("cells", cells), "routes"))
            .repartition(num_partitions, "block")
            .sortWithinPartitions("block", F.col("floor").isNotNull(), "id")
            .mapInArrow(
                lambda batches: _search(batches, space, k),
                "query_id long, ids array<long>, scores array<double>",
            )
        )
        return candidates.select(
            "query_id", F.inline(F.arrays_zip("ids", "scores"))
        ).toDF("query_id", "id", "score")

    def blocks(self, queries: DataFrame) -> DataFrame:
        """Hash-partition each cell's queries by `lane`. A `block` pairs one vector shard with one query lane."""
        cell_queries = queries.withColumn("cell", F.explode("cells"))
        lane_counts = cell_queries.groupBy("cell").agg(
            F.ceil(F.count("*") / self.cell_rows).alias("lanes")
        )
        # Safe to broadcast: the number of cells is bounded by the sample size.
        partition_counts = F.broadcast(self.shards.join(lane_counts, "cell"))

        def salt_and_replicate(
            df: DataFrame, salt_column: str, replica_column: str
        ) -> DataFrame:
            df = df.join(partition_counts, "cell").withColumn(
                salt_column, F.pmod(F.hash("id"), f"{salt_column}s")
            )
            return df.withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1)),
            )

        salted_vectors = salt_and_replicate(self.vectors, "shard", "lane")
        salted_queries = salt_and_replicate(cell_queries, "lane", "shard")
        combined = salted_vectors.unionByName(salted_queries, allowMissingColumns=True)
        block_id = (
            F.col("lane") * F.col("shards") + F.col("shard")
        ) * self.tree.leaves + F.col("cell")
        return combined.select(block_id.alias("block"), "id", "vector", "floor")

    def _cells_in_reach(self, start: int, stop: int | None) -> Column:
        """Return a slice of the cells, nearest first, that may contain a vector scoring above the query's `floor`."""
        space, tree = self.space, self.tree

        def find_candidate_cells(query: np.ndarray, min_score: float) -> list[int]:
            point, max_score = space.project_query(query)
            max_distance = space.reach(min_score, max_score)
            leaves = takewhile(
                lambda leaf: leaf[0] <= max_distance, tree.nearest_leaves(point)
            )
            return [cell for _, cell in islice(leaves, start, stop)]

        @F.arrow_udf("array<int>")
        def route_queries(queries: pa.Array, min_scores: pa.Array) -> pa.Array:
            return pa.array(
                map(find_candidate_cells, space.dense(queries), min_scores.to_pylist()),
                pa.list_(pa.int32()),
            )

        return route_queries("vector", "floor")


class _Shard:
    """One task's in-memory vectors, indexed by the lower levels of the kd-tree."""

    def __init__(self, batch: pa.RecordBatch, space: _ProjectionSpace) -> None:
        self._space = space
        self._ids = batch["id"].to_numpy()
        self._vectors = space.dense(batch["vector"])
        self._index = PointIndex(space.project(self._vectors))

    def search(
        self, query_id: int, query: np.ndarray, min_score: float, k: int
    ) -> dict:
        """Return the top `k` vectors scoring at least `min_score`, scanning by projected distance with early exit."""
        point, max_score = self._space.project_query(query)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for distances, indices in self._index.nearest_points(point, step=4 * k):
            candidates = indices[distances <= self._space.reach(min_score, max_score)]
            # Unlike a matrix product, einsum rounds consistently across rows, so identical vectors tie exactly.
            exact_scores = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            is_eligible = (exact_scores >= min_score) & (
                self._ids[candidates] != query_id
            )
            ids = np.append(ids, self._ids[candidates[is_eligible]])
            scores = np.append(scores, exact_scores[is_eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(top_k) == k else min_score
            if len(candidates) < len(indices):
                break
        return {"query_id": query_id, "ids": ids, "scores": scores}


def _search(
    batches: Iterator[pa.RecordBatch], space: _ProjectionSpace, k: int
) -> Iterator[pa.RecordBatch]:
    """Search each block in a partition. Input must be sorted by block, with vectors before queries."""
    loaded_block_id, shard = None, None
    for (block_id, is_query), group in groupby(
        _split_batches_by_block(batches), itemgetter(0)
    ):
        if not is_query:
            loaded_block_id, shard = block_id, _Shard(
                pa.concat_batches([batch for _, batch in group]), space
            )
        elif block_id == loaded_block_id:
            for _, batch in group:
                queries = zip(
                    batch["id"].to_pylist(),
                    space.dense(batch["vector"]),
                    batch["floor"].to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(
                    [shard.search(*query, k) for query in queries],
                    _SEARCH_RESULT_SCHEMA,
                )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches at block boundaries and between each block's vectors and queries."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy() + batch["floor"].is_valid().to_numpy(
            zero_copy_only=False
        )
        for key, start, length in zip(
            *np.unique(keys, return_index=True, return_counts=True)
        ):
            yield divmod(key, 2), batch.slice(start, length)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector; the rest lose every tie and cannot be in a result.

    Spark also applies the window limit before the shuffle, so heavily duplicated vectors do not cause skew.
    """
    copy_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("copy", copy_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
