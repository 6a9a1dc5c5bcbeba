"""Behavioural session segmentation using k-means on depth, duration, login and progress."""

import json
from itertools import groupby
from math import inf

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from entrylens.functions.times import MICROS_PER_MINUTE
from entrylens.operators.sessions import SESSION_KEYS
from entrylens.runtime import materialise

RESTARTS = 16
MAX_ITERATIONS = 30
MIN_IMPROVEMENT = 0.005

_FEATURE_COLUMNS = ["depth", "duration", "logged", "progressed"]

Centroids = list[Row]


def segments(sessions: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each session's `segment` and squared distance to the segment mean. Conversion is not used as a feature.

    Centroids are initialised with k-means++ and refined with Lloyd's algorithm. Each iteration is one aggregation over
    the distinct points, weighted by session count. All restarts share these aggregations, and the best run is used.
    """
    points = sessions.select(
        *SESSION_KEYS,
        F.log1p("page_views").alias("depth"),
        F.log1p((F.col("end_time") - F.col("start_time")) / MICROS_PER_MINUTE).alias(
            "duration"
        ),
        F.col("is_user_logged").cast("double").alias("logged"),
        F.col("is_progressed").cast("double").alias("progressed"),
        "is_converted",
    )
    points = materialise(points, "points")
    weighted_points = points.groupBy(*_FEATURE_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    weighted_points = materialise(
        weighted_points.repartition(
            sessions.sparkSession.sparkContext.defaultParallelism
        ),
        "points",
    )
    assignments = _assign_clusters(
        points,
        [
            _find_best_centroids(
                weighted_points, _init_centroids(weighted_points, num_clusters)
            )
        ],
        num_clusters,
    )
    means = assignments.groupBy("segment").agg(
        F.struct(
            *(F.avg(feature).alias(feature) for feature in _FEATURE_COLUMNS)
        ).alias("mean")
    )
    return assignments.join(F.broadcast(means), "segment").select(
        *SESSION_KEYS,
        "segment",
        F.expr(_squared_distance("mean")).alias("squared_distance"),
        "is_converted",
    )


def _squared_distance(centroid_column: str) -> str:
    diffs = [
        f"({feature} - {centroid_column}.{feature})" for feature in _FEATURE_COLUMNS
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _assign_clusters(
    points: DataFrame, centroids_by_run: list[Centroids], num_clusters: int
) -> DataFrame:
    """Return one row per point and `run`, with the nearest of up to `num_clusters` segments and its squared `distance`.

    Centroids are passed as a single literal so that all iterations reuse the same generated code.
    """
    centroids_json = json.dumps(
        [
            [centroid.asDict() for centroid in centroids]
            for centroids in centroids_by_run
        ]
    )
    centroids_literal = F.from_json(
        F.lit(centroids_json),
        f"array<array<struct<{', '.join(f'{feature}: double' for feature in _FEATURE_COLUMNS)}>>>",
    )
    centroid_columns = {
        f"centre_{index}": F.get("centres", index) for index in range(num_clusters)
    }
    distance_columns = {
        f"to_{name}": F.expr(_squared_distance(name)) for name in centroid_columns
    }
    nearest_indices = (
        F.when(F.col(name) == F.col("distance"), index)
        for index, name in enumerate(distance_columns)
    )
    return (
        points.select("*", F.posexplode(centroids_literal).alias("run", "centres"))
        .withColumns(centroid_columns)
        .withColumns(distance_columns)
        .withColumn("distance", F.least(F.lit(None), *distance_columns))
        .withColumn("segment", F.coalesce(*nearest_indices))
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Sample distinct k-means++ seeds in proportion to weight times squared distance, using exponential random keys."""
    centroids_by_run: list[Centroids] = [[] for _ in range(RESTARTS)]
    for centroid_index in range(num_clusters):
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(centroid_index), "run", *_FEATURE_COLUMNS),
                F.lit(2**52),
            )
            + 0.5
        ) / 2**52
        rate = F.col("weight") * F.coalesce("distance", F.lit(1.0))
        sampled_point = F.min_by(
            F.struct(*_FEATURE_COLUMNS), F.try_divide(-F.log(uniform), rate)
        )
        for run, point in (
            _assign_clusters(points, centroids_by_run, num_clusters)
            .groupBy("run")
            .agg(sampled_point)
            .collect()
        ):
            centroids_by_run[run] += [point] if point else []
    return centroids_by_run


def _find_best_centroids(
    points: DataFrame, centroids_by_run: list[Centroids]
) -> Centroids:
    """Run Lloyd's algorithm and return the lowest-cost centroids with no empty cluster. The seeds always qualify."""
    num_clusters = len(centroids_by_run[0])
    weight = F.col("weight")
    weighted_mean = F.struct(
        *(
            (F.sum(weight * F.col(feature)) / F.sum(weight)).alias(feature)
            for feature in _FEATURE_COLUMNS
        )
    ).alias("mean")
    best_centroids = centroids_by_run[0]
    best_cost = inf
    for _ in range(MAX_ITERATIONS if num_clusters else 0):
        clusters = _assign_clusters(points, centroids_by_run, num_clusters).groupBy(
            "run", "segment"
        )
        clusters = clusters.agg(
            weighted_mean, F.sum(weight * F.col("distance")).alias("cost")
        )
        previous_best_cost = best_cost
        for run, run_clusters in groupby(
            sorted(clusters.collect()), lambda cluster: cluster.run
        ):
            _, _, means, costs = zip(*run_clusters)
            if len(means) == num_clusters and sum(costs) < best_cost:
                best_centroids = centroids_by_run[run]
                best_cost = sum(costs)
            centroids_by_run[run] = list(means)
        if best_cost >= previous_best_cost * (1 - MIN_IMPROVEMENT):
            break
    return best_centroids
