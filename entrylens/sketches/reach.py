"""Approximate distinct visitor counts that shuffle mergeable sketches instead of visitor IDs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrylens.operators.sessions import SESSION_KEYS
from entrylens.runtime import staged_briefly
from entrylens.sources.schemas import BYTES, DATE, TEXT, build_schema
from entrylens.sources.table import Table

# 2^14 registers or entries give a 0.8% standard error. Small sets use a sparse representation and are nearly exact.
HLL_PRECISION = 14


def page_reach(hits: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct visitor and session counts per page."""
    return (
        hits.filter("is_page_view AND page IS NOT NULL")
        .groupBy("page")
        .agg(
            F.count("*").alias("page_views"),
            _estimate_cardinality(
                F.hll_sketch_agg(_hash_sketch_key("user_pseudo_id"), HLL_PRECISION)
            ).alias("visitors_estimate"),
            _estimate_cardinality(
                F.hll_sketch_agg(_hash_sketch_key(*SESSION_KEYS), HLL_PRECISION)
            ).alias("sessions_estimate"),
        )
    )


def audience_table(spark: SparkSession, path: str) -> Table:
    """Open the table that stores one HyperLogLog visitor sketch (up to 16 KB) per tracking code and day."""
    schema = build_schema(id_tracking=TEXT, event_date=DATE, visitors=BYTES)
    return Table(spark, path, schema, "event_date", single_files=True)


def load_audiences(sketch_table: Table, hits: DataFrame) -> None:
    """Merge visitors from tracking hits into the stored sketches. Idempotent: reloading leaves estimates unchanged."""
    group_keys = ["id_tracking", "event_date"]
    sketch = F.hll_sketch_agg(_hash_sketch_key("user_pseudo_id"), HLL_PRECISION).alias(
        "visitors"
    )
    with staged_briefly(
        _tracking_hits(hits).groupBy(*group_keys).agg(sketch), "audiences"
    ) as new_sketches:
        days = [
            row.event_date
            for row in new_sketches.select("event_date").distinct().collect()
        ]
        combined = sketch_table.read(days).unionByName(new_sketches)
        sketch_table.replace(
            days,
            combined.groupBy(*group_keys).agg(
                F.hll_union_agg("visitors").alias("visitors")
            ),
        )


def rolling_reach(sketch_table: Table, window_days: int = 7) -> DataFrame:
    """Estimate daily, rolling and cumulative visitors per tracking code and day, using only the stored sketches."""
    window = Window.partitionBy("id_tracking").orderBy(F.unix_date("event_date"))
    sketch_columns = {
        "visitors_1d": F.col("visitors"),
        f"visitors_{window_days}d": F.hll_union_agg("visitors").over(
            window.rangeBetween(1 - window_days, 0)
        ),
        "visitors_to_date": F.hll_union_agg("visitors").over(window),
    }
    estimates = [
        _estimate_cardinality(F.col(name)).alias(name) for name in sketch_columns
    ]
    return (
        sketch_table.read()
        .withColumns(sketch_columns)
        .select("id_tracking", "event_date", *estimates)
    )


def audience_overlap(hits: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate pairwise visitor unions and intersections of the `top_n` codes by tracking hits, using theta sketches."""
    sketch = F.theta_sketch_agg(
        _hash_sketch_key("user_pseudo_id"), HLL_PRECISION
    ).alias("visitors")
    code_sketches = (
        _tracking_hits(hits)
        .groupBy("id_tracking")
        .agg(F.count("*").alias("hits"), sketch)
    )
    top_codes = code_sketches.orderBy(F.desc("hits"), "id_tracking").limit(top_n)
    union_estimate = F.theta_sketch_estimate(
        F.theta_union("a.visitors", "b.visitors", HLL_PRECISION)
    )
    intersection_estimate = F.theta_sketch_estimate(
        F.theta_intersection("a.visitors", "b.visitors")
    )
    return (
        top_codes.agg(
            F.sort_array(F.collect_list(F.struct("id_tracking", "visitors"))).alias(
                "codes"
            )
        )
        .select("codes", F.posexplode("codes").alias("index", "a"))
        .select("a", F.explode(F.slice("codes", F.col("index") + 2, top_n)).alias("b"))
        .select(
            F.col("a.id_tracking").alias("code_a"),
            F.col("b.id_tracking").alias("code_b"),
            union_estimate.alias("union_estimate"),
            F.least(intersection_estimate, union_estimate).alias("shared_estimate"),
        )
    )


def _tracking_hits(hits: DataFrame) -> DataFrame:
    return hits.filter("is_tracking AND user_pseudo_id IS NOT NULL")


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _hash_sketch_key(key: str, *extra_keys: str) -> Column:
    """Hash the key columns, since sketches would ignore an empty string. Return null if `key` is null."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(key, *extra_keys))
