"""Prefix filtering for exact set similarity joins, using each set's rarest shingles (Xiao et al., 2008).

Pages that share a template collide in sketch buckets without being duplicates. The shingles that distinguish them
are rare, so buckets keyed on rare shingles stay small, whereas a sketch bucket holds every page with that template.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrylens.operators.joins import SaltedGroups
from entrylens.runtime import materialise


def select_prefix_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return each set's prefix shingles as rows of (`node`, `size`, `shingle`, `rarer`).

    Any two sets with a Jaccard similarity of at least `threshold_percent` share a shingle in the result.

    Shingles are ordered by ascending document frequency, and `rarer` counts the preceding shingles in the same set.
    For the first shingle that two sets share, their intersection excludes the rarer shingles of both, and their union
    includes all of one set plus the rarer shingles of the other. This bounds the similarity, so a shingle is kept only
    if the threshold is still reachable against the set with the lowest `rarer` for that shingle.
    """
    size, position = F.col("size"), F.col("rarer")
    shingles = shingle_sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shingle_groups = SaltedGroups(shingles, "shingle", "node")
    shared_shingles = shingle_groups.join(
        shingle_groups.aggregate(F.count("*").alias("holders")).filter(
            F.col("holders") > 1
        )
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    shared_shingles = shared_shingles.select(
        "node", "size", "shingle", (size - frequency_rank).alias("rarer")
    )
    prefixes = materialise(
        shared_shingles.filter(100 * (size - position) >= threshold_percent * size),
        "prefixes",
    )
    prefixes = SaltedGroups(prefixes, "shingle", "node").annotate(
        F.min(position).alias("fewest")
    )
    return prefixes.filter(
        100 * (size - position) >= threshold_percent * (size + F.col("fewest"))
    ).drop("fewest")
