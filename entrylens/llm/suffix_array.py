"""Generalised suffix array, longest common prefix (LCP) array and repeat detection for integer sequences.

A suffix is identified by (`sequence`, `offset`) and does not extend past the end of its sequence.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.llm.workers import ship_package
from entrylens.operators.joins import SaltedGroups
from entrylens.operators.numbering import numbered, with_sort_id
from entrylens.runtime import materialise, materialise_with_metrics

# Merge fan-in: the number of blocks whose unresolved suffixes go to a single task in the next pass.
_BLOCKS_PER_MERGE = 256


@dataclass(frozen=True)
class SuffixArray:
    """One row per suffix, with its sorted position (`slot`) and its LCP length with the previous suffix (`lcp`)."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class _Level:
    """Suffix sort keys for one prefix-doubling step. Each element of `key` represents `unit` symbols."""

    keys: DataFrame
    unit: int


def build_suffix_array(sequences: DataFrame, first_width: int = 8) -> SuffixArray:
    """Sort all suffixes of the rows (`sequence`, `symbols`) by prefix doubling (Manber and Myers, 1993).

    The first step ranks prefixes of `first_width` symbols. Each later step doubles the prefix length by pairing ranks.
    Only distinct keys are sorted, so duplicate prefixes do not cause skew, and a sequence is excluded from later steps
    once it has no tied suffixes. The ranks a suffix accumulates across steps form its final sort key.
    """
    prefixes = F.transform(
        "symbols", lambda _, offset: F.slice("symbols", offset + 1, first_width)
    )
    keyed = sequences.select(
        "sequence",
        F.size("symbols").alias("size"),
        F.posexplode(prefixes).alias("offset", "head"),
    )
    keyed = keyed.withColumns(
        {"key": F.col("head"), "ranks": F.array().cast("array<long>")}
    )
    levels = [_Level(keyed, 1)]
    resolved_dfs = []
    width = first_width
    sequence_window = Window.partitionBy("sequence")
    while True:
        suffixes, tie_count = _rank_keys(levels[-1].keys, width)
        if not tie_count:
            break
        rank_pair = F.array(
            "rank", F.lead("rank", width, -1).over(sequence_window.orderBy("offset"))
        )
        suffixes = materialise(
            suffixes.withColumns(
                {"key": rank_pair, "tied": F.max("tied").over(sequence_window)}
            ),
            "suffixes",
        )
        resolved_dfs.append(suffixes.filter(~F.col("tied")))
        levels.append(_Level(suffixes.filter("tied").drop("rank", "tied"), width))
        width *= 2
    suffixes = reduce(DataFrame.unionByName, resolved_dfs, suffixes).select(
        "sequence", "offset", "size", "head", "ranks"
    )
    sorted_df, size = numbered(suffixes, "slot", "ranks", "sequence", "offset")
    return SuffixArray(_with_lcp(sorted_df.drop("ranks"), levels, first_width), size)


def find_longest_previous_matches(
    suffix_array: SuffixArray, block: int = 65_536
) -> DataFrame:
    """Return the `length` of each suffix's longest prefix match with an earlier suffix, omitting those with no match.

    Earlier means a smaller (`sequence`, `offset`). The suffixes in an LCP interval are occurrences of one repeat, so
    all but the earliest are duplicates. Each task traverses the intervals in `block` slots. If an interval touches a
    block boundary, only its earliest suffix remains unresolved. Unresolved suffixes form a much smaller suffix array
    that is processed the same way, so no task handles more than one block of a very frequent repeat.
    """
    ship_package(suffix_array.rows.sparkSession)
    unresolved_df = suffix_array.rows
    pass_results = []
    while True:
        blocks = unresolved_df.groupBy(F.expr(f"slot div {block}"))
        schema = (
            "slot long, sequence long, offset int, lcp int, length int, open boolean"
        )
        pass_results.append(
            materialise(blocks.applyInArrow(_find_block_repeats, schema), "repeats")
        )
        if block >= suffix_array.size:
            break
        unresolved_df = pass_results[-1].filter("open").drop("length", "open")
        block = block * _BLOCKS_PER_MERGE
    repeats = reduce(DataFrame.unionByName, pass_results).filter(F.col("length") > 0)
    return repeats.groupBy("sequence", "offset").agg(F.max("length").alias("length"))


def _rank_keys(keyed: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Rank keys covering `width` symbols and count the `tied` keys, i.e. those shared by suffixes that may differ later."""
    groups = SaltedGroups(keyed, "key", "sequence", "offset")
    is_tied = (F.count("*") > 1) & (F.max(F.col("size") - F.col("offset")) > width)
    ranked_keys, (tie_count,) = materialise_with_metrics(
        with_sort_id(groups.aggregate(is_tied.alias("tied")), "rank", "key"),
        "ranks",
        F.count_if("tied"),
    )
    return (
        groups.join(ranked_keys).withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        ),
        tie_count,
    )


def _with_lcp(
    sorted_df: DataFrame, levels: list[_Level], first_width: int
) -> DataFrame:
    """Add `lcp`. Most adjacent suffixes differ within `head`; the rest are compared by each level's keys, widest first."""
    previous_df = sorted_df.withColumn("slot", F.col("slot") + 1).toDF(
        *(f"other_{name}" for name in sorted_df.columns)
    )
    pairs = sorted_df.join(
        previous_df, F.col("slot") == F.col("other_slot"), "left"
    ).select(
        *("slot", "sequence", "offset", "other_sequence", "other_offset"),
        F.least(
            F.col("size") - F.col("offset"), F.col("other_size") - F.col("other_offset")
        ).alias("most"),
        _common_prefix_length("head", "other_head").alias("lcp"),
    )
    pairs = materialise(pairs, "neighbours")
    can_extend = (F.col("lcp") == first_width) & (F.col("most") > first_width)
    long_matches = pairs.filter(can_extend)
    for level in reversed(levels):
        for side in ("", "other_"):
            keys = level.keys.select("sequence", "offset", "key").toDF(
                f"{side}sequence", "at", f"{side}key"
            )
            long_matches = long_matches.withColumn(
                "at", F.col(f"{side}offset") + F.col("lcp")
            )
            long_matches = long_matches.join(keys, [f"{side}sequence", "at"], "left")
        lcp = F.least(
            F.col("lcp") + level.unit * _common_prefix_length("key", "other_key"),
            "most",
        )
        long_matches = long_matches.withColumn("lcp", lcp).drop(
            "at", "key", "other_key"
        )
    return (
        pairs.filter(~can_extend)
        .unionByName(long_matches)
        .select("slot", "sequence", "offset", "lcp")
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the common prefix length of two array columns, or 0 if either is null."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(
        F.array_position(F.array_append(matches, False), False) - 1, F.lit(0)
    ).cast("int")


def _find_block_repeats(block: pa.Table) -> pa.Table:
    """Find repeats within a block and flag suffixes that may have a longer match outside it as `open` (unresolved).

    The last suffix is always open, so each open suffix's `lcp` can be recomputed relative to the previous open suffix.
    """
    block = block.sort_by("slot")
    lcp = block["lcp"].to_numpy().copy()
    positions = list(zip(block["sequence"].to_pylist(), block["offset"].to_pylist()))
    lengths = np.array(_previous_match_lengths(positions, lcp.tolist()), np.int32)
    left_boundary_lcp = np.minimum.accumulate(lcp)[:-1]
    right_boundary_lcp = np.minimum.accumulate(lcp[:0:-1])[::-1]
    is_open = np.append(
        lengths[:-1] < np.maximum(left_boundary_lcp, right_boundary_lcp), True
    )
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    id_columns = {name: block[name] for name in ("slot", "sequence", "offset")}
    return pa.table(
        {**id_columns, "lcp": lcp, "length": lengths, "open": is_open}
    ).filter(is_open | (lengths > 0))


def _previous_match_lengths(
    positions: list[tuple[int, int]], lcp: list[int]
) -> list[int]:
    """For each suffix, return the depth of the deepest LCP interval in which it is not the earliest occurrence.

    Intervals are traversed bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004), propagating the earliest suffix upwards.
    """
    lengths = [0] * len(positions)
    stack: list[tuple[int, int]] = []
    for earliest, next_lcp in enumerate([*lcp[1:], 0]):
        while stack and stack[-1][0] >= next_lcp:
            depth, candidate = stack.pop()
            earliest, later = (
                (candidate, earliest)
                if positions[candidate] < positions[earliest]
                else (earliest, candidate)
            )
            lengths[later] = depth
        stack.append((next_lcp, earliest))
    return lengths
