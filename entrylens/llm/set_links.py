"""Exact Jaccard comparison of shingle sets within candidate groups, in bounded tiles and without materialising pairs.

Candidates have the columns (`arena`, `node`, `component`, `size`, `is_target`), where `arena` identifies the group.
Each member is compared with its group's targets, except those already known to be in the same connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.llm.arrays import lengths_to_offsets, concat_ranges
from entrylens.operators.joins import SaltedGroups
from entrylens.runtime import materialise, materialise_with_metrics

# Row limit for broadcasting narrow integer tables, which avoids shuffling the texts or shingle sets.
BROADCAST_ROWS = 500_000

_LINKS_PER_BATCH = 10_000


class _TileMember(NamedTuple):
    tile: list[int]
    component: int
    is_target: bool
    is_probe: bool
    shingles: np.ndarray


@dataclass(frozen=True)
class Tiling:
    """Candidate rows annotated with their group's target and probe block counts.

    A group is `crowded` if its targets span multiple blocks, so its tile count grows quadratically with its size.
    """

    rows: DataFrame
    count: int
    crowded_count: int

    @classmethod
    def of(cls, candidates: DataFrame, tile_shingles: int) -> "Tiling":
        """Build a tiling that limits each tile to roughly `tile_shingles` shingles each for targets and probes."""
        tiled = _with_block_counts(candidates.distinct(), tile_shingles)
        rows, counts = materialise_with_metrics(
            tiled, "tiles", F.count("*"), F.count_if(_has_multiple_target_blocks())
        )
        return cls(rows, *counts)

    def candidates(self, crowded: bool) -> DataFrame:
        """Return candidates from groups with multiple target blocks if `crowded`, otherwise from groups with one."""
        return self.rows.filter(_has_multiple_target_blocks() == crowded).drop(
            "target_blocks", "probe_blocks"
        )


def confirmed_links(
    tiling: Tiling, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return links (`left`, `right`) between components with a member pair at least `threshold_percent` similar.

    `shingle_sets` holds the `shingles` of each `node`. Transitively implied links may be omitted.
    """
    target_block, probe_block = (
        F.pmod(F.xxhash64("node"), F.col(name))
        for name in ("target_blocks", "probe_blocks")
    )
    probe_tiles = F.transform(
        _indices("target_blocks"), lambda index: F.array("arena", index, probe_block)
    )
    target_tiles = F.transform(
        _indices("probe_blocks"), lambda index: F.array("arena", target_block, index)
    )
    tiles = F.when(
        F.col("is_target"), F.array_union(probe_tiles, target_tiles)
    ).otherwise(probe_tiles)
    members = shingle_sets.join(
        broadcast_if_small(tiling.rows, tiling.count), "node"
    ).withColumn("tile", F.explode(tiles))
    is_target = F.col("is_target") & (F.col("tile")[1] == target_block)
    is_probe = F.col("tile")[2] == probe_block
    members = members.withColumns({"is_target": is_target, "is_probe": is_probe})
    # Sort deterministically so that a retried task produces the same links.
    members = (
        members.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .select(*_TileMember._fields)
    )

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(_iter_members(batches), attrgetter("tile"))
        links = (
            link
            for _, tile in by_tile
            for link in _find_links_in_tile(list(tile), threshold_percent)
        )
        for link_batch in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(list(zip(*link_batch)), names=["left", "right"])

    return members.mapInArrow(find_partition_links, "left long, right long")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count`, an upper bound, is within `BROADCAST_ROWS`."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def _indices(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _has_multiple_target_blocks() -> Column:
    return F.col("target_blocks") > 1


def _with_block_counts(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Add each group's block counts: `target_blocks` for its targets and `probe_blocks` for all its members.

    Probe blocks are kept small, but large enough that replicating the targets into each tile at most doubles its size.
    """
    groups = SaltedGroups(materialise(candidates, "candidates"), "arena", "node")
    target_shingle_count = F.sum(F.when(F.col("is_target"), F.col("size")))
    probe_block_size = F.least(
        F.greatest(target_shingle_count, F.lit(tile_shingles / 16)),
        F.lit(tile_shingles),
    )
    block_counts = groups.aggregate(
        F.ceil(target_shingle_count / tile_shingles).alias("target_blocks"),
        F.ceil(F.sum("size") / probe_block_size).alias("probe_blocks"),
    )
    return groups.join(block_counts.filter(F.col("target_blocks") > 0))


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
    for batch in batches:
        *fields, shingles = batch.columns
        shingle_sets = np.split(
            shingles.flatten().to_numpy(),
            np.cumsum(shingles.value_lengths().to_numpy()),
        )
        yield from map(
            _TileMember, *(field.to_pylist() for field in fields), shingle_sets
        )


def _find_links_in_tile(
    members: list[_TileMember], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Compare each probe with the targets of other components, merging components as links are found.

    A shingle unique to one member cannot be in any intersection. Counting only shared shingles therefore gives an
    upper bound on similarity, which prunes most non-matching pairs before the exact comparison.
    """
    components = np.array([member.component for member in members])
    targets = np.flatnonzero([member.is_target for member in members])
    sizes = np.array([len(member.shingles) for member in members])
    offsets = lengths_to_offsets(sizes)
    shingles = np.concatenate([member.shingles for member in members])
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    shared_counts = np.add.reduceat((frequencies > 1)[codes], offsets[:-1])
    in_probe = np.zeros(len(frequencies), bool)

    def filter_similar(
        probe: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlap
            >= threshold_percent * (sizes[probe] + sizes[candidates] - overlap)
        ]

    for probe in np.flatnonzero([member.is_probe for member in members]):
        candidates = targets[components[targets] != components[probe]]
        candidates = filter_similar(
            probe,
            candidates,
            np.minimum(shared_counts[candidates], shared_counts[probe]),
        )
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        matches = in_probe[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_probe[probe_codes] = False
        linked = np.unique(
            components[
                filter_similar(
                    probe,
                    candidates,
                    np.add.reduceat(
                        matches, lengths_to_offsets(sizes[candidates])[:-1]
                    ),
                )
            ]
        )
        yield from (
            (int(components[probe]), component) for component in linked.tolist()
        )
        components[np.isin(components, linked)] = components[probe]
