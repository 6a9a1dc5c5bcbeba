"""A kd-tree that yields its leaves or points in order of distance from a query."""

import heapq
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np


class _Split(NamedTuple):
    """An internal node. `low` and `high` bound its region along the axis; a child `~n` refers to leaf n."""

    axis: int
    value: float
    low: float
    high: float
    below: int
    above: int


class KdTree:
    """A kd-tree that splits points at the median of their widest axis, down to `leaf_size`. All distances are squared.

    The leaf regions cover the whole space, so a tree built on a sample can assign any point to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._splits: list[_Split] = []
        self.leaves = 0
        self._root = self._grow(
            points, np.full((points.shape[1], 2), [-np.inf, np.inf]), leaf_size
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf whose region contains each point."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
            elif len(indices):
                split = self._splits[node]
                is_below = points[indices, split.axis] <= split.value
                stack += [
                    (split.below, indices[is_below]),
                    (split.above, indices[~is_below]),
                ]
        return leaf_ids

    def nearest_leaves(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield (distance to region, leaf id) for each leaf, nearest first (Arya and Mount, 1993)."""
        coordinates = query.tolist()
        heap = [(0.0, self._root)]
        while heap:
            distance, node = heapq.heappop(heap)
            while node >= 0:
                axis, value, low, high, below, above = self._splits[node]
                coordinate = coordinates[axis]
                node, far_child = (
                    (below, above) if coordinate <= value else (above, below)
                )
                axis_distance = max(low - coordinate, coordinate - high, 0.0)
                heapq.heappush(
                    heap,
                    (
                        distance - axis_distance**2 + (coordinate - value) ** 2,
                        far_child,
                    ),
                )
            yield distance, ~node

    def _grow(self, points: np.ndarray, region: np.ndarray, leaf_size: int) -> int:
        if len(points) <= leaf_size or not (spreads := np.ptp(points, axis=0)).any():
            self.leaves += 1
            return ~(self.leaves - 1)
        axis = int(spreads.argmax())
        values = points[:, axis]
        split_value = float(min(np.median(values), values[values < values.max()].max()))
        lower_region = region.copy()
        upper_region = region.copy()
        lower_region[axis, 1] = upper_region[axis, 0] = split_value
        below = self._grow(points[values <= split_value], lower_region, leaf_size)
        above = self._grow(points[values > split_value], upper_region, leaf_size)
        self._splits.append(
            _Split(axis, split_value, *region[axis].tolist(), below, above)
        )
        return len(self._splits) - 1


class PointIndex:
    """A kd-tree index for incremental nearest-neighbor search (Hjaltason and Samet, 1999)."""

    def __init__(self, points: np.ndarray, leaf_size: int = 256) -> None:
        self._tree = KdTree(points, leaf_size)
        leaf_ids = self._tree.leaves_of(points)
        indices_by_leaf = np.split(
            np.argsort(leaf_ids, kind="stable"), np.cumsum(np.bincount(leaf_ids))
        )
        self._leaves = [(indices, points[indices]) for indices in indices_by_leaf]

    def nearest_points(
        self, query: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (distances, indices) for all points, nearest first, with a batch size that starts at `step` and grows.

        Leaves are visited lazily, and a point is yielded once no unvisited leaf is closer to the query.
        """
        leaves = self._tree.nearest_leaves(query)
        distances = np.zeros(0, query.dtype)
        candidate_indices = np.zeros(0, np.intp)
        next_leaf, num_visited = next(leaves), 0
        while next_leaf:
            leaf_batch = [
                self._leaves[leaf_id]
                for _, leaf_id in (next_leaf, *islice(leaves, num_visited))
            ]
            next_leaf, num_visited = next(leaves, None), num_visited + len(leaf_batch)
            deltas = np.concatenate([points for _, points in leaf_batch]) - query
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            candidate_indices = np.concatenate(
                [candidate_indices, *(indices for indices, _ in leaf_batch)]
            )
            is_ready = distances <= (next_leaf[0] if next_leaf else np.inf)
            ready_positions = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            while len(ready_positions):
                batch = ready_positions[:step]
                ready_positions = ready_positions[step:]
                yield distances[batch], candidate_indices[batch]
                step += len(batch) // 2
            distances = distances[~is_ready]
            candidate_indices = candidate_indices[~is_ready]
