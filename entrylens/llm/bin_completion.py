"""Bin packing by bin completion (Korf, 2002 and 2003): branch and bound that fills one whole bin per step."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus unavoidable waste in bins with large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carryover += small_sizes.pop()
        waste += max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Pack items of size 1 to `capacity` into the fewest bins found within a search budget of `effort` completions.

    Best-fit decreasing provides the initial incumbent. Each step branches on the undominated completions of the bin
    with the largest remaining item, and a branch is pruned once it wastes too much space to beat the incumbent.
    The result is optimal if the search finishes within budget. Otherwise best-fit decreasing completes the current
    branch, and the better of that packing and the incumbent is returned.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, capacity, effort)
    bins: list[Bin] = []
    branch_stack: list[int] = []
    waste = branch_index = 0
    while len(incumbent) > lower_bound:
        allowed_waste = (len(incumbent) - 1) * capacity - total_size - waste
        if completed_bin := next(
            islice(remaining.completions(allowed_waste), branch_index, None), None
        ):
            remaining.take(completed_bin)
            bins.append(completed_bin)
            branch_stack.append(branch_index)
            waste = waste + capacity - sum(completed_bin)
            branch_index = 0
            if not remaining.sizes:
                incumbent = list(bins)
        elif remaining.effort <= 0:
            return min(
                incumbent,
                bins + best_fit_decreasing(remaining.counts.elements(), capacity),
                key=len,
            )
        elif bins:
            remaining.put_back(bins[-1])
            waste = waste - capacity + sum(bins.pop())
            branch_index = branch_stack.pop() + 1
        else:
            break
    return incumbent


class _RemainingItems:
    """Multiset of unpacked items, counted by size so that equal items never create duplicate branches."""

    def __init__(self, sizes: Iterable[int], capacity: int, effort: int) -> None:
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.capacity = capacity
        self.effort = effort

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def completions(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most `allowed_waste`, fullest first."""
        if allowed_waste < 0:
            return
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        for subset in self._fillings(free_space, allowed_waste):
            self.effort -= 1
            if self.effort <= 0:
                return
            if not self._is_dominated(subset, free_space - sum(subset)):
                yield largest, *subset

    def _available(self, size: int) -> int:
        """Count the remaining items of the given size, excluding the single largest item."""
        return self.counts.get(size, 0) - (size == self.sizes[-1])

    def _between(self, low: int, high: int) -> list[int]:
        return self.sizes[bisect_left(self.sizes, low) : bisect_right(self.sizes, high)]

    def _fillings(self, free_space: int, allowed_waste: int) -> Iterator[Bin]:
        """Yield subsets that fit in `free_space`. Exact fits of one or two items are cheap to find and come first."""
        if self._available(free_space):
            yield (free_space,)
            return
        for size in self._between((free_space + 1) // 2, free_space):
            if self._available(size) and self._available(free_space - size) > (
                2 * size == free_space
            ):
                yield size, free_space - size
        reachable = self._reachable_sums(free_space)
        for total in range(free_space, max(0, free_space - allowed_waste) - 1, -1):
            if reachable[-1] >> total & 1:
                subsets = self._summing_to(total, len(reachable) - 1, reachable)
                yield from (
                    subset
                    for subset in subsets
                    if total < free_space or len(subset) != 2
                )

    def _reachable_sums(self, free_space: int) -> list[int]:
        """Return, for each n, a bitset of the subset sums up to `free_space` using items of the n smallest sizes."""
        reachable, mask = [1], (2 << free_space) - 1
        for size in self._between(1, free_space):
            sums = reachable[-1]
            for _ in range(min(self._available(size), free_space // size)):
                sums |= sums << size
            reachable.append(sums & mask)
        return reachable

    def _summing_to(
        self, total: int, num_sizes: int, reachable: list[int]
    ) -> Iterator[Bin]:
        """Yield subsets that sum to `total` using items of the `num_sizes` smallest sizes, larger items first."""
        if not total:
            yield ()
        for size_index in reversed(
            range(min(num_sizes, bisect_right(self.sizes, total)))
        ):
            if not reachable[size_index + 1] >> total & 1:
                return
            size = self.sizes[size_index]
            for count in range(min(self._available(size), total // size), 0, -1):
                if reachable[size_index] >> (remainder := total - count * size) & 1:
                    yield from (
                        (size,) * count + tail
                        for tail in self._summing_to(remainder, size_index, reachable)
                    )

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added, or could replace items whose total size is no larger."""
        sums: set[int] = set()
        multi_item_sums: set[int] = set()
        for size in subset:
            multi_item_sums |= {total + size for total in sums}
            sums |= multi_item_sums | {size}
        swap_ranges = [(total, total + waste) for total in multi_item_sums]
        swap_ranges += [(size + 1, size + waste) for size in {0, *subset}]
        return any(
            self._available(size) > subset.count(size)
            for bounds in swap_ranges
            for size in self._between(*bounds)
        )
