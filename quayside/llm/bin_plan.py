"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best fit decreasing.

Follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
(1990). Items of the same size are interchangeable, so identical bins are planned as a group. Time
and memory depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from operator import attrgetter
from typing import NamedTuple


class Bins(NamedTuple):
    """A group of ``number`` identical bins, with ``contents`` as ``(size, copies)`` pairs."""

    number: int
    contents: tuple[tuple[int, int], ...]
    room: int

    def filled(self, num_bins: int, size: int, copies: int) -> "Bins":
        """Return ``num_bins`` of these bins with ``copies`` items of ``size`` added to each."""
        return Bins(
            num_bins, (*self.contents, (size, copies)), self.room - size * copies
        )


class _UnassignedItems:
    """Multiset of item sizes not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {size: count for size, count in counts.items() if count}
        self.sizes = sorted(self.counts)

    def _walk(self, indices: range, excluded: tuple[int, ...]) -> Iterator[int]:
        for size in map(self.sizes.__getitem__, indices):
            yield from repeat(size, self.counts[size] - excluded.count(size))

    def largest(self, limit: int, excluded: tuple[int, ...]) -> int:
        """Return the largest size up to ``limit``, ignoring ``excluded`` items, or 0 if none."""
        return next(
            self._walk(range(bisect_right(self.sizes, limit))[::-1], excluded), 0
        )

    def can_fit(
        self, num_items: int, above: int, space: int, excluded: tuple[int, ...]
    ) -> bool:
        """Check whether ``num_items`` items larger than ``above`` fit in ``space`` together."""
        larger_indices = range(bisect_right(self.sizes, above), len(self.sizes))
        smallest = list(islice(self._walk(larger_indices, excluded), num_items))
        return len(smallest) == num_items and sum(smallest) <= space

    def pair_exceeds(self, size: int, space: int, excluded: tuple[int, ...]) -> bool:
        """Check whether two items with a combined size above ``size`` fit in ``space``."""
        larger = self.sizes[
            bisect_right(self.sizes, size // 2) : bisect_left(self.sizes, space)
        ]
        return any(
            first + self.largest(space - first, (*excluded, first)) > size
            for first in reversed(larger)
            if self.counts[first] > excluded.count(first)
        )

    def take(self, items: tuple[int, ...]) -> int:
        """Remove as many complete sets of ``items`` as possible and return the number of sets."""
        num_sets = min(self.counts[size] // items.count(size) for size in items)
        for size in items:
            self.counts[size] -= num_sets
            if not self.counts[size]:
                del self.counts[size], self.sizes[bisect_left(self.sizes, size)]
        return num_sets


def _find_dominant_set(
    unassigned: _UnassignedItems, item: int, capacity: int
) -> tuple[int, ...] | None:
    """Find up to three items, including ``item``, that share a bin in some optimal packing.

    A set is dominant if any other items packed with ``item`` can be split into groups that are each
    no larger than a corresponding item of the set, because swapping them never overfills a bin.
    """
    space = capacity - item
    second = unassigned.largest(space, (item,))
    if not second:
        return (item,)
    if second == space:
        return item, second
    if unassigned.can_fit(3, 0, space, (item,)):
        return None
    if third := unassigned.largest(space - second, (item, second)):
        return (
            None
            if unassigned.can_fit(2, third, space, (item,))
            else (item, second, third)
        )
    return None if unassigned.pair_exceeds(second, space, (item,)) else (item, second)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Bins], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and the remaining item counts.

    Removing items only removes alternatives, so a dominant set is fixed as many times as possible.
    """
    unassigned = _UnassignedItems(counts)
    fixed_bins = []
    prev_count = -1
    while len(fixed_bins) > prev_count:
        prev_count = len(fixed_bins)
        for size in unassigned.sizes[::-1]:
            while size in unassigned.counts and (
                items := _find_dominant_set(unassigned, size, capacity)
            ):
                contents = tuple((item, 1) for item in items)
                fixed_bins.append(
                    Bins(unassigned.take(items), contents, capacity - sum(items))
                )
    return fixed_bins, unassigned.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Assign each item, in decreasing size order, to the fullest bin that can hold it.

    The chosen bin remains the best fit for the next item of the same size, so all copies that fit
    are assigned at once.
    """
    by_free_space, groups = attrgetter("room"), []
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, size, key=by_free_space)
            best = (
                groups.pop(index)
                if index < len(groups)
                else Bins(remaining, (), capacity)
            )
            copies = min(best.room // size, remaining)
            num_bins = min(best.number, remaining // copies)
            remaining -= num_bins * copies
            if best.contents and num_bins < best.number:
                groups.insert(index, best._replace(number=best.number - num_bins))
            insort(groups, best.filled(num_bins, size, copies), key=by_free_space)
    return groups


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Plan bins for ``counts[size]`` items of each size from 1 to ``capacity``."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)
