"""A suffix array over one shard of word ids, with vectorized search for many suffixes at once.

Built by prefix doubling (Manber and Myers, 1993). Search also uses doubling: suffixes starting with
the concatenation of two strings are found by binary search within the range of the first string.
The number of steps is therefore logarithmic in the match length, even for repetitive text.
"""

from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import find_run_starts


class Ranges(NamedTuple):
    """Half-open rank ranges ``[low, high)`` of the suffixes that start with each search string."""

    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Ranges":
        """Return the ranges at the given indices, clipping any that are out of bounds."""
        return Ranges(
            self.low.take(indices, mode="clip"), self.high.take(indices, mode="clip")
        )


class SuffixArray:
    """Sorted index of all suffixes of a sequence of non-negative ids.

    Each document must end with a unique sentinel id, so that matches never cross document
    boundaries. ``positions`` maps each rank to its suffix's start, and ``ranks`` is the inverse.
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        self._first_ids, self.positions = np.divmod(
            np.sort(text * size + np.arange(size)), size
        )
        self.ranks = np.zeros(size, np.int64)
        tied = self._rank(np.arange(size), self._first_ids)
        prefix_length = 1
        while len(tied):
            positions = self.positions[tied]
            keys = self.ranks[positions] * size + self.ranks[positions + prefix_length]
            order = np.argsort(keys)
            self.positions[tied] = positions[order]
            tied = self._rank(tied, keys[order])
            prefix_length = 2 * prefix_length

    def _rank(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Assign suffixes with equal keys their lowest rank and return the indices still tied."""
        starts = find_run_starts(keys)
        run_lengths = np.diff(starts, append=len(keys))
        self.ranks[self.positions[indices]] = np.repeat(indices[starts], run_lengths)
        return indices[np.repeat(run_lengths > 1, run_lengths)]

    def starting_with(self, ids: np.ndarray) -> Ranges:
        """Return the range of suffixes that start with each id."""
        return Ranges(
            *(np.searchsorted(self._first_ids, ids, side) for side in ("left", "right"))
        )

    def followed_by(
        self, first: Ranges, lengths: np.ndarray | int, second: Ranges
    ) -> Ranges:
        """Narrow ``first`` to the suffixes that continue with ``second`` after ``lengths`` ids."""
        low = first.low
        high = np.where(second.low < second.high, first.high, first.low)
        bounds = np.stack([low, low])
        targets = np.stack(second)
        lengths = np.broadcast_to(lengths, low.shape)
        for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
            active = np.flatnonzero(high - low >= 1 << bit)
            probes = bounds[:, active] + (1 << bit) - 1
            next_positions = self.positions.take(probes, mode="clip") + lengths[active]
            before_target = (
                self.ranks.take(next_positions, mode="clip") < targets[:, active]
            )
            bounds[:, active] += ((probes < high[active]) & before_target) * (1 << bit)
        return Ranges(*bounds)


class SuffixSearch:
    """Search for every suffix of a query. Negative ids never match; the query must end in one."""

    def __init__(self, index: SuffixArray, query: np.ndarray):
        self.index = index
        # Maps each power-of-two span length to the match ranges at every query position.
        self._spans: dict[int, Ranges] = {}
        span, ranges = 1, index.starting_with(query)
        while (ranges.low < ranges.high).any():
            self._spans[span] = ranges
            ranges = index.followed_by(
                ranges, span, ranges.take(np.arange(len(query)) + span)
            )
            span *= 2

    def longest(
        self, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, Ranges]:
        """Return the length and range of the longest match at each start, capped by ``limits``."""
        lengths = np.zeros(len(starts), np.int64)
        best = Ranges(
            np.zeros_like(lengths), np.full_like(lengths, len(self.index.positions))
        )
        for span, ranges in reversed(self._spans.items()):
            active = np.flatnonzero(lengths + span <= limits)
            next_ranges = ranges.take(starts[active] + lengths[active])
            low, high = self.index.followed_by(
                best.take(active), lengths[active], next_ranges
            )
            extended = active[low < high]
            best.low[extended], best.high[extended] = low[low < high], high[low < high]
            lengths[extended] += span
        return lengths, best

    def common_lengths(self, starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each (query start, text position) pair."""
        lengths = np.zeros(len(starts), np.int64)
        for span, ranges in reversed(self._spans.items()):
            low, high = ranges.take(starts + lengths)
            ranks = self.index.ranks[positions + lengths]
            lengths += ((low <= ranks) & (ranks < high)) * span
        return lengths
