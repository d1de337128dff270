"""Plan a Hamming search over 64-bit fingerprints using the generalised pigeonhole principle.

Follows Qin et al., "GPH: Similarity search in Hamming space" (ICDE 2018). Split the bits into m
partitions and assign each a threshold of at least -1, so that the thresholds sum to d - m + 1. Two
fingerprints within distance d are then within the threshold of at least one partition. Any such
allocation finds all neighbours, so each fingerprint uses its lowest-cost allocation.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8

BitPositions = tuple[int, ...]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return _to_signed_int64(sum(1 << bit for bit in bits))


def flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all masks with up to ``radius`` of the given bits set, in ascending popcount order."""
    return [
        bit_mask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, size) for size in range(radius + 1))


def extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into the low-order bits."""
    return sum((fingerprints >> bit & 1) << index for index, bit in enumerate(bits))


def bit_correlations(cooccurrence: np.ndarray, total: int) -> np.ndarray:
    """Compute the absolute correlation of each pair of bits from their co-occurrence counts."""
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return (
        np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(len(joint_probs)))
    )


def group_bits(
    correlations: np.ndarray, bits: Sequence[int], num_groups: int
) -> list[BitPositions]:
    """Greedily cluster bits into groups of near-equal width.

    Each group is seeded with the most correlated unassigned bit, then extended with the bits most
    correlated with the group.
    """
    unassigned, groups = list(bits), []
    for remaining_groups in range(num_groups, 0, -1):
        width = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                int(correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(correlations[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's minimum-cost thresholds and their total cost by dynamic programming.

    ``costs[p, t + 1, q]`` is the cost of threshold ``t`` in partition ``p`` for query ``q``, with
    ``t`` from -1 to the distance. The chosen values of ``t + 1`` sum to a budget of distance + 1.
    """
    num_partitions, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(num_queries, num_levels - 1)
    allocations = np.zeros((num_partitions, num_queries), np.int32)
    for partition in range(num_partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            remaining, np.arange(num_queries)
        ]
        remaining -= allocations[partition]
    allocations[0] = remaining
    return allocations.T - 1, min_costs[-1]


def _convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the distribution of the total distance over two independent sets of bits."""
    return np.stack(
        [(first[: d + 1] * second[d::-1]).sum(axis=0) for d in range(len(first))]
    )


def _estimate_threshold_costs(
    width: int, total: int, distance_probs: np.ndarray
) -> np.ndarray:
    """Estimate each threshold's probe and verification cost from the distance distribution."""
    probe_counts = np.array(
        [[hamming_ball_size(width, radius)] for radius in range(len(distance_probs))]
    )
    return np.pad(
        PROBE_COST * probe_counts + total * distance_probs.cumsum(axis=0),
        ((1, 0), (0, 0)),
    )


def choose_partitions(
    cooccurrence: np.ndarray, total: int, distance: int
) -> list[BitPositions]:
    """Split the bits into the number of partitions with the lowest cost for a typical fingerprint.

    Fewer, wider partitions need more probes but yield fewer false positives, so they become
    cheaper as the dataset grows.
    """
    correlations = bit_correlations(cooccurrence, total)
    bit_probs = cooccurrence.diagonal() / max(total, 1)
    distance_probs = np.zeros((FINGERPRINT_BITS, distance + 2, 1))
    distance_probs[:, 1, 0] = 2 * bit_probs * (1 - bit_probs)
    distance_probs[:, 0] = 1 - distance_probs[:, 1]

    def estimate_cost(partitions: list[BitPositions]) -> float:
        distributions = (
            reduce(_convolve, distance_probs[list(bits), :-1]) for bits in partitions
        )
        costs = [
            _estimate_threshold_costs(len(bits), total, probs)
            for bits, probs in zip(partitions, distributions)
        ]
        return allocate_thresholds(np.stack(costs))[1][0]

    partition_counts = range(1, min(distance + 1, FINGERPRINT_BITS) + 1)
    return min(
        (
            group_bits(correlations, range(FINGERPRINT_BITS), count)
            for count in partition_counts
        ),
        key=estimate_cost,
    )


def distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of the histogram at each Hamming distance from each value.

    The result is indexed by ``[d, value]``, with ``d`` from 0 to ``distance``.
    """
    values = np.arange(len(histogram))
    fractions = np.zeros((distance + 1, len(histogram)))
    fractions[0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        fractions[1:] += fractions[:-1, values ^ 1 << bit]
    return fractions.astype(np.float32)


@dataclass(frozen=True)
class CandidateEstimates:
    """Candidate count estimates from exact per-slice histograms, assuming independent slices."""

    total: int
    slices: list[list[BitPositions]]
    shares: dict[BitPositions, np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's minimum-cost allocation of thresholds to partitions."""
        costs = []
        for slices in self.slices:
            slice_probs = (
                self.shares[bits][:, extract_bits(fingerprints, bits)]
                for bits in slices
            )
            costs.append(
                _estimate_threshold_costs(
                    sum(map(len, slices)), self.total, reduce(_convolve, slice_probs)
                )
            )
        return allocate_thresholds(np.stack(costs))[0]
