"""Interpolated modified Kneser-Ney smoothing, computed on one block of n-grams at a time.

Follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
Each text is padded with start tokens so that every token has a full context. The highest order uses
raw counts, and lower orders use continuation counts (the number of distinct preceding words).
Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    CACHED_BYTES,
    update_hashes,
    downcast_unsigned,
    argsort_within_groups,
    pack_columns,
    concat_ranges,
    find_run_starts,
    iter_runs,
    sort_hashes,
    lengths_to_offsets,
    unpack,
)

UNKNOWN, START, FIRST_WORD = 0, 1, 2

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BLOCK_SCHEMA = "shard int, block binary"


def hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, given one array of word ids per position."""
    hashes = np.ones(len(words[0]), np.uint64)
    chunk_size = CACHED_BYTES // hashes.itemsize
    for start in range(0, len(hashes), chunk_size):
        for ids in words:
            update_hashes(
                hashes[start : start + chunk_size], ids[start : start + chunk_size]
            )
    return hashes


def pad_token_stream(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, ...]:
    """Prepend start tokens to each text. Return the stream and the positions of ``ids`` in it."""
    padded_lengths = lengths + order - 1
    positions = concat_ranges(lengths_to_offsets(padded_lengths) + order - 1, lengths)
    ids = downcast_unsigned(ids)
    stream = np.full(padded_lengths.sum(), START, ids.dtype)
    stream[positions] = ids
    return stream, positions


def ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array of word ids per position."""
    stream, positions = pad_token_stream(ids, lengths, order)
    return [stream[positions - lag] for lag in reversed(range(order))]


@dataclass(frozen=True)
class Counts:
    """N-grams, stored as one array of word ids per position, with additive count columns."""

    words: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def of(cls, words: list[np.ndarray]) -> "Counts":
        """Count the occurrences of each n-gram."""
        return cls(words, [np.ones(len(words[0]), np.uint8)]).summed()

    @classmethod
    def from_blocks(
        cls, blocks: Iterable[bytes], order: int, num_count_columns: int = 1
    ) -> "Counts":
        """Unpack the blocks and sum their count columns by n-gram."""
        parts = [[np.zeros(0, np.uint8)] * (order + num_count_columns)]
        for deltas, *other_columns in map(unpack, blocks):
            parts.append(
                [downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)), *other_columns]
            )
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return cls(columns[:order], columns[order:]).summed()

    def blocks(self, shard_ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield one packed block per shard, with first word ids sorted and delta-encoded."""
        shard_ids = downcast_unsigned(shard_ids)
        sort_indices = argsort_within_groups(shard_ids, self.words[0])
        first_words, *other_columns = (
            column.take(sort_indices) for column in self.words + self.values
        )
        for shard, rows in iter_runs(shard_ids.take(sort_indices)):
            # An out-of-order word id makes its delta wrap around, but it still decodes correctly.
            deltas = np.diff(first_words[rows], prepend=np.uint64(0))
            yield shard, pack_columns(
                [deltas, *(column[rows] for column in other_columns)]
            )

    def summed(self) -> "Counts":
        """Sum the counts into one row per distinct n-gram, sorted by hash."""
        hashes, sort_indices = sort_hashes(hash_ngrams(self.words))
        run_starts = find_run_starts(hashes)
        duplicate_positions = np.flatnonzero(hashes[1:] == hashes[:-1])
        first_rows = sort_indices.take(run_starts)
        duplicate_rows = sort_indices.take(duplicate_positions + 1)
        # Most n-grams appear only once, so aggregate just the duplicate rows.
        group_ids = duplicate_positions - np.arange(len(duplicate_positions))
        group_starts = find_run_starts(group_ids)
        duplicate_groups = group_ids[group_starts]

        def sum_column(column: np.ndarray) -> np.ndarray:
            totals = column.take(first_rows)
            group_sums = np.add.reduceat(
                column.take(duplicate_rows), group_starts, dtype=np.uint64
            )
            group_sums = downcast_unsigned(group_sums + totals[duplicate_groups])
            totals = totals.astype(
                np.promote_types(totals.dtype, group_sums.dtype), copy=False
            )
            totals[duplicate_groups] = group_sums
            return totals

        words = [ids.take(first_rows) for ids in self.words]
        return Counts(
            words, [sum_column(downcast_unsigned(column)) for column in self.values]
        )

    def continuations(self) -> "Counts":
        """Count the words that precede each suffix. The n-grams must be distinct."""
        return Counts.of(self.words[1:])

    def contexts(self) -> "Counts":
        """Sum ``context_terms`` by prefix. The n-grams must be distinct."""
        return Counts(self.words[:-1], context_terms(self.values[0])).summed()


def blocks_to_batch(blocks: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    """Convert packed blocks to a record batch with ``BLOCK_SCHEMA``."""
    by_shard = dict(blocks)
    columns = [
        pa.array(by_shard.keys(), pa.int32()),
        pa.array(by_shard.values(), pa.binary()),
    ]
    return pa.record_batch(columns, names=["shard", "block"])


def context_terms(counts: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context: its count and flags for 1, 2 and 3+."""
    return [
        counts,
        *(flag.view(np.uint8) for flag in (counts == 1, counts == 2, counts >= 3)),
    ]


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of counts equal to 1, 2, 3 and 4."""
    return np.array([np.count_nonzero(counts == count) for count in (1, 2, 3, 4)])


def estimate_discounts(count_freqs: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from an order's ``counts_of_counts``."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        float(k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1])
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def interpolate(
    lower_order_probs: np.ndarray | float,
    counts: np.ndarray,
    context: Sequence,
    discounts: Sequence[float],
) -> np.ndarray:
    """Compute one order's probabilities by interpolating with those of the next lower order.

    ``context`` holds the summed ``context_terms``. Unseen contexts back off to the lower order.
    """
    total, *follower_counts = context
    backoff_mass = sum(
        discount * count
        for discount, count in zip(discounts, follower_counts, strict=True)
    )
    discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )
