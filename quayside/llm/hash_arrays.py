"""Read-only tables mapping 64-bit hashes to counts, stored as sorted arrays that workers mmap."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from quayside.llm import shared_files
from quayside.llm.arrays import (
    lower_bounds,
    downcast_unsigned,
    argsort_within_groups,
    find_run_starts,
    iter_runs,
)

# The directory has one entry for every 8 to 16 keys.
_BUCKET_BITS = 4
# Number of count rows that get a one-byte dictionary code. The last byte value marks all others.
_COMMON_ROWS = 255


class Shard(NamedTuple):
    """The arrays stored in one shard file.

    ``directory`` maps each key prefix to its start offset, so ``keys`` stores only the bits after
    the prefix. Most keys share a few count rows, so these are dictionary-encoded: ``rows`` stores
    each once and ``row_numbers`` holds each key's code. The rows for the keys at the indices in
    ``rare_places`` are appended to ``rows``.
    """

    directory: np.ndarray
    keys: np.ndarray
    row_numbers: np.ndarray
    rare_places: np.ndarray
    rows: np.ndarray

    def rows_at(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the indices into ``rows`` for the keys at ``key_indices``."""
        row_indices = self.row_numbers.take(key_indices).astype(np.int64)
        rare = np.flatnonzero(row_indices == _COMMON_ROWS)
        row_indices[rare] += self.rare_places.searchsorted(
            key_indices[rare].astype(self.rare_places.dtype)
        )
        return row_indices

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the count row for each key, or a row of zeros if the key is missing."""
        if not len(self.keys):
            return np.zeros((len(keys), self.rows.shape[1]), np.uint8)
        buckets, suffixes = _split_keys(
            keys, len(self.directory).bit_length() - 1, self.keys.dtype
        )
        ends = self.directory.take(buckets + 1)
        positions = lower_bounds(
            self.keys, self.directory.take(buckets), ends, suffixes
        )
        key_indices = np.minimum(positions, len(self.keys) - 1)
        rows = self.rows.take(self.rows_at(key_indices), axis=0)
        rows[
            np.flatnonzero(
                (positions == ends) | (self.keys.take(key_indices) != suffixes)
            )
        ] = 0
        return rows


def _factorize_rows(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each count row as a zero-based integer shared only by identical rows."""

    def factorize(values: np.ndarray) -> np.ndarray:
        return pd.factorize(values, size_hint=_COMMON_ROWS)[0]

    codes = np.zeros(len(counts[0]), np.int64)
    for column in counts:
        if (int(codes.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 2**63:
            codes = factorize(codes)
            column = factorize(column)
        codes = codes * (int(column.max(initial=0)) + 1) + column.astype(np.int64)
    return factorize(codes)


def _dictionary_encode_rows(
    counts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode counts as a shard's ``row_numbers``, ``rare_places`` and flattened ``rows``."""
    codes = _factorize_rows(counts)
    frequencies = np.bincount(codes)
    common_codes = np.argsort(-frequencies, kind="stable")[:_COMMON_ROWS]
    byte_codes = np.full(len(frequencies), _COMMON_ROWS, np.uint8)
    source_indices = np.zeros(len(frequencies), np.int64)
    byte_codes[common_codes], source_indices[codes] = np.arange(
        len(common_codes)
    ), np.arange(len(codes))
    row_numbers = byte_codes[codes]
    rare_indices = np.flatnonzero(row_numbers == _COMMON_ROWS)
    stored_indices = np.concatenate([source_indices[common_codes], rare_indices])
    rows = np.stack(
        [column[stored_indices].astype(np.int64) for column in counts], axis=1
    ).ravel()
    return row_numbers, downcast_unsigned(rare_indices), downcast_unsigned(rows)


def _split_keys(
    keys: np.ndarray, prefix_bits: int, suffix_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its prefix and as many following bits as fit in ``suffix_dtype``."""
    suffixes = (
        keys << np.uint64(prefix_bits) >> np.uint64(64 - 8 * suffix_dtype.itemsize)
    )
    return (keys >> np.uint64(64 - prefix_bits)).astype(np.int64), suffixes.astype(
        suffix_dtype
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A lookup table with ``width`` counts per key, sharded by ``key % shards``."""

    path: str
    shards: int
    width: int
    _mapped: dict[int, Shard] = field(default_factory=dict, compare=False, repr=False)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        # In NumPy, division by a constant is several times faster than modulo.
        return downcast_unsigned(
            keys - keys // np.uint64(self.shards) * np.uint64(self.shards)
        )

    def _file(self, shard_id: int) -> str:
        return f"{self.path}-{shard_id:06d}.arrow"

    def write(
        self,
        shard_id: int,
        keys: np.ndarray,
        counts: Sequence[np.ndarray],
        whole_keys: bool = False,
    ) -> None:
        """Write a shard from sorted, distinct keys and their counts.

        Unless ``whole_keys`` is set, each key is stored in four bytes, which gives a false positive
        rate of about one in 300 million lookups regardless of table size.
        """
        prefix_bits = max(len(keys).bit_length() - _BUCKET_BITS, 1)
        buckets, suffixes = _split_keys(
            keys, prefix_bits, np.dtype("u8" if whole_keys else "u4")
        )
        directory = np.bincount(buckets + 1, minlength=(1 << prefix_bits) + 1).cumsum()
        shard = Shard(
            downcast_unsigned(directory), suffixes, *_dictionary_encode_rows(counts)
        )
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard
        ]
        batch = pa.record_batch(columns, names=Shard._fields)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        shared_files.publish(self._file(shard_id), sink.getvalue())

    def _shard(self, shard_id: int) -> Shard:
        if shard_id not in self._mapped:
            batch = pa.ipc.open_file(
                shared_files.memory_map(self._file(shard_id))
            ).get_batch(0)
            *arrays, rows = (column.values.to_numpy() for column in batch.columns)
            self._mapped[shard_id] = Shard(*arrays, rows.reshape(-1, self.width))
        return self._mapped[shard_id]

    def first_counts(self, shard_id: int) -> np.ndarray:
        """Return the first count of every key in a shard."""
        shard = self._shard(shard_id)
        return shard.rows[:, 0].take(shard.rows_at(np.arange(len(shard.keys))))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return ``width`` arrays with the counts for each key, using zero for missing keys."""
        # Sort keys into storage order and deduplicate them so each is looked up only once.
        order = argsort_within_groups(self.shard_of(keys), keys)
        keys = keys.take(order)
        starts = find_run_starts(keys)
        unique_keys = keys.take(starts)
        rows = [np.zeros((0, self.width), np.uint8)]
        rows += (
            self._shard(shard_id).find(unique_keys[run])
            for shard_id, run in iter_runs(self.shard_of(unique_keys))
        )
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = np.repeat(
            np.arange(len(unique_keys)), np.diff(starts, append=len(keys))
        )
        return downcast_unsigned(np.concatenate(rows)).take(inverse, axis=0).T
