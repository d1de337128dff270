"""NumPy helpers for tokenization, ragged arrays and compact shuffle payloads."""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh3_64_intdigest

# Chunk size for multi-pass operations, small enough to fit in the CPU cache.
CACHED_BYTES = 1 << 17

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# Hashing is vectorized for words up to this many bytes. Longer words are rare and hashed in a loop.
_SHORT_WORD_BYTES = 24


def build_translation_table(char_class: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps non-matches to spaces."""
    lowered = (bytes([value]).lower() for value in range(256))
    return b"".join(byte if re.match(char_class, byte) else b" " for byte in lowered)


ALL_BUT_WHITESPACE = build_translation_table(rb"[^\x20\x09-\x0D]")


def split_words(
    texts: pa.Array, byte_map: bytes = ALL_BUT_WHITESPACE
) -> Iterator[list[bytes]]:
    """Split each text into UTF-8 encoded words after translating it with ``byte_map``."""
    return (
        text.translate(byte_map).split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one unsigned value into each 64-bit hash, in place."""
    hashes += values
    for _ in range(2):
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _hash_words(texts: list[bytes], byte_map: bytes) -> tuple[np.ndarray, np.ndarray]:
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(byte_map)
    bounds = find_run_starts(np.frombuffer(buffer, np.uint8) == ord(" "))
    starts = bounds[1::2]
    lengths = bounds[2::2] - bounds[1::2]
    windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = lengths.view(np.uint64) * _GOLDEN_RATIO
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        masks = _BYTE_PREFIX_MASKS.take(lengths[pending] - offset, mode="clip")
        hashes[pending] = update_hashes(
            hashes[pending], windows[starts[pending] + offset] & masks
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for idx in pending:
        hashes[idx] = xxh3_64_intdigest(
            buffer[starts[idx] : starts[idx] + lengths[idx]]
        )
    text_ends = starts.searchsorted(np.cumsum([len(text) + 1 for text in texts]))
    return np.insert(hashes, text_ends, 0), np.diff(text_ends, prepend=0) + 1


def hash_tokens(
    texts: pa.Array, byte_map: bytes = ALL_BUT_WHITESPACE
) -> tuple[np.ndarray, ...]:
    """Return the 64-bit hashes of all tokens and the token count per text.

    Each text is tokenized into words, followed by an empty word as the end-of-text token.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    bounds = [
        *find_run_starts(np.cumsum([*map(len, encoded)]) // CACHED_BYTES),
        len(encoded),
    ]
    chunk_results = (
        _hash_words(encoded[start:end], byte_map) for start, end in pairwise(bounds)
    )
    return tuple(map(np.concatenate, zip(*chunk_results, strict=True)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits."""
    max_value = int(values.max(initial=0))
    return values.astype(np.min_scalar_type(max_value), copy=False)


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(label, indices)`` per non-negative label, with both in ascending order."""
    order = np.argsort(downcast_unsigned(labels), kind="stable")
    starts = find_run_starts(labels[order])
    return zip(labels[order[starts]].tolist(), np.split(order, starts[1:]))


def argsort_within_groups(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return indices sorted by unsigned label, then by as many high-order value bits as fit.

    Label, value and index are packed into one 64-bit key. Sorting the keys is much faster than
    an argsort.
    """
    label_bits, value_bits = (
        int(c.max(initial=1)).bit_length() for c in (labels, values)
    )
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    sort_keys = np.left_shift(values, np.uint64(64 - value_bits))
    sort_keys >>= np.uint64(label_bits)
    sort_keys |= labels << np.uint64(64 - label_bits)
    sort_keys &= ~index_mask
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    return sort_keys.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order along with their original indices."""
    order = argsort_within_groups(np.zeros(1, np.uint8), hashes)
    hashes = hashes.take(order)
    # Collisions in the high-order bits are rare, so a merge sort finishes in one pass.
    exact_order = np.argsort(hashes, kind="stable")
    return hashes.take(exact_order), order.take(exact_order)


def iter_runs(labels: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(label, slice)`` for each run of equal labels."""
    bounds = [*find_run_starts(labels).tolist(), len(labels)]
    return ((int(labels[start]), slice(start, end)) for start, end in pairwise(bounds))


def lower_bounds(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Find each target's leftmost insertion index using vectorized binary search.

    Each target is searched within its own ``values[low:high]`` range, which must be sorted.
    """
    indices = low.astype(np.int64)
    for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probes = indices + ((1 << bit) - 1)
        indices += ((probes < high) & (values.take(probes, mode="clip") < targets)) * (
            1 << bit
        )
    return indices


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize and compress equal-length columns of non-negative integers.

    Each column is split into byte planes (all first bytes, then all second bytes, and so on) that
    are compressed as separate blocks. Small and frequent values therefore take a few bits each,
    compared with eight bytes per field in a shuffled row.
    """
    columns = [np.ascontiguousarray(downcast_unsigned(column)) for column in columns]
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(c.nbytes for c in columns)
    )
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize ``pack_columns`` output, returning each column in its smallest unsigned dtype."""
    widths = list(packed[1 : 1 + packed[0]])
    payload = np.frombuffer(zstandard.decompress(packed[1 + len(widths) :]), np.uint8)
    planes = iter(payload.reshape(sum(widths), -1))
    return [
        np.stack([next(planes) for _ in range(width)], axis=1).view(f"u{width}").ravel()
        for width in widths
    ]
