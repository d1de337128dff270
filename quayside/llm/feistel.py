"""Keyed permutation of an integer range of any size, computed independently for each value.

Follows Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). A Feistel network
permutes integers of an even bit width and is reapplied to out-of-range results until they fall in
range (cycle walking). Suitable for shuffling, but not cryptographically secure.
"""

import hashlib

import numpy as np

_ROUNDS = 8
# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _apply_feistel_network(
    values: np.ndarray, half_bits: int, round_keys: np.ndarray
) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for round_key in round_keys:
        mixed = right + round_key
        for shift, multiplier in _MIX_STEPS:
            mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
        left, right = right, left ^ mixed & mask
    return left << half_bits | right


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each value through the permutation of ``range(size)`` determined by ``key``."""
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"Only the numbers below {size} can be permuted.")
    half_bits = ((size - 1).bit_length() + 1) // 2
    digest = hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest()
    round_keys = np.frombuffer(digest, "<u8")
    results = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        results[pending] = _apply_feistel_network(
            results[pending], half_bits, round_keys
        )
        pending = pending[results[pending] >= size]
    return results.astype(np.int64)
