"""Keyed pseudo-random functions on NumPy arrays, deterministic across machines."""

from hashlib import blake2b

import numpy as np

# The increment and finalizer multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index through a keyed permutation of 0 to ``size - 1``.

    An eight-round Feistel network permutes the smallest even-bit-width domain that covers ``size``.
    Out-of-range results are permuted again until they are in range, which takes at most four passes
    on average (cycle-walking; Black and Rogaway, 2002). No permutation table is materialized.
    """
    if ((indices < 0) | (indices >= size)).any():
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    half_mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(blake2b(key.encode()).digest(), "<u8")
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & half_mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
