"""BagMinHash signatures (Ertl, 2018) of texts represented as multisets of word shingles.

The probability that two signatures agree in a component equals the weighted Jaccard similarity of
their bags: the sum of per-shingle minimum counts divided by the sum of per-shingle maximum counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rollcall.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    positions_within_segments,
    split_words,
)
from rollcall.llm.hashing import GOLDEN_GAMMA, mix64

# Each point is packed into one integer: arrival time in the high bits, signature tag in the low
# bits. Times are integer ticks, so they do not depend on how many points are drawn per pass.
_TAG_BITS = 24
_TICKS_PER_UNIT = 2.0**34
_POINTS_PER_PASS = 1 << 14


@dataclass(frozen=True)
class ShingleBags:
    """Each text's distinct ``shingles``, with counts (``weights``) and text index (``owners``)."""

    texts: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def as_sets(self) -> pa.ListArray:
        """Expand each bag to a set with one element per occurrence, preserving overlap sizes."""
        occurrence = positions_within_segments(self.weights).astype(np.uint64)
        elements = np.repeat(self.shingles, self.weights) + occurrence * GOLDEN_GAMMA
        sizes = np.bincount(self.owners, self.weights, self.texts).astype(np.int64)
        return to_list_array(elements.view(np.int64), sizes_to_offsets(sizes))


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash each lowercased n-gram of ``shingle_size`` words. Shorter texts yield one shingle."""
    words, text_indices = split_words(pc.utf8_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.bincount(text_indices, minlength=len(texts))
    word_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(word_offsets[-1], np.uint64)
    padded[word_offsets[text_indices] + positions_within_segments(word_counts)] = (
        word_hashes[words.indices.to_numpy()]
    )

    ngram_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + padded[i : i + len(ngram_hashes)]
    shingle_counts = np.diff(word_offsets) - shingle_size + 1
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = mix64(
        ngram_hashes[np.arange(len(text_indices)) + text_indices * (shingle_size - 1)]
    )

    shingle_offsets = sizes_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[shingle_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        len(texts),
        text_indices[run_starts[:-1]],
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def compute_signatures(bags: ShingleBags, num_hashes: int, seed: int = 0) -> np.ndarray:
    """Return one signature of ``num_hashes`` components per text.

    Each weight level 1, 2, 3, ... of a shingle is a Poisson process whose points are assigned to
    random components. A component keeps the earliest point from any level up to the shingle's
    count. The levels are the leaves of a binary tree, and only the subtrees 1, 2, 3-4, 5-8, ...
    that start within the count are needed. Each subtree is simulated as one process at the combined
    rate of its leaves, and each point is assigned to a leaf uniformly at random. A process stops
    once its time exceeds that of every component of its text, usually at the first point.
    """
    subtree_counts = np.frexp(bags.weights - 1)[1] + 1
    height = positions_within_segments(subtree_counts)
    levels_below = (1 << height) >> 1
    text_indices = np.repeat(bags.owners, subtree_counts)
    num_leaves = np.maximum(levels_below, 1).astype(np.uint64)
    leaf_limits = (np.repeat(bags.weights, subtree_counts) - levels_below).astype(
        np.uint64
    )
    stream_seeds = mix64(
        np.repeat(bags.shingles, subtree_counts)
        + (height + 64 * seed).astype(np.uint64)
    )
    last_times = np.zeros(len(stream_seeds), np.uint64)

    min_points = np.full((bags.texts, num_hashes), np.iinfo(np.uint64).max)
    stop_times = np.empty(bags.texts, np.uint64)
    num_drawn = 0
    while len(stream_seeds):
        batch_size = min(max(_POINTS_PER_PASS // len(stream_seeds), 1), num_hashes)
        arrival_bits = mix64(
            stream_seeds
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        leaf_bits = mix64(arrival_bits)
        num_drawn += batch_size

        gaps = (
            -np.log(((arrival_bits >> 32) + 0.5) * 2.0**-32)
            * (_TICKS_PER_UNIT / num_hashes)
            / num_leaves
        )
        times = last_times + _cumulative_sum(gaps.astype(np.uint64))
        within_weight = leaf_bits & (num_leaves - 1) < leaf_limits
        flat_indices = text_indices * num_hashes + (
            (arrival_bits & 0xFFFFFFFF) * num_hashes >> 32
        ).view(np.int64)
        points = times << _TAG_BITS | leaf_bits >> (64 - _TAG_BITS)
        np.minimum.at(
            min_points.ravel(), flat_indices[within_weight], points[within_weight]
        )

        active_texts = text_indices[np.diff(text_indices, prepend=-1) > 0]
        stop_times[active_texts] = min_points[active_texts].max(axis=1) >> _TAG_BITS
        active_processes = np.flatnonzero(times[-1] <= stop_times[text_indices])
        process_state = text_indices, num_leaves, leaf_limits, stream_seeds, times[-1]
        text_indices, num_leaves, leaf_limits, stream_seeds, last_times = (
            field[active_processes] for field in process_state
        )
    return min_points & ((1 << _TAG_BITS) - 1)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> pa.ListArray:
    """Hash each signature to one LSH key per band."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for components in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + components)
    return to_list_array(
        keys.ravel().view(np.int64), np.arange(len(signatures) + 1) * num_bands
    )


def _cumulative_sum(rows: np.ndarray) -> np.ndarray:
    # NumPy's cumsum along axis 0 is slow for a single long row.
    return rows if len(rows) == 1 else rows.cumsum(axis=0)
