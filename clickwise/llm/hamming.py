"""Find near-duplicates between two tiles of fingerprints that share a signature, without an all-pairs comparison.

Among billions of fingerprints, thousands of unrelated ones collide on each signature. If the varying bits are
partitioned into k + 1 groups, any two fingerprints within Hamming distance k match exactly on at least one group.
Sorting by each group in turn therefore yields few candidate pairs and no false negatives.
"""

from collections.abc import Iterator

import numpy as np

from clickwise.llm.batches import slice_by_lengths, concat_ranges
from clickwise.llm.components import local_connected_components

FINGERPRINT_BITS = 64

_COMPARISONS_PER_BATCH = 1 << 19
# Approximate cost of gathering and comparing one candidate pair, relative to one comparison in a dense matrix.
_LISTED_PAIR_COST = 8

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list connecting ``left`` and ``right`` values within Hamming distance ``max_distance``."""
    nodes = roots = left[:0]
    for left_batch, right_batch in generate_candidate_pairs(left, right, max_distance):
        distances = np.bitwise_count((left_batch ^ right_batch).view(np.uint64))
        match_indices = np.nonzero((distances > 0) & (distances <= max_distance))
        if len(match_indices[0]):
            left_batch, right_batch = (
                side[match_indices]
                for side in np.broadcast_arrays(left_batch, right_batch)
            )
            nodes, roots = local_connected_components(
                np.concatenate([nodes, left_batch]),
                np.concatenate([roots, right_batch]),
            )
    return nodes, roots


def generate_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Pairs:
    """Yield bounded batches of candidates that include every pair within ``max_distance``.

    Each batch is two broadcast-compatible arrays. Falls back to all pairs when that is faster: for small tiles, or
    for fingerprints so similar that the bit groups prune few pairs.
    """
    n_pairs = len(left) * len(right)
    if n_pairs > _COMPARISONS_PER_BATCH:
        matches = [
            _match_masked_bits(left, right, mask)
            for mask in _build_bit_masks(left, right, max_distance + 1)
        ]
        if _LISTED_PAIR_COST * sum(counts.sum() for *_, counts in matches) < n_pairs:
            return (
                (
                    left[chunk].repeat(counts[chunk]),
                    sorted_right[concat_ranges(starts[chunk], counts[chunk])],
                )
                for sorted_right, starts, counts in matches
                for chunk in slice_by_lengths(counts, _COMPARISONS_PER_BATCH)
            )
    return (
        (chunk[:, None], right)
        for chunk in np.array_split(left, n_pairs // _COMPARISONS_PER_BATCH + 1)
    )


def _build_bit_masks(left: np.ndarray, right: np.ndarray, n_groups: int) -> np.ndarray:
    """Partition the bits that vary across the inputs into ``n_groups`` disjoint masks."""
    varying_bits = int(np.bitwise_or.reduce(np.concatenate([left, right]) ^ left[0]))
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if varying_bits >> bit & 1]
    return np.array(
        [sum(bits[group::n_groups]) for group in range(n_groups)], np.uint64
    ).view(np.int64)


def _match_masked_bits(
    left: np.ndarray, right: np.ndarray, mask: np.int64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``right`` sorted by its masked bits, and the start and length of each ``left`` value's matching range."""
    sorted_right = right[np.argsort(right & mask)]
    starts, stops = (
        np.searchsorted(sorted_right & mask, left & mask, side)
        for side in ("left", "right")
    )
    return sorted_right, starts, stops - starts
