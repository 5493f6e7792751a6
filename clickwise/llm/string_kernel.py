"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between a batch of words and a fixed set of landmarks.

Two words are similar if they share character subsequences. A subsequence's weight decays with each skipped character.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickwise.llm.batches import (
    padded_code_points,
    combine_hashes,
    concat_ranges,
    slice_by_bytes,
)

# The word index, subsequence hash and gap count are packed into a single sortable integer.
_HASH_BITS, _GAP_BITS = 44, 4
_WORDS_PER_BATCH = _BYTES_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of ``length`` characters, including word boundaries, that skip at most ``max_gaps``.

    Each skipped character multiplies the weight by ``decay``. The cosine similarity is raised to the power ``degree``.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 3

    def __post_init__(self) -> None:
        if (
            self.length < 2
            or not 0 <= self.max_gaps < 1 << _GAP_BITS
            or not 0 < self.decay <= 1
            or self.degree < 1
        ):
            raise ValueError(
                "Use a length from 2, 0 to 15 gaps, a decay above 0 and up to 1, and a degree from 1"
            )

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse vectors as parallel arrays of word indices, subsequence hashes and weights."""
        code_points, char_word_ids = padded_code_points(words)
        char_word_ids = char_word_ids.astype(np.uint64)
        entries = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_word_ids[: -offsets[-1]] == char_word_ids[offsets[-1] :]
            )
            hashes = code_points[starts]
            for offset in offsets:
                hashes = combine_hashes(hashes, code_points[starts + offset])
            key = char_word_ids[starts] << _HASH_BITS | hashes >> 64 - _HASH_BITS
            entries.append(key << _GAP_BITS | offsets[-1] + 1 - self.length)
        sorted_entries = np.sort(np.concatenate(entries))
        keys = sorted_entries >> _GAP_BITS
        gaps = (sorted_entries & (1 << _GAP_BITS) - 1).astype(np.intp)
        is_first = np.diff(keys, prepend=~keys[:1]) != 0
        weights = np.bincount(
            np.cumsum(is_first) - 1, (self.decay ** np.arange(self.max_gaps + 1))[gaps]
        )
        keys = keys[is_first]
        word_ids = (keys >> _HASH_BITS).astype(np.intp)
        return (
            word_ids,
            keys & (1 << _HASH_BITS) - 1,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class _InvertedIndex(NamedTuple):
    """Maps each subsequence to a posting list of (landmark, weight) entries."""

    subsequences: pa.Array
    firsts: np.ndarray
    counts: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LandmarkIndex:
    """An inverted index of landmark words, so a query word is compared only with those that share a subsequence."""

    kernel: SubsequenceKernel
    words: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.words) > _WORDS_PER_BATCH:
            raise ValueError(f"There may be at most {_WORDS_PER_BATCH} landmarks")

    def similarities(
        self, words: pa.Array, projection: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the kernel matrix of shape (n_words, n_landmarks), multiplied by ``projection`` if given."""
        chunks = (
            self._compare(words[rows])
            for rows in [slice(0), *slice_by_bytes(words, _BYTES_AT_ONCE)]
        )
        return np.concatenate(
            [chunk if projection is None else chunk @ projection for chunk in chunks]
        )

    def nystrom_map(self) -> np.ndarray:
        """Return the Nystrom projection, under which dot products approximate the kernel (Williams and Seeger, 2001)."""
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(pa.array(self.words, pa.string())).astype(np.float64)
        )
        above_tolerance = eigvals > 1e-4
        return (eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance])).astype(
            np.float32
        )

    @cached_property
    def _index(self) -> _InvertedIndex:
        word_ids, hashes, weights = self.kernel.features(
            pa.array(self.words, pa.string())
        )
        order = np.argsort(hashes, kind="stable")
        unique_hashes, starts, counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        return _InvertedIndex(
            pa.array(unique_hashes), starts, counts, word_ids[order], weights[order]
        )

    def _compare(self, words: pa.Array) -> np.ndarray:
        index, (word_ids, hashes, weights) = self._index, self.kernel.features(words)
        slots = pc.index_in(hashes, index.subsequences).fill_null(-1).to_numpy()
        matched = np.flatnonzero(slots >= 0)
        counts = index.counts[slots[matched]]
        postings = concat_ranges(index.firsts[slots[matched]], counts)
        flat_indices = (
            np.repeat(word_ids[matched] * len(self.words), counts)
            + index.landmarks[postings]
        )
        products = np.repeat(weights[matched], counts) * index.weights[postings]
        cosines = np.bincount(
            flat_indices, products, len(words) * len(self.words)
        ).astype(np.float32)
        kernel_values = cosines.copy()
        for _ in range(1, self.kernel.degree):
            kernel_values *= cosines
        return kernel_values.reshape(len(words), len(self.words))
