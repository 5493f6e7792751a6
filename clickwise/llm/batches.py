"""Utilities for processing a task's texts as Arrow arrays in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield evenly sized slices of up to roughly ``batch_bytes`` bytes, without splitting a text."""
    return slice_by_lengths(pc.binary_length(texts).to_numpy(), batch_bytes)


def slice_by_lengths(lengths: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield row slices of similar total length, each exceeding ``batch_size`` by at most its last row."""
    if len(lengths):
        end_offsets = np.cumsum(lengths + 1, dtype=np.int64)
        num_batches = -(-int(end_offsets[-1]) // batch_size)
        stops = (
            np.searchsorted(
                end_offsets,
                end_offsets[-1] * np.arange(1, num_batches + 1) // num_batches,
            )
            + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *np.unique(stops).tolist()])
        )


def release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise retain indefinitely."""
    pa.default_memory_pool().release_unused()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def concat_lists(lists: pa.ListArray, lengths: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` into one list per group, with group sizes given by ``lengths``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets(lengths)), lists.values)


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets into that array."""
    strings = strings.cast(pa.large_binary())
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def from_bytes(
    data: np.ndarray, byte_offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array of ``data_type`` (default: string) by splitting ``data`` at ``byte_offsets``."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        data_type or pa.string(), len(byte_offsets) - 1, buffers
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_word), np.diff(
        offsets(is_word)[tokens.offsets.to_numpy()]
    )


def letters_only(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only letters and their combining marks. Words with no letters become empty."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|[^\pL\pM]+", "")


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return all code points and their word indices."""
    text = "".join([f" {word} " for word in words.to_pylist()])
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return code_points, segment_ids(pc.utf8_length(words).to_numpy() + 2)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each 64-bit sequence hash with one more value."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + np.asarray(values, np.uint64)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class WordCache:
    """Memoizes an expensive function per distinct word.

    Above ``capacity`` bytes, evicts the newest half, which holds the rarer words. Eviction does not affect results.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        batch_bytes: int = 1 << 17,
        capacity: int = 32 << 20,
    ):
        self._compute = compute
        self._step = batch_bytes
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._capacity:
            oldest_half = slice(len(self._words) // 2)
            self._words, self._values = (
                self._words[oldest_half],
                self._values[oldest_half],
            )
        encoded = words.cast(pa.string()).dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )

        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        computed = [
            self._compute(uncached_words[batch])
            for batch in slice_by_bytes(uncached_words, self._step)
        ]
        self._words, self._values = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays([self._values, *computed])
        release_memory()
        return self._values.take(cache_indices).take(encoded.indices)
