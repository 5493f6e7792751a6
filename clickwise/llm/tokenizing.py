"""Cached tokenization from a ``tokenizers`` JSON file, much faster than encoding every text in full.

A plain byte-level tokenizer never merges a character with the whitespace that follows it, or a letter with a full
stop or comma. Texts can therefore be split at those boundaries, and each distinct piece is encoded once and cached.
Other tokenizers fall back to encoding whole texts.
"""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickwise.llm.batches import (
    WordCache,
    concat_lists,
    from_bytes,
    offsets,
    to_bytes_and_offsets,
)

_PIECES_PER_CALL = 64


class TextEncoder:
    """Encodes texts as token id lists. Special tokens are not added, and any in the input are treated as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = None
        if _is_plain_byte_level(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
            self._pieces = WordCache(self._encode_pieces)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces is None:
            return self._encode(texts)
        data, text_bounds = to_bytes_and_offsets(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return concat_lists(
            self._pieces(from_bytes(data, bounds)),
            np.diff(np.searchsorted(bounds, text_bounds)),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode chunks of concatenated pieces, then split the ids back into pieces using token byte lengths."""
        data, bounds = to_bytes_and_offsets(pieces)
        is_chunk_boundary = ~_find_safe_boundaries(data)[bounds]
        is_chunk_boundary[::_PIECES_PER_CALL] = True
        ids = self._encode(from_bytes(data, bounds[is_chunk_boundary])).values
        token_offsets = np.searchsorted(
            offsets(self._token_bytes[ids.to_numpy()]), bounds
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that are guaranteed token boundaries regardless of wider context."""
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    punctuation = np.flatnonzero((data == 0x2C) | (data == 0x2E))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    follows_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    prev_lower = data.take(punctuation - 1, mode="clip") | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[follows_non_space]] = is_boundary[
        punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    ] = True
    return is_boundary
