"""Byte-level BPE that encodes each distinct word in the corpus once.

Texts are pre-tokenized into words and their positions. Distinct words are hash-partitioned into shards and encoded
there, then their token ids are joined back and ordered by position. ``exchange`` handles the shuffle.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from clickwise.errors import InputError
from clickwise.execution import get_parallelism
from clickwise.llm import exchange
from clickwise.llm.batches import (
    to_list_array,
    concat_lists,
    slice_by_lengths,
    from_bytes,
    offsets,
    to_bytes_and_offsets,
    slice_by_bytes,
)
from clickwise.llm.documents import sanitized_text
from clickwise.llm.exchange import Arrays, Counters

Ranks = Mapping[bytes, int]

# GPT-2 pre-tokenization pattern: contractions and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WORDS_PER_SHARD = 500_000
# Batch size, in bytes when splitting text and in ids when assembling output.
_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line. Lower ids are merged first."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(f"The vocabulary at {path} lacks a token for some single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = exchange.BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``.

    Each match of ``pattern`` is encoded independently, with no special tokens. ``round_trip`` adds a ``decoded``
    column, equivalent to calling ``decode`` but without a second Python worker.

    Null or empty text yields no tokens. Document ids are passed through and may be null or non-unique, and duplicate
    rows are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    splitter = regex.compile(pattern)
    table = build_token_table(ranks)
    if splitter.groups:
        raise ValueError("The pattern must not capture groups")

    def build_block(batch: pa.RecordBatch) -> tuple[Arrays, Counters]:
        word_counts = []

        def split_words(texts: pa.Array) -> pa.Array:
            matches = [splitter.findall(text) for text in texts.to_pylist()]
            word_counts.extend(map(len, matches))
            return pa.array(matches, pa.list_(pa.string())).values

        words, word_indices = exchange.dictionary_encode_words(
            split_words(batch["text"][part])
            for part in slice_by_bytes(batch["text"], _AT_ONCE)
        )
        return [np.array(word_counts), word_indices, *_to_arrays(words)], [len(words)]

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    store = exchange.store_blocks(texts, build_block, block_bytes)
    n_words = store.blocks().agg(F.sum(col("tallies")[0])).first()[0] or 0
    n_shards = max(get_parallelism(docs.sparkSession), n_words // WORDS_PER_SHARD)

    def build_requests(block: Arrays) -> Iterator[tuple[int, Arrays]]:
        words = _from_arrays(*block[2:])
        hashes = exchange.hash_words(words)
        order = np.argsort(hashes, kind="stable")
        for shard, part in exchange.slice_by_shard(hashes[order], n_shards):
            yield shard, _to_arrays(words.take(order[part]))

    def encode_shard(requests: list[Arrays]) -> tuple[list[Arrays], Counters]:
        requested_words = pa.chunked_array(
            [_from_arrays(*request) for request in requests]
        ).dictionary_encode()
        distinct_words = requested_words.chunk(0).dictionary.to_pylist()
        ids = pa.array(
            [merge_bytes(word, ranks) for word in distinct_words], pa.list_(pa.int32())
        )
        replies = (ids.take(words.indices) for words in requested_words.chunks)
        return [
            (reply.value_lengths().to_numpy(), reply.values.to_numpy())
            for reply in replies
        ], [len(distinct_words)]

    def reassemble_documents(
        doc_ids: pa.Array, block: Arrays, replies: list[Arrays]
    ) -> Iterator[pa.RecordBatch]:
        words_per_text, word_indices, *words = block
        parts = [to_list_array(ids, lengths) for lengths, ids in replies]
        ids = pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()
        ids = ids.take(
            np.argsort(
                np.argsort(exchange.hash_words(_from_arrays(*words)), kind="stable")
            )
        )
        indices_by_text = to_list_array(word_indices, words_per_text)
        for rows in slice_by_lengths(words_per_text, _AT_ONCE):
            encoded = concat_lists(
                ids.take(indices_by_text[rows].flatten()), words_per_text[rows]
            )
            batch = pa.record_batch({"doc_id": doc_ids[rows], "token_ids": encoded})
            yield (
                batch.append_column("decoded", _join_bytes(encoded, table))
                if round_trip
                else batch
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    exchange.query_shards(store, [build_requests], encode_shard, n_shards)
    return exchange.map_blocks_with_replies(store, reassemble_documents, schema)


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. A null array yields null; a null or unknown id raises an error.

    The table from ``build_token_table`` is only vocabulary-sized, so it is shipped to every task to avoid a shuffle.
    """
    table = build_token_table(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_lengths(
                batch.value_lengths().fill_null(0).to_numpy(), _AT_ONCE
            ):
                yield _join_bytes(batch[rows], table)

    return arrow_udf(decode_batches, "binary")(token_ids)


def build_token_table(ranks: Ranks) -> pa.Array:
    """Build a lookup table of token bytes, indexed by token id."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )


def _join_bytes(id_lists: pa.ListArray, table: pa.Array) -> pa.Array:
    tokens = table.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("An id is null or not in the vocabulary")
    data, bounds = to_bytes_and_offsets(tokens)
    decoded = from_bytes(
        data,
        bounds[offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        pa.binary(),
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap of candidate merges keeps this fast even for multi-megabyte words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of segments, indexed by start offset: the end offset (0 once absorbed) and the previous start.
    stops = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = stops[start]
        if not middle or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(word[start : stops[stop]])) is not None:
            heapq.heappush(heap, (rank, start, stops[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(stops[:size]) if stop]


def _to_arrays(words: pa.Array) -> Arrays:
    data, bounds = to_bytes_and_offsets(words)
    return np.diff(bounds).astype(np.uint32), data


def _from_arrays(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    return from_bytes(data, offsets(lengths), pa.binary())
