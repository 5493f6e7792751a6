"""Training-set counts of the n-grams that end at each token of a corpus.

Counts are not pruned. Each n-gram is keyed and sharded by its own 64-bit hash, so the continuations of a frequent
word or context are spread across shards, which avoids skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickwise.execution import get_parallelism
from clickwise.llm import exchange
from clickwise.llm.batches import (
    slice_by_lengths,
    from_bytes,
    combine_hashes,
    offsets,
    segment_ids,
    to_bytes_and_offsets,
    split_words,
)
from clickwise.llm.documents import sanitized_text
from clickwise.llm.exchange import Arrays, Counters

NGRAMS_PER_SHARD = 2_000_000

# Start-of-text sentinel, used as the context before the first word.
_START_HASH = np.uint64(1)


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents with their token counts, training flags and n-gram counts."""

    doc_ids: pa.Array
    lengths: np.ndarray
    is_training: np.ndarray
    # One array per order, unigrams first. ``ngrams`` holds the block-local index of the n-gram ending at each token,
    # and ``totals`` holds the count of each distinct n-gram.
    ngrams: list[np.ndarray]
    totals: list[np.ndarray]

    def parts(self, n_tokens: int = 1 << 17) -> Iterator["CountedBlock"]:
        """Split the block into chunks of about ``n_tokens`` tokens to keep per-token arrays small."""
        bounds = offsets(self.lengths)
        for doc_slice in slice_by_lengths(self.lengths, n_tokens):
            ngrams = [
                ngram_ids[bounds[doc_slice.start] : bounds[doc_slice.stop]]
                for ngram_ids in self.ngrams
            ]
            yield CountedBlock(
                self.doc_ids[doc_slice],
                self.lengths[doc_slice],
                self.is_training[doc_slice],
                ngrams,
                self.totals,
            )

    def counts(self) -> np.ndarray:
        """Return the training-set n-gram counts with shape ``(order, n_tokens)``."""
        return np.stack(list(map(np.take, self.totals, self.ngrams)), dtype=float)

    def own_counts(self) -> np.ndarray:
        """Like ``counts``, but only count occurrences within each token's own document."""
        doc_keys = segment_ids(self.lengths).astype(np.int64) << 32
        unique_by_order = (
            np.unique(doc_keys | ngram_ids, return_inverse=True, return_counts=True)
            for ngram_ids in self.ngrams
        )
        return np.stack([counts[inverse] for _, inverse, counts in unique_by_order])


@dataclass(frozen=True)
class TrainingTotals:
    order: int
    documents: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class CountedCorpus:
    store: exchange.BlockStore
    totals: TrainingTotals

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows, without a shuffle."""
        order = self.totals.order

        def attach_counts(
            doc_ids: pa.Array, block: Arrays, replies: list[Arrays]
        ) -> list[pa.RecordBatch]:
            ngrams = [_distinct_ngrams(block, size + 1)[1] for size in range(order)]
            ends = np.cumsum([ngram_ids.max() + 1 for ngram_ids in ngrams])
            totals = np.split(
                np.concatenate([counts for (counts,) in replies]), ends[:-1]
            )
            return func(
                CountedBlock(doc_ids, block[0], block[1], ngrams, totals)
            ).to_batches()

        return exchange.map_blocks_with_replies(self.store, attach_counts, schema)


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    block_bytes: int = exchange.BLOCK_BYTES,
) -> CountedCorpus:
    """Count n-grams up to ``order`` in the rows where ``is_training`` is true, and look up the counts for all rows.

    Each text is tokenized into ASCII-lowercased words, followed by one end token.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    store = exchange.store_blocks(texts, _tokenize, block_bytes)
    counters = (
        store.blocks()
        .agg(*(F.sum(col("tallies")[index]) for index in range(3)))
        .first()
    )
    n_documents, n_tokens, n_all_tokens = (count or 0 for count in counters)
    n_shards = max(get_parallelism(docs.sparkSession), n_all_tokens // NGRAMS_PER_SHARD)

    def build_requests(size: int, block: Arrays) -> Iterator[tuple[int, Arrays]]:
        hashes, ngram_ids = _distinct_ngrams(block, size)
        counts = _downcast_counts(
            np.bincount(ngram_ids[np.repeat(block[1], block[0])], minlength=len(hashes))
        )
        for shard, part in exchange.slice_by_shard(hashes, n_shards):
            yield shard, [np.diff(hashes[part], prepend=np.uint64(0)), counts[part]]

    exchange.query_shards(
        store,
        [partial(build_requests, size + 1) for size in range(order)],
        _sum_counts,
        n_shards,
    )
    unigram_shards = store.replies(wave=0).select("shard", "tallies").distinct()
    vocab_size = unigram_shards.agg(F.sum(col("tallies")[0])).first()[0] or 0
    return CountedCorpus(
        store, TrainingTotals(order, n_documents, n_tokens, vocab_size)
    )


def _tokenize(rows: pa.RecordBatch) -> tuple[Arrays, Counters]:
    words, words_per_text = split_words(pc.ascii_lower(rows["text"]))
    data, bounds = to_bytes_and_offsets(words)
    # The end token is represented by an empty string.
    ends = np.cumsum(words_per_text)
    vocab, word_ids = exchange.dictionary_encode_words(
        [from_bytes(data, np.insert(bounds, ends, bounds[ends]))]
    )
    lengths = words_per_text + 1
    is_training = rows["is_training"].to_numpy(zero_copy_only=False)
    counters = [is_training.sum(), lengths[is_training].sum(), lengths.sum()]
    return [lengths, is_training, exchange.hash_words(vocab), word_ids], counters


def _distinct_ngrams(block: Arrays, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of n-grams of length ``size`` and the index of the one ending at each token."""
    lengths, _, word_hashes, word_ids = block
    if size == 1:
        hashes, inverse = _unique_with_inverse(word_hashes)
        return hashes, inverse[word_ids]
    hashes = word_hashes[word_ids]
    for _ in range(1, size):
        hashes = np.roll(hashes, 1)
        hashes[offsets(lengths)[:-1]] = _START_HASH
        hashes = combine_hashes(hashes, word_hashes[word_ids])
    return _unique_with_inverse(hashes)


def _sum_counts(requests: list[Arrays]) -> tuple[list[Arrays], Counters]:
    _, ngram_ids = _unique_with_inverse(
        np.concatenate([np.cumsum(deltas) for deltas, _ in requests])
    )
    totals = np.bincount(
        ngram_ids, np.concatenate([counts for _, counts in requests])
    ).astype(np.uint64)
    ends = np.cumsum([len(counts) for _, counts in requests])
    return [
        [counts] for counts in np.split(_downcast_counts(totals)[ngram_ids], ends[:-1])
    ], [np.count_nonzero(totals)]


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(hashes, return_inverse=True)`` using half the memory."""
    sort_indices = np.argsort(hashes).astype(np.int32)
    sorted_hashes = hashes[sort_indices]
    is_new = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    inverse = np.empty_like(sort_indices)
    inverse[sort_indices] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_hashes[is_new], inverse


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
