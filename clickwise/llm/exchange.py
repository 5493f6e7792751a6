"""Join every token in a corpus against a table that grows with the corpus, without exploding to one row per token.

Documents are stored in dictionary-encoded blocks of several megabytes: the distinct words plus a word index for each
position. Each block's distinct keys are hash-partitioned into shards, and the shards' replies are joined back to the
block. Positions are never shuffled, and even the most frequent key costs only one entry per block, which avoids hot
shards. Each request from a block to a shard is serialized as one row of compressed arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import default_settings, new_run_dir
from clickwise.llm.batches import to_list_array, offsets, release_memory, slice_by_bytes
from clickwise.llm.storage import LARGE_ROW_PARQUET_OPTIONS, limit_arrow_batch_bytes
from clickwise.sources.buckets import (
    get_default_bucket_count,
    read_buckets,
    write_buckets,
)

Arrays = Sequence[np.ndarray]
# Counters stored alongside the arrays so Spark can aggregate them without decompressing the payload.
Counters = Sequence[int]
# Yields a (shard, request) pair for each shard that a block needs to query.
RequestBuilder = Callable[[Arrays], Iterable[tuple[int, Arrays]]]
# Yields output batches from a block's document ids, its arrays, and its replies ordered by wave and shard.
Use = Callable[[pa.Array, Arrays, list[Arrays]], Iterable[pa.RecordBatch]]

# A task needs about twelve times this much memory. Larger blocks reduce key duplication across blocks.
BLOCK_BYTES = 16 << 20

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, tallies array<long>, arrays array<binary>"
)
_REQUEST_SCHEMA = "block long, wave long, shard int, arrays array<binary>"
_REPLY_SCHEMA = f"{_REQUEST_SCHEMA}, tallies array<long>"


@dataclass(frozen=True)
class BlockStore:
    """A shared directory of blocks and per-wave replies, bucketed identically so they can be read as one table."""

    spark: SparkSession
    folder: str
    buckets: int

    def blocks(self) -> DataFrame:
        return self.read("blocks")

    def replies(self, wave: int) -> DataFrame:
        return self.read(f"replies-{wave}")

    def read(self, subdir: str = "*") -> DataFrame:
        schema = f"{_REPLY_SCHEMA}, doc_ids array<long>"
        return read_buckets(
            self.spark, f"{self.folder}/{subdir}", schema, "block", self.buckets
        )

    def write(self, subdir: str, rows: DataFrame) -> None:
        """Write ``rows`` to ``subdir`` and clean up the shuffle files before the next dataset is computed."""
        with default_settings(
            self.spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            write_buckets(
                rows,
                f"{self.folder}/{subdir}",
                "block",
                self.buckets,
                **LARGE_ROW_PARQUET_OPTIONS,
            )


def store_blocks(
    docs: DataFrame,
    build_block: Callable[[pa.RecordBatch], tuple[Arrays, Counters]],
    block_bytes: int,
) -> BlockStore:
    """Apply ``build_block`` to batches with about ``block_bytes`` bytes of ``text`` and store the resulting blocks."""

    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in slice_by_bytes(batch["text"], block_bytes):
                rows = batch[part]
                arrays, counters = build_block(rows)
                columns = [
                    [next(block_ids)],
                    to_list_array(rows["doc_id"], [len(rows)]),
                    _to_long_lists([counters]),
                    _compress_messages([arrays]),
                ]
                yield pa.record_batch(
                    columns, ["block", "doc_ids", "tallies", "arrays"]
                )
                release_memory()

    spark = docs.sparkSession
    store = BlockStore(
        spark, new_run_dir(spark, "word-blocks"), get_default_bucket_count(spark)
    )
    # Arrow batches can exceed the limit by one row, so leave headroom for each batch to fit in a single block.
    with limit_arrow_batch_bytes(spark, block_bytes - block_bytes // 4):
        store.write("blocks", docs.mapInArrow(build_partition_blocks, _BLOCK_SCHEMA))
    return store


def query_shards(
    store: BlockStore,
    request_builders: Sequence[RequestBuilder],
    handle_requests: Callable[[list[Arrays]], tuple[Iterable[Arrays], Counters]],
    n_shards: int,
) -> None:
    """Query the shards for all blocks and store the replies, running one wave per request builder in sequence.

    ``handle_requests`` receives all requests for one shard and returns replies in the same order. Each reply also
    includes its shard's counters.
    """

    def emit_requests(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(
                batch["block"].to_pylist(), batch["arrays"], strict=True
            ):
                if requests := {
                    shard: _compress_messages([arrays])
                    for shard, arrays in request_builders[wave](_unpack(payload))
                }:
                    metadata = {
                        "block": [block_id] * len(requests),
                        "wave": [wave] * len(requests),
                    }
                    shards, arrays = pa.array(
                        list(requests), pa.int32()
                    ), pa.concat_arrays(requests.values())
                    yield pa.record_batch(
                        metadata | {"shard": shards, "arrays": arrays}
                    )

    def process_shard(requests: pa.Table) -> pa.Table:
        release_memory()
        replies, counters = handle_requests(
            [_unpack(payload) for payload in requests["arrays"]]
        )
        reply_table = requests.drop_columns("arrays").append_column(
            "arrays", _compress_messages(replies)
        )
        return reply_table.append_column(
            "tallies", _to_long_lists([counters] * len(requests))
        )

    for wave in range(len(request_builders)):
        requests = (
            store.blocks()
            .select("block", "arrays")
            .mapInArrow(partial(emit_requests, wave), _REQUEST_SCHEMA)
        )
        replies = (
            requests.repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, _REPLY_SCHEMA)
        )
        store.write(f"replies-{wave}", replies.repartition(store.buckets, "block"))


def map_blocks_with_replies(
    store: BlockStore, process_block: Use, schema: str
) -> DataFrame:
    """Apply ``process_block`` to each block and its replies, streaming the output without a shuffle."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The block's own row has a null wave, so it sorts last.
        rows = pa.Table.from_batches(list(batches)).sort_by(
            [("wave", "ascending"), ("shard", "ascending")]
        )
        *replies, block = map(_unpack, rows["arrays"])
        release_memory()
        yield from process_block(rows["doc_ids"][-1].values, block, replies)

    return (
        store.read()
        .drop("tallies")
        .groupBy("block")
        .applyInArrow(process_group, schema)
    )


def dictionary_encode_words(chunks: Iterable[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the word index at each position. Frequent words get low indices to compress better.

    Chunks are dictionary-encoded incrementally, so the full word sequence is never held in memory as strings.
    """
    encoded_chunks = [chunk.dictionary_encode() for chunk in chunks]
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in encoded_chunks]
    ).dictionary_encode()
    counts = np.concatenate(
        [np.bincount(chunk.indices.to_numpy()) for chunk in encoded_chunks]
    )
    by_frequency = np.argsort(
        -np.bincount(merged.indices.to_numpy(), counts), kind="stable"
    )
    index_map = np.argsort(by_frequency).astype(np.uint32)[merged.indices.to_numpy()]
    release_memory()

    dict_offsets = offsets([len(chunk.dictionary) for chunk in encoded_chunks])
    bounds = offsets([len(chunk) for chunk in encoded_chunks])
    word_indices = np.empty(bounds[-1], np.uint32)
    for chunk, dict_offset, (start, stop) in zip(
        encoded_chunks, dict_offsets[:-1], pairwise(bounds), strict=True
    ):
        word_indices[start:stop] = index_map[dict_offset:][chunk.indices.to_numpy()]
    return merged.dictionary.take(by_frequency), word_indices


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(words),
    )


def slice_by_shard(
    sorted_hashes: np.ndarray, n_shards: int
) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty shard with its slice of ``sorted_hashes``."""
    shards = (sorted_hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    bounds = (
        [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        if len(shards)
        else []
    )
    return (
        (int(shards[start]), slice(start, stop)) for start, stop in pairwise(bounds)
    )


def _to_long_lists(rows: Sequence[Counters]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int64()))


def _compress_messages(messages: Iterable[Arrays]) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(values: np.ndarray) -> bytes:
        """Serialize the dtype code, then each byte plane, flushed separately to get its own compression statistics."""
        stream = compressor.compressobj(values.nbytes)
        parts = [values.dtype.str.encode()]
        for plane in (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        ):
            parts += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        return b"".join([*parts, stream.flush()])

    return pa.array(
        [[compress(values) for values in arrays] for arrays in messages],
        pa.list_(pa.binary()),
    )


def _unpack(message: pa.ListScalar) -> list[np.ndarray]:
    def decompress(payload: bytes) -> np.ndarray:
        dtype = np.dtype(payload[:3].decode())
        planes = np.frombuffer(zstandard.decompress(payload[3:]), np.uint8).reshape(
            dtype.itemsize, -1
        )
        return np.stack(planes, axis=1).ravel().view(dtype)

    return [decompress(payload) for payload in message.as_py()]
