"""Store a corpus as one token id stream in patched frame-of-reference blocks, readable by document or by position.

The stream is a directory with two tables. Both use Spark's commit protocol, so failed tasks leave no partial output.

``segments`` has one file per ``doc_id`` range (a shard) and one row per group of consecutive whole documents:
``blocks`` holds the ``pfor``-encoded bytes, ``block_starts`` indexes them, ``doc_ids`` and ``doc_lengths`` delimit
the documents, and ``offset`` is the token offset within the shard. ``shards`` holds each shard's start position in
the stream. It is written last, so its presence marks the stream as complete.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, least, lit, xxhash64

from clickwise.llm import pfor
from clickwise.llm.batches import to_list_array, from_bytes, offsets, slice_by_bytes
from clickwise.llm.documents import sanitized_text
from clickwise.llm.storage import LARGE_ROW_PARQUET_OPTIONS
from clickwise.llm.tokenizing import TextEncoder

_SEGMENT_SCHEMA = """
    shard long, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    block_starts array<int>, blocks binary
"""


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    percentile: float = 0.9,
    segment_bytes: int = 4 << 20,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Each block's bit width fits ``percentile`` of its token ids. Each segment covers about ``segment_bytes`` of text.

    Null or empty text yields only the end id. All rows are written, including duplicates. Null ``doc_id`` values sort
    last, and ties are broken by text hash. Other columns are ignored, and empty input produces an empty stream.
    """
    if not 0 < percentile <= 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "The percentile must lie above 0 and at most at 1, and the end id must be a token id"
        )
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_state = broadcast.value
        shard = TaskContext.get().partitionId()
        offset = 0
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], segment_bytes):
                encoded = worker_state["encoder"](batch["text"][row_slice])
                lengths = encoded.value_lengths().to_numpy().astype(np.int64)
                ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                blocks, block_starts = pfor.encode(ids, percentile)
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": to_list_array(
                            batch["doc_id"][row_slice], [len(lengths)]
                        ),
                        "doc_lengths": [lengths + 1],
                        "block_starts": [block_starts.astype(np.int32)],
                        "blocks": [blocks.tobytes()],
                    }
                )
                offset += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    segments = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _SEGMENT_SCHEMA)
    )
    segments.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(f"{path}/segments")

    shard_sizes = (
        _read_segments(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.withColumn("start", shard_start).write.parquet(f"{path}/shards")


def read_documents(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids``, including the end id.

    With ``as_bytes``, the ids are packed as little-endian uint32 values, the format a training loop memory-maps.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            lengths = segment["doc_lengths"].values.to_numpy()
            ids = _decode_id_range(segment, 0, segment["n_tokens"].as_py())
            doc_offsets = offsets(lengths)
            if as_bytes:
                token_ids = from_bytes(ids, ids.itemsize * doc_offsets, pa.binary())
            else:
                token_ids = to_list_array(ids.astype(np.int32), lengths)
            columns = [
                segment["doc_ids"].values,
                segment["start"].as_py() + doc_offsets[:-1],
                lengths,
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return _read_segments_with_starts(spark, path).mapInArrow(decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read ``position`` and ``token_id`` for the range ``[start, stop)``, decoding only the overlapping blocks."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            segment_start = segment["start"].as_py()
            rel_start = max(start - segment_start, 0)
            rel_stop = min(stop - segment_start, segment["n_tokens"].as_py())
            ids = _decode_id_range(segment, rel_start, rel_stop).astype(np.int32)
            yield pa.record_batch(
                {
                    "position": segment_start + np.arange(rel_start, rel_stop),
                    "token_id": ids,
                }
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return (
        _read_segments_with_starts(spark, path, overlaps)
        .filter(overlaps)
        .mapInArrow(decode_range, "position long, token_id int")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_starts(
    spark: SparkSession, path: str, shard_filter: Column | str = "true"
) -> DataFrame:
    # Small enough to broadcast: one row per task that wrote a file.
    shards = (
        spark.read.parquet(f"{path}/shards")
        .filter(shard_filter)
        .select("shard", "start")
    )
    segments = _read_segments(spark, path).join(F.broadcast(shards), "shard")
    return segments.withColumn("start", col("start") + col("offset"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_id_range(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
    block_starts = segment["block_starts"].values.to_numpy()[
        first_block : -(-stop // pfor.BLOCK_SIZE)
    ]
    blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
    return pfor.decode(blocks, block_starts)[
        offset_in_block : offset_in_block + stop - start
    ]
