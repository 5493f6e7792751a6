"""Encoded rows cached on the executors as NumPy arrays for iterative algorithms."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from clickwise.encoding.encoder import get_input_columns
from clickwise.encoding.matrices import Expander, MatrixReader, row_slices
from clickwise.execution import default_settings
from clickwise.functions.sql import quoted
from clickwise.models.network import Network, sigmoid, total_log_loss

# Approximate maximum number of partial results that one process merges during tree aggregation.
TREE_FAN_IN = 32

# With a byte limit set, Spark measures every column of an Arrow batch after each row, which costs more than copying
# the row. These rows are small, and the session's row limit still bounds the batch size.
_SMALL_ROW_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

Sums = list[np.ndarray]

# The row count and a (dictionary, indices) pair for each column.
_EncodedBlock = tuple[int, list[tuple[np.ndarray, np.ndarray]]]


class Block(NamedTuple):
    """A batch of rows. ``inputs(rows)`` returns a new feature matrix for the given slice or index array.

    Blocks from ``RowBlocks`` also support ``inputs(rows, centre)``, which subtracts ``centre`` from every row.
    """

    inputs: Callable[..., np.ndarray]
    columns: np.ndarray


def _add_sums(left: Sums | None, right: Sums | None) -> Sums | None:
    if left is None or right is None:
        return right if left is None else left
    return [np.add(a, b, dtype=np.float64) for a, b in zip(left, right, strict=True)]


def _encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a column by bit pattern, using the smallest index dtype. A constant column stores one index."""
    encoded = pa.array(column.view(f"u{column.itemsize}")).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy().view(column.dtype)
    indices = encoded.indices.to_numpy()
    return dictionary, indices[: 1 if len(dictionary) == 1 else None].astype(
        np.min_scalar_type(len(dictionary) - 1)
    )


def _decode(
    n_rows: int, columns: Sequence[tuple[np.ndarray, np.ndarray]], dtype: type
) -> np.ndarray:
    decoded = np.empty((len(columns), n_rows), dtype)
    for decoded_col, (dictionary, indices) in zip(decoded, columns, strict=True):
        decoded_col[:] = dictionary.take(indices, mode="wrap")
    return decoded


def _encode_blocks(
    df: DataFrame,
    columns: Sequence[str],
    read_features: Callable[[Sequence[pa.Array]], np.ndarray],
    dtype: type,
    order: str | None = None,
) -> RDD:
    """Encode each Arrow batch as a pickled block holding ``columns`` followed by the output of ``read_features``.

    If ``order`` is set, rows are sorted by that column within each partition, and block sizes are unchanged.
    """
    col_names = [*map(quoted, columns), *get_input_columns(df)]

    def to_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
        extra_cols = [
            column.to_numpy(zero_copy_only=False)
            for column in batch.columns[: len(columns)]
        ]
        return [
            column.astype(dtype)
            for column in (
                *extra_cols,
                *read_features(batch.columns[len(columns) : len(col_names)]),
            )
        ]

    def sort_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[Sequence[np.ndarray]]:
        if keyed_batches := [
            (batch.columns[-1].to_numpy().copy(), *to_arrays(batch))
            for batch in batches
        ]:
            keys, *chunked_cols = zip(*keyed_batches, strict=True)
            sort_idx = np.concatenate(keys).argsort(kind="stable")
            ends = np.cumsum([len(chunk) for chunk in keys])
            yield from zip(
                *(
                    np.split(np.concatenate(chunks).take(sort_idx), ends[:-1])
                    for chunks in chunked_cols
                ),
                strict=True,
            )

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty = (batch for batch in batches if batch.num_rows)
        for arrays in sort_partition(non_empty) if order else map(to_arrays, non_empty):
            yield pa.record_batch(
                {
                    "rows": [len(arrays[0])],
                    "numbers": [pickle.dumps([*map(_encode, arrays)])],
                }
            )

    projected_df = df.selectExpr(*col_names, *([quoted(order)] if order else []))
    with default_settings(df.sparkSession, _SMALL_ROW_ARROW_CONF):
        return projected_df.mapInArrow(
            serialize_batches, "rows long, numbers binary"
        ).rdd


def _blocks(
    expand: Expander,
    columns: int,
    dtype: type,
    joined: bool,
    stored: Iterable[_EncodedBlock],
) -> Iterator[Block]:
    def build_block(encoded_blocks: Sequence[_EncodedBlock]) -> Block:
        ends = np.cumsum([n_rows for n_rows, _ in encoded_blocks])
        width = len(encoded_blocks[0][1]) - columns
        extra_cols = np.empty((columns, ends[-1]), dtype)
        features = np.empty((ends[-1], width), dtype)
        for end, (n_rows, encoded_cols) in zip(ends, encoded_blocks, strict=True):
            extra_cols[:, end - n_rows : end] = _decode(
                n_rows, encoded_cols[:columns], dtype
            )
            features[end - n_rows : end] = _decode(
                n_rows, encoded_cols[columns:], dtype
            ).T

        def get_inputs(
            rows: slice | np.ndarray, centre: np.ndarray | None = None
        ) -> np.ndarray:
            return expand(
                (
                    features[rows]
                    if isinstance(rows, slice)
                    else features.take(rows, axis=0)
                ).T,
                centre,
            )

        return Block(get_inputs, extra_cols)

    return map(
        build_block,
        filter(None, [list(stored)]) if joined else ([block] for block in stored),
    )


class RowBlocks:
    """A DataFrame's network inputs and numeric ``columns``, encoded once and cached in packed blocks.

    Use as a context manager. Blocks spill to disk and are recomputed if an executor is lost. They are stored
    in an RDD because each pass is an imperative per-partition loop followed by a tree reduction, and to avoid
    query planning overhead on every pass. If ``joined`` is set, each partition is concatenated into a single
    block, so partition size must be bounded. ``order`` names a non-null integer column used to sort such a
    partition after packing, which is cheaper than sorting rows.

    Every pass transfers all blocks from the cache to Python, so columns use lossless dictionary encoding.
    """

    def __init__(
        self,
        df: DataFrame,
        reader: MatrixReader,
        columns: Sequence[str],
        dtype: type,
        joined: bool = False,
        order: str | None = None,
    ):
        self._blocks = _encode_blocks(df, columns, reader.pack, dtype, order)
        self._unpack = partial(
            _blocks, reader.expander(dtype), len(columns), dtype, joined
        )

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def sum(self, partition_fn: Callable[[int, Iterator[Block]], Sums]) -> Sums | None:
        """Call ``partition_fn`` with each partition's index and blocks, and sum the returned arrays element-wise."""
        unpack = self._unpack

        def process_partition(
            partition: int, stored: Iterable[tuple[int, bytes]]
        ) -> Iterator[Sums]:
            yield partition_fn(
                partition,
                unpack((n_rows, pickle.loads(payload)) for n_rows, payload in stored),
            )

        depth = math.ceil(
            math.log(max(self._blocks.getNumPartitions(), 2), TREE_FAN_IN)
        )
        return self._blocks.mapPartitionsWithIndex(process_partition).treeAggregate(
            None, _add_sums, _add_sums, depth
        )


class NarrowBlock(NamedTuple):
    """A ``block`` holding only the features in the ``varying`` mask. ``shared`` holds the constant features' values."""

    block: Block
    varying: np.ndarray
    shared: np.ndarray


class NarrowBlocks(RowBlocks):
    """Yields each block as a ``NarrowBlock``, which is faster when most features are constant across adjacent rows."""

    def __init__(self, df: DataFrame, reader: MatrixReader, columns: Sequence[str]):
        self._blocks = _encode_blocks(
            df, columns, lambda inputs: reader(inputs).T, np.float64
        )
        self._unpack = partial(_iter_narrow_blocks, len(columns))


def _iter_narrow_blocks(
    columns: int, stored: Iterable[_EncodedBlock]
) -> Iterator[NarrowBlock]:
    for n_rows, encoded_cols in stored:
        extra_cols, feature_cols = encoded_cols[:columns], encoded_cols[columns:]
        is_varying = np.array(
            [len(dictionary) > 1 for dictionary, _ in feature_cols], bool
        )
        inputs = _decode(n_rows, list(compress(feature_cols, is_varying)), np.float64).T
        constants = np.array(
            [dictionary[0] for dictionary, _ in compress(feature_cols, ~is_varying)]
        )
        yield NarrowBlock(
            Block(inputs.__getitem__, _decode(n_rows, extra_cols, np.float64)),
            is_varying,
            constants,
        )


def loss_and_gradient(
    network: Network, partition: int, blocks: Iterator[Block]
) -> Sums:
    """Return the impression, loss and score totals and the gradient for rows of click and impression counts."""
    totals = np.zeros(3)
    gradient = np.zeros_like(network.parameters)
    for get_inputs, columns in blocks:
        for row_slice in row_slices(columns.shape[1]):
            clicks, impressions = columns[:, row_slice]
            batch_grad, log_odds = network.gradient(
                get_inputs(row_slice), clicks, impressions
            )
            gradient += batch_grad
            totals += (
                impressions.sum(),
                total_log_loss(log_odds, clicks, impressions),
                impressions @ sigmoid(log_odds),
            )
    return [totals, gradient]
