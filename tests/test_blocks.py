"""Tests for the cached row blocks that every pass over the data transfers and processes."""

import numpy as np
import pytest

from clickwise.encoding.encoder import _INPUT
from clickwise.encoding.matrices import MatrixReader
from clickwise.encoding.slots import NumericSlot
from clickwise.models.blocks import RowBlocks


@pytest.mark.parametrize(("dtype", "joined"), [(np.float32, True), (np.float64, False)])
def test_cached_rows_round_trip_losslessly_at_about_one_byte_per_value(
    spark, dtype, joined
):
    exprs = [
        *(f"id % {cardinality} / 7" for cardinality in range(1, 20)),
        "id % 257 / 3",
        "IF(id % 3 = 0, NULL, -1e30)",
    ]
    input_exprs = [f"DOUBLE({expr}) AS {_INPUT}{i}" for i, expr in enumerate(exprs)]
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "DOUBLE(id % 2) AS click", *input_exprs
    )
    expected = df.toPandas().to_numpy(dtype)

    def decode_partition(partition, blocks):
        return [
            np.vstack(
                [
                    np.column_stack([block.columns.T, block.inputs(slice(None))])
                    for block in blocks
                ]
            )
        ]

    with RowBlocks(
        df,
        MatrixReader([NumericSlot(expr, expr) for expr in exprs]),
        ["click"],
        dtype,
        joined,
    ) as blocks:
        np.testing.assert_array_equal(
            blocks.sum(decode_partition)[0], expected, strict=True
        )
        assert (
            blocks._blocks.map(lambda block: len(block.numbers)).sum()
            < 1.2 * expected.size
        )


def test_partition_is_stably_sorted_across_batches(spark):
    keyed_df = spark.range(0, 25_000, 1, 1).selectExpr(
        "id", "xxhash64(id % 20000) AS place", f"id / 7 AS {_INPUT}0"
    )
    expected = (
        keyed_df.orderBy("place", "id").drop("place").toPandas().to_numpy(np.float64)
    )
    df_with_empty_partition = keyed_df.union(keyed_df.where("place = 0"))

    def decode_partition(partition, blocks):
        return [
            np.column_stack([block.columns.T, block.inputs(slice(None))])
            for block in blocks
        ] or None

    reader = MatrixReader([NumericSlot("seventh", "id / 7")])
    with RowBlocks(
        df_with_empty_partition, reader, ["id"], np.float64, joined=True, order="place"
    ) as blocks:
        np.testing.assert_array_equal(
            blocks.sum(decode_partition)[0], expected, strict=True
        )


def test_max_bytes_per_batch_config_is_respected_and_left_unchanged(spark, setting):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    reader = MatrixReader([NumericSlot("id", "id")])

    def count_blocks():
        with RowBlocks(
            spark.range(0, 5000, 1, 1).toDF(f"{_INPUT}0"), reader, [], np.float64
        ) as blocks:
            return blocks.sum(
                lambda partition, cached_blocks: [len(list(cached_blocks))]
            )[0]

    assert count_blocks() == 1 and spark.conf.get(config_key, None) is None
    setting(config_key, "8000")
    assert count_blocks() > 4 and spark.conf.get(config_key) == "8000"
