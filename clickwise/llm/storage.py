"""Persistence for trained models and intermediate tables. Tables go to shared storage to survive executor loss."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from clickwise.errors import InputError
from clickwise.execution import default_settings, new_run_dir
from clickwise.sources.files import read_json_metadata, write_note
from clickwise.stages import pack, deserialize

# For multi-megabyte rows that are already compressed: skip recompression and limit row groups to a few rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``frame`` to Parquet and read it back, so Spark knows its size and broadcasts it only if small."""
    path = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = 8 << 20
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``max_bytes`` within this context. Large rows would otherwise fill 64 MB batches."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a language or toxicity model as a single JSON file, overwriting any existing one."""
    write_note(spark, path, pack(model, path))


def load_model(spark: SparkSession, path: str) -> object:
    """Load a model written by ``save_model``."""
    if (serialized := read_json_metadata(spark, path)) is None:
        raise InputError(f"There is no completely saved model at {path}")
    return deserialize(spark, serialized, path)
