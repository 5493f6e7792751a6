"""A Parquet prediction store partitioned by model."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clickwise.functions.sql import to_ddl, literal
from clickwise.schema import TABLES

_PREDICTIONS_SCHEMA = TABLES["stored_predictions"]


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Overwrite the partitions for the models in ``predictions_df``, leaving other partitions unchanged.

    The partition key is a hash of the model name, because file systems differ in how they handle case,
    accents and long names. There is no shuffle, so many tasks can write one model's predictions in parallel.
    """
    keyed_df = predictions_df.selectExpr(
        *_PREDICTIONS_SCHEMA, "sha2(model_name, 256) AS model_key"
    )
    writer = keyed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="model_key")


def read_predictions(
    spark: SparkSession, path: str, model_name: str | None = None
) -> DataFrame:
    """Read all stored predictions, or only those for ``model_name`` using partition pruning."""
    predictions_df = spark.read.schema(
        to_ddl({**_PREDICTIONS_SCHEMA, "model_key": "string"})
    ).parquet(path)
    if model_name is not None:
        predictions_df = predictions_df.filter(
            f"model_key = {literal(hashlib.sha256(model_name.encode()).hexdigest())}"
        )
    return predictions_df.drop("model_key")
