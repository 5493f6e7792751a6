"""Parquet directories bucketed by a key, so that grouping by that key avoids a shuffle.

Spark stores bucketing metadata in the catalog, so each directory is temporarily registered to write or open it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import get_parallelism
from clickwise.functions.sql import quoted
from clickwise.sources.files import qualify_path


def get_default_bucket_count(spark: SparkSession) -> int:
    return min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_buckets(
    df: DataFrame, path: str, key: str, buckets: int, **options: str
) -> None:
    """Overwrite the bucketed table at ``path``. Each task writes one file per bucket it has rows for."""
    path = qualify_path(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", "overwrite", path=path, **options
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read bucketed Parquet from a directory or glob. ``key`` and ``buckets`` must match those used to write it."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({quoted(key)}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files and DataFrames stay valid."""
    table_name = f"clickwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
