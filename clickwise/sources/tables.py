"""Read and write typed tables in Parquet or CSV."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickwise.errors import require_columns
from clickwise.execution import run_concurrently
from clickwise.functions.sql import to_ddl, quoted
from clickwise.schema import TABLES, TableSchema
from clickwise.sources.files import is_parquet_source

# Escape quotes inside quoted fields by doubling them, as spreadsheets and pandas expect.
_CSV_DIALECT = {"header": True, "escape": '"'}


def read_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read Parquet or a CSV report with headers, returning exactly the columns and types in ``schema``.

    Column names are case-insensitive, and a missing input or column raises ``InputError``. Parquet values that
    cannot be cast become null, whereas invalid values or malformed lines in a CSV report raise an error. Raw logs
    have separate validation rules; see ``log_files``.
    """
    if is_parquet_source(spark, path):
        source_df, cast_function = spark.read.parquet(path), "TRY_CAST"
    else:
        source_df, cast_function = (
            spark.read.csv(path, enforceSchema=False, mode="FAILFAST", **_CSV_DIALECT),
            "CAST",
        )
    if source_df.dtypes == list(schema.items()):
        return source_df
    require_columns(source_df, schema, f"The input at {path}")
    return source_df.selectExpr(
        *(
            f"{cast_function}({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the study's standard tables from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several standard tables, validating their schemas concurrently."""
    return run_concurrently(
        spark, [partial(load, spark, data_dir, name) for name in names]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as timings or a fitted vocabulary."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the CSV report at ``path``. Every part file has a header, and whitespace is preserved."""
    frame.write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_DIALECT,
    )


def write_metrics_csv(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str, path: str
) -> None:
    """Overwrite the report at ``path`` with a single CSV file containing a few rows of job metrics."""
    write_csv(create_small_df(spark, rows, schema).coalesce(1), path)


def read_csv(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a CSV report with an explicit schema, failing on any header or value that does not match it."""
    return spark.read.csv(
        path,
        schema=to_ddl(schema),
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )
