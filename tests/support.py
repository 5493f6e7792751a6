"""Independent single-node reference implementations and assertion helpers for tests."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clickwise.encoding.encoder import FeatureEncoder, get_input_columns
from clickwise.schema import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a sort order that is insensitive to floating-point rounding error."""
    return _sort_rows(map(tuple, df.collect()))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys + [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    actual, expected = collect_sorted_rows(df), _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    assert [
        pair for pair in zip(actual, expected, strict=True) if not _values_match(*pair)
    ][:3] == []


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types, strict=True))
        assert_rows_equal(df, result.fetchall())


def write_gzip_csv(df, path):
    """Write gzipped CSV in the feed's dialect, stripping commas from fields because it cannot escape them."""
    sanitized_df = df.selectExpr(
        *(f"translate(STRING({column}), ',', '') AS {column}" for column in df.columns)
    )
    sanitized_df.write.csv(
        str(path), header=True, quote="", emptyValue="", compression="gzip"
    )
    return str(path)


def auc(labels, scores) -> float:
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcast_plans(df: DataFrame) -> list[str]:
    """Return the physical plan subtree rooted at each BroadcastExchange."""
    lines = physical_plan(df).splitlines()
    subtrees = []
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for start in (i for i, line in enumerate(lines) if "BroadcastExchange" in line):
        stop = next(
            (i for i in range(start + 1, len(lines)) if depths[i] <= depths[start]),
            None,
        )
        subtrees.append("\n".join(lines[start:stop]))
    return subtrees


def collect_network_inputs(
    encoder: FeatureEncoder, df: DataFrame
) -> tuple[list[str], np.ndarray]:
    """Return the sorted ids and the corresponding network input matrix."""
    encoded_df = encoder.with_inputs(df)
    table = encoded_df.orderBy("id").toArrow()
    return table["id"].to_pylist(), encoder.reader()(
        [table[name].combine_chunks() for name in get_input_columns(encoded_df)]
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    return (
        df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


def max_generated_method_bytes(executed_df: DataFrame) -> int:
    """Return the bytecode size of the largest whole-stage codegen method in an already executed query."""
    debug = executed_df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug.codegenStringSeq(executed_df._jdf.queryExecution().executedPlan())
    return max(
        (
            stages.apply(stage)._3().maxMethodCodeSize()
            for stage in range(stages.size())
        ),
        default=0,
    )
