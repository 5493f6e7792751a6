"""Helpers for building SQL expressions with safely escaped identifiers and literals.

Operators on wide tables build one expression per column. A SQL string costs a single JVM call, whereas a
tree of ``Column`` objects costs dozens.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickwise.schema import FLOAT_TYPES, TableSchema

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:()/=-]*")


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    return ", ".join(map(quoted, columns))


def as_text(column: str) -> str:
    return f"CAST({quoted(column)} AS STRING)"


def literal(value: str | int | float | None) -> str:
    """Render a SQL literal. Strings with special characters are hex-encoded so parser settings cannot alter them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    return str(int(value))


def literals(values: Iterable[str | int | float | None]) -> str:
    return ", ".join(map(literal, values))


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def nan_as_null(column: str, data_type: str = "double") -> str:
    """Build an expression that replaces NaN with null in ``column``."""
    return (
        f"nanvl({quoted(column)}, CAST(NULL AS {data_type}))"
        if data_type in FLOAT_TYPES
        else quoted(column)
    )


def is_finite(column: str) -> str:
    """Build a predicate that ``column`` is finite. Also false for NaN, which Spark orders above infinity."""
    return f"abs({quoted(column)}) < DOUBLE('inf')"


def without_codegen(expression: str) -> str:
    """Wrap ``expression`` in a no-op that excludes its projection from whole-stage code generation.

    Spark fuses a stage into one method, which the JVM will not JIT-compile beyond 8,000 bytes, so dozens of
    lookups in one stage run ten times slower. A projection with a lambda gets many small methods instead.
    """
    return f"IF(exists(array(TRUE), flag -> flag), {expression}, NULL)"


def over(
    partition_by: Sequence[str], order_by: str = "", rows_between: str = ""
) -> str:
    """Build a window clause. ``partition_by`` lists columns; ``order_by`` and ``rows_between`` are SQL fragments."""
    clauses = {
        "PARTITION BY": names(partition_by),
        "ORDER BY": order_by,
        "ROWS BETWEEN": rows_between,
    }
    return (
        "OVER ("
        + " ".join(f"{keyword} {sql}" for keyword, sql in clauses.items() if sql)
        + ")"
    )


def with_column_exprs(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, from a mapping of name to SQL expression."""
    return frame.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(
    frame: DataFrame, by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by the ``by`` columns and compute aggregates from a mapping of name to SQL expression."""
    agg_exprs = [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
    return frame.groupBy(*map(quoted, by)).agg(*agg_exprs)
