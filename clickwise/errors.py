"""Errors caused by invalid job input rather than by bugs in the code."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input is missing, empty, or does not have the expected structure."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise an ``InputError`` listing any ``columns`` missing from ``df``, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in dict.fromkeys(columns) if name.lower() not in existing_cols
    ]
    if missing_cols:
        raise InputError(f"{input_name} lacks the column(s) {', '.join(missing_cols)}")
