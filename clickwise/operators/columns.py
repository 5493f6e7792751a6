"""Row filtering, column selection and type casting to prepare a log for modelling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickwise.functions.calendar import (
    TIME_COLUMNS,
    add_time_features,
    has_valid_hour,
    get_source_columns,
)
from clickwise.functions.metrics import is_binary
from clickwise.functions.sql import (
    with_column_exprs,
    is_finite,
    literal,
    nan_as_null,
    quoted,
)
from clickwise.operators.copies import deduplicate_within_batches
from clickwise.operators.counts import get_column_types
from clickwise.schema import FLOAT_TYPES, INTEGER_TYPES, ROLES, ColumnRoles

_INTEGER_BITS = dict(zip(INTEGER_TYPES, (8, 16, 32, 64), strict=True))

# Maximum absolute rounding error allowed when downcasting a double column to float.
FLOAT_TOLERANCE = 0.0005


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``, ignoring case."""
    available = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() in available]


def cast_by_role(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str = "click",
) -> DataFrame:
    """Select the label and numeric columns as doubles and categorical columns as strings, skipping missing columns."""
    types = {
        label: "DOUBLE",
        **dict.fromkeys(categorical, "STRING"),
        **dict.fromkeys(numeric, "DOUBLE"),
    }
    return df.selectExpr(
        *(
            f"TRY_CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in get_existing_columns(df, list(types))
        )
    )


def select_features(
    df: DataFrame, label: str = "click", drop: Sequence[str] = ROLES.identifiers
) -> DataFrame:
    """Select the label as a tinyint, followed by all other columns not in ``drop``."""
    features = df.drop(label, *drop).columns
    return df.selectExpr(
        f"TRY_CAST({quoted(label)} AS TINYINT) AS {quoted(label)}",
        *map(quoted, features),
    )


def filter_labelled(log_df: DataFrame, label: str = "click") -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return log_df.filter(is_binary(label))


def drop_incomplete_rows(
    log_df: DataFrame, columns: Sequence[str], hour: str = "hour"
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``. Time features not yet derived require a valid hour."""
    pending_time_columns = {
        name for name in columns if name in TIME_COLUMNS and name not in log_df.columns
    }
    stored_types = get_column_types(
        log_df, [name for name in columns if name not in pending_time_columns]
    )
    conditions = [
        f"{nan_as_null(name, dtype)} IS NOT NULL"
        for name, dtype in stored_types.items()
    ]
    if pending_time_columns:
        conditions.append(has_valid_hour(hour))
    return log_df.filter(" AND ".join(conditions) or "TRUE")


def _select_model_rows(
    log_df: DataFrame,
    features: Sequence[str],
    required_columns: Sequence[str],
    roles: ColumnRoles,
    distinct: bool,
    shards: int | None,
) -> DataFrame:
    label_columns = get_existing_columns(log_df, [roles.label])
    df = drop_incomplete_rows(
        filter_labelled(log_df, roles.label) if label_columns else log_df,
        required_columns,
        roles.hour,
    )
    df = df.select(
        *map(
            quoted,
            get_source_columns([roles.key, *label_columns, *features], roles.hour),
        )
    )
    if shards:
        df = (
            deduplicate_within_batches(df, [roles.key]) if distinct else df
        ).repartition(shards, quoted(roles.key))
    return add_time_features(df.distinct() if distinct else df, features, roles.hour)


def select_indexed_rows(
    log_df: DataFrame,
    roles: ColumnRoles = ROLES,
    distinct: bool = True,
    shards: int | None = None,
) -> DataFrame:
    """Select the key, label and indexed feature set, dropping rows with missing numeric features.

    If the log has a label column, unlabelled rows are dropped. Categorical features may be null. Pass
    ``shards`` from a network's spec to deduplicate and partition the rows for training in a single shuffle.
    """
    return _select_model_rows(
        log_df, roles.indexed + roles.numeric, roles.numeric, roles, distinct, shards
    )


def select_mixed_rows(
    log_df: DataFrame,
    roles: ColumnRoles = ROLES,
    distinct: bool = True,
    shards: int | None = None,
) -> DataFrame:
    """Select the key, label and mixed feature set, dropping rows with a missing feature or an invalid label."""
    features = roles.target_encoded + roles.one_hot + roles.numeric
    return _select_model_rows(log_df, features, features, roles, distinct, shards)


class DowncastType(NamedTuple):
    """The narrowest type that fits a column, along with the column's minimum and maximum values."""

    column_name: str
    narrow_type: str
    min_value: float | None
    max_value: float | None


def find_downcast_types(df: DataFrame) -> list[DowncastType]:
    """Find the narrowest type that fits each integer or floating-point column in a single pass."""
    types = {
        name: dtype for name, dtype in df.dtypes if dtype in INTEGER_TYPES + FLOAT_TYPES
    }
    if not types:
        return []

    def build_stats_expr(name: str) -> str:
        value = nan_as_null(name, types[name])
        exceeds_tolerance = f"{is_finite(name)} AND abs({value} - FLOAT({value})) > {literal(FLOAT_TOLERANCE)}"
        return f"struct(min({value}), max({value}), {f'bool_or({exceeds_tolerance})' if types[name] == 'double' else 'FALSE'})"

    downcast_types = []
    for name, (min_value, max_value, needs_double) in zip(
        types, df.selectExpr(*map(build_stats_expr, types)).first(), strict=True
    ):
        if types[name] in FLOAT_TYPES:
            dtype = "double" if needs_double else "float"
        else:
            required_bits = max(max_value or 0, ~(min_value or 0)).bit_length() + 1
            dtype = next(
                dtype
                for dtype, width in _INTEGER_BITS.items()
                if width >= required_bits
            )
        downcast_types.append(
            DowncastType(
                name,
                dtype,
                *(
                    None if bound is None else float(bound)
                    for bound in (min_value, max_value)
                ),
            )
        )
    return downcast_types


def downcast_columns(
    df: DataFrame, types: Sequence[DowncastType] | None = None
) -> DataFrame:
    """Cast numeric columns to their narrowest types, inferring ``types`` from the data if not provided."""
    types = find_downcast_types(df) if types is None else types
    return with_column_exprs(
        df, {name: f"CAST({quoted(name)} AS {dtype})" for name, dtype, _, _ in types}
    )
