"""Multi-column value counts, used for profiling and by all fitted encoders."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from clickwise.errors import require_columns
from clickwise.functions.calendar import (
    TIME_COLUMNS,
    add_time_features,
    get_source_columns,
)
from clickwise.functions.sql import aggregate, as_text, literals, nan_as_null, quoted
from clickwise.schema import FLOAT_TYPES, INTEGER_TYPES

WEIGHT_COLUMN = "_rows"


def get_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the SQL type of each column in ``columns``, matching names case-insensitively."""
    require_columns(df, columns, "The input")
    types = {name.lower(): dtype for name, dtype in df.dtypes}
    return {name: types[name.lower()] for name in columns}


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute ``agg_exprs`` per ``column_name`` and ``category`` (the column's value cast to a string).

    Null and NaN form a single category. Partial aggregation before the shuffle prevents frequent values
    from causing skew. Numeric values are cast to strings only after grouping.
    """
    exprs_by_type: dict[str, dict[str, str]] = defaultdict(dict)
    for name, dtype in get_column_types(df, columns).items():
        if dtype in INTEGER_TYPES:
            exprs_by_type["integer"][name] = quoted(name)
        elif dtype in FLOAT_TYPES:
            exprs_by_type[dtype][name] = nan_as_null(name, dtype)
        else:
            exprs_by_type["text"][name] = as_text(name)
    if not exprs_by_type:
        raise ValueError("At least one column must be named")
    return reduce(
        DataFrame.union,
        (
            _aggregate_by_value(df, value_exprs, agg_exprs)
            for value_exprs in exprs_by_type.values()
        ),
    )


def _aggregate_by_value(
    df: DataFrame, value_exprs: Mapping[str, str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    unpivoted_df = df.selectExpr(
        "*",
        f"posexplode(array({', '.join(value_exprs.values())})) AS (_column, _value)",
    )
    return aggregate(unpivoted_df, ["_column", "_value"], agg_exprs).selectExpr(
        f"array({literals(value_exprs)})[_column] AS column_name",
        "STRING(_value) AS category",
        *agg_exprs,
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    label: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute the ``row_count`` of each distinct value in each of ``columns``.

    If ``label`` is given, also compute ``volume`` (the count of non-null labels) and ``positives`` (their sum).
    ``weight`` names a column holding the number of source rows that each row represents.
    """
    weight_expr = quoted(weight) if weight else "1L"
    agg_exprs = {"row_count": f"sum({weight_expr})"}
    if label:
        agg_exprs["volume"] = f"sum(IF({quoted(label)} IS NULL, 0, {weight_expr}))"
        agg_exprs["positives"] = f"sum(coalesce({quoted(label)}, 0) * {weight_expr})"
    return aggregate_by_category(df, columns, agg_exprs)


def count_combinations(
    log_df: DataFrame, columns: Sequence[str], hour: str = "hour"
) -> DataFrame:
    """Group a log by ``columns``, with row counts in ``WEIGHT_COLUMN``. Time features are derived after grouping."""
    counts_df = aggregate(
        log_df, get_source_columns(columns, hour), {WEIGHT_COLUMN: "count(*)"}
    )
    return add_time_features(counts_df, columns, hour)


def log_value_counts(
    log_df: DataFrame,
    columns: Sequence[str],
    label: str | None = None,
    hour: str = "hour",
) -> DataFrame:
    """Compute ``value_counts`` for stored columns and derived time features. Each hour code is parsed only once."""
    derived_columns = [name for name in columns if name in TIME_COLUMNS]
    stored_columns = [name for name in columns if name not in TIME_COLUMNS]
    count_dfs = [value_counts(log_df, stored_columns, label)] if stored_columns else []
    if derived_columns:
        hourly_counts_df = count_combinations(
            log_df, derived_columns + ([label] if label else []), hour
        )
        count_dfs.append(
            value_counts(hourly_counts_df, derived_columns, label, WEIGHT_COLUMN)
        )
    return reduce(DataFrame.union, count_dfs)


def filter_value_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter a table of value counts to the rows for ``columns``."""
    return counts_df.filter(f"column_name IN ({literals(columns)})")
