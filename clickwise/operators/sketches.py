"""Approximate statistics from fixed-size sketches, using one scan and a shuffle independent of cardinality."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickwise.functions.sql import (
    aggregate,
    as_text,
    with_column_exprs,
    literal,
    literals,
    nan_as_null,
    quoted,
)
from clickwise.operators.counts import get_column_types

# Pre-merge sketches in groups of this many partitions, so that no single task has to fetch all of them.
MERGE_FAN_IN = 512


class Sketch(NamedTuple):
    """An aggregate expression that builds a sketch, and the name of the function that merges partial sketches."""

    of_rows: str
    merge: str


def aggregate_sketches(
    df: DataFrame, by: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Compute the sketches for each group using a two-level tree aggregation."""
    merge_groups_df = with_column_exprs(
        df, {"_tasks": f"spark_partition_id() DIV {MERGE_FAN_IN}"}
    )
    partial_df = aggregate(
        merge_groups_df,
        [*by, "_tasks"],
        {name: sketch.of_rows for name, sketch in sketches.items()},
    )
    return aggregate(
        partial_df,
        by,
        {name: f"{sketch.merge}({quoted(name)})" for name, sketch in sketches.items()},
    )


def quantile_sketch(value_expr: str, rank_error: float) -> Sketch:
    """Define a KLL sketch (Karnin et al., 2016), sized so its error rarely exceeds a third of ``rank_error``."""
    size = min(max(math.ceil(10 / rank_error), 200), 2**16 - 1)
    return Sketch(
        f"kll_sketch_agg_double(DOUBLE({value_expr}), {size})", "kll_merge_agg_double"
    )


def sketch_count_expr(sketch_col: str) -> str:
    """Return a SQL expression for the exact number of values summarized by a quantile sketch."""
    return f"kll_sketch_get_n_double({quoted(sketch_col)})"


def sketch_quantiles_expr(sketch_col: str, probabilities: Sequence[float]) -> str:
    """Return a SQL expression for the array of quantiles at ``probabilities``, or null if the sketch is empty."""
    # A single JSON literal keeps SQL parsing cheap, even with thousands of probabilities.
    probabilities_expr = f"from_json('{list(probabilities)}', 'array<double>')"
    return f"IF({sketch_count_expr(sketch_col)} > 0, kll_sketch_get_quantile_double({quoted(sketch_col)}, {probabilities_expr}), NULL)"


def _unpivot_summary(summary_df: DataFrame, stat_exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot to one row per source column; ``stat_exprs`` maps each column to its aliased expressions."""
    structs = ", ".join(
        f"struct({literal(name)} AS column_name, {exprs})"
        for name, exprs in stat_exprs.items()
    )
    return summary_df.selectExpr(f"inline(array({structs}))")


def approx_cardinality(
    df: DataFrame, columns: Sequence[str], cap: int = 100
) -> DataFrame:
    """Estimate each column's distinct count to about 1% with HyperLogLog, and flag counts above ``cap``."""
    # Hash the values first because the sketch ignores empty strings.
    hash_exprs = {
        name: f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in columns
    }
    sketches = {
        name: Sketch(f"hll_sketch_agg({quoted(name)}, 14)", "hll_union_agg")
        for name in columns
    }
    estimate_exprs = {
        name: f"hll_sketch_estimate({quoted(name)}) AS approx_unique"
        for name in columns
    }
    estimates_df = _unpivot_summary(
        aggregate_sketches(with_column_exprs(df, hash_exprs), [], sketches),
        estimate_exprs,
    )
    return with_column_exprs(estimates_df, {"needs_capping": f"approx_unique > {cap}"})


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the given percentiles of each column, with a rank error of at most ``rank_error``."""
    column_types = get_column_types(df, columns)
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = {
        name: quantile_sketch(nan_as_null(name, dtype), rank_error)
        for name, dtype in column_types.items()
    }
    stat_exprs = {
        name: f"{sketch_count_expr(name)} AS value_count, {sketch_quantiles_expr(name, probabilities)} AS found"
        for name in columns
    }
    return (
        _unpivot_summary(aggregate_sketches(df, [], sketches), stat_exprs)
        .selectExpr(
            "*", f"posexplode(array({literals(percentiles)})) AS (place, percentile_no)"
        )
        .selectExpr(
            "column_name",
            "percentile_no",
            "value_count",
            "get(found, place) AS estimate",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every non-null value with relative frequency above ``support``, and none below ``support - error``.

    ``approx_rows`` differs from the true count by at most ``error`` times the total row count.
    """
    if not 0 < error < support:
        raise ValueError("The error must be positive and smaller than the share")
    top_k = math.ceil(1 / (support - error)) + 1
    # A sketch tracking m items has a frequency error of at most 3.5 / m; this keeps it under error / 2.
    max_tracked = max(top_k, math.ceil(7 / error))
    sketches = {
        name: Sketch(
            f"approx_top_k_accumulate({as_text(name)}, {max_tracked})",
            "approx_top_k_combine",
        )
        for name in columns
    }
    sketches["_rows"] = Sketch("count(*)", "sum")
    # Top-k sketches cannot be merged over empty input; grouping by a constant makes an empty table yield no rows.
    summary_df = aggregate_sketches(
        with_column_exprs(df, {"_all": "TRUE"}), ["_all"], sketches
    )
    stat_exprs = {
        name: f"_rows, approx_top_k_estimate({quoted(name)}, {top_k}) AS found"
        for name in columns
    }
    return (
        _unpivot_summary(summary_df, stat_exprs)
        .selectExpr("column_name", "_rows", "inline(found) AS (category, approx_rows)")
        .filter(
            f"category IS NOT NULL AND approx_rows >= {literal(support - error / 2)} * _rows"
        )
        .drop("_rows")
    )
