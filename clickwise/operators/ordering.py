"""Ranks and running totals within groups that are too large for one task.

A standard window processes each group in a single task. These operators first range-partition each group
into *bands*, contiguous ranges of its sort order. Windows run within each band of a group, and a small
table with one row per band supplies the aggregates of the preceding bands.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import checkpoint_frame, get_parallelism
from clickwise.functions.sql import aggregate, with_column_exprs, names, over, quoted
from clickwise.operators.sketches import (
    aggregate_sketches,
    quantile_sketch,
    sketch_quantiles_expr,
)

BANDS_PER_TASK = 4
# Even the largest quantile sketch is not accurate enough to resolve the edges of narrower bands.
MAX_BANDS = 16_384
MAX_WINDOW_ROWS = 200_000

# Identifies a band within a group. The grouping columns are packed into a struct to make joins null-safe.
BAND_KEY = ["_band", "_group"]

PRECEDING_ROWS_FRAME = "UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return each group's first ``limit`` rows by the SQL ordering ``order_by``, ranked from 1 in ``rank_column``.

    The limit is applied within each partition before the shuffle. Spark does this automatically for
    small limits; for larger ones it is done explicitly.
    """
    if limit < 1:
        raise ValueError(f"The number of rows to keep must be positive, not {limit}")
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id_df = with_column_exprs(df, {"_task": "spark_partition_id()"})
        df = _rank_and_limit(
            with_partition_id_df, [*by, "_task"], order_by, limit, rank_column
        ).drop("_task", rank_column)
    return _rank_and_limit(df, by, order_by, limit, rank_column)


def _rank_and_limit(
    df: DataFrame, by: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    return with_column_exprs(
        df, {rank_column: f"row_number() {over(by, order_by)}"}
    ).filter(f"{quoted(rank_column)} <= {limit}")


def get_equal_width_edges(spark: SparkSession) -> list[float]:
    """Return edges that split [0, 1] into equal-width bands, with the band count based on session parallelism."""
    num_bands = min(MAX_BANDS, BANDS_PER_TASK * get_parallelism(spark))
    return [band / num_bands for band in range(1, num_bands)]


def compute_quantile_edges(df: DataFrame, column: str) -> list[float]:
    """Compute edges that split a numeric column into bands with roughly equal row counts. Requires one scan."""
    probabilities = get_equal_width_edges(df.sparkSession)
    sketch = quantile_sketch(
        f"nanvl(DOUBLE({quoted(column)}), NULL)", rank_error=probabilities[0]
    )
    [[quantiles]] = (
        aggregate_sketches(df, [], {"sketch": sketch})
        .selectExpr(sketch_quantiles_expr("sketch", probabilities))
        .collect()
    )
    return sorted({edge + 0.0 for edge in quantiles or () if math.isfinite(edge)}) or [
        0.0
    ]


def assign_bands(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    edges: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add the ``BAND_KEY`` columns by bucketizing the numeric ``column``. Equal values share a band."""
    splits = [-math.inf, *edges, math.inf]
    banded_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="_band", handleInvalid="keep"
    ).transform(df)
    band_expr = f"coalesce({'-' if descending else ''}INT(_band), 0)"
    return with_column_exprs(
        banded_df, {"_band": band_expr, "_group": _group_key_expr(by)}
    )


def _group_key_expr(by: Sequence[str]) -> str:
    return f"struct({names(by)})" if by else "0"


def add_running_aggregates(
    banded_df: DataFrame, order_by: str, columns: Sequence[str], how: str = "sum"
) -> DataFrame:
    """Add the ``sum`` or ``max`` of each column over the group's preceding rows and over the whole group.

    The output columns are ``<column>_before`` and ``<column>_total``. ``order_by`` must have no ties and be
    consistent with the band order. For a group's first row, the preceding sum is 0 and the maximum is null.
    """
    combine_template = {
        "sum": "coalesce({}, 0) + coalesce({}, 0)",
        "max": "greatest({}, {})",
    }[how]
    band_stats_df = aggregate(
        banded_df, BAND_KEY, {name: f"{how}({name})" for name in columns}
    )
    offsets_df = band_stats_df.selectExpr(
        *BAND_KEY,
        *(
            f"{how}({name}) {over(['_group'], '_band', PRECEDING_ROWS_FRAME)} AS {name}_before"
            for name in columns
        ),
        *(f"{how}({name}) {over(['_group'])} AS {name}_total" for name in columns),
    )
    band_window = over(BAND_KEY, order_by, PRECEDING_ROWS_FRAME)
    return with_column_exprs(
        banded_df.join(offsets_df, BAND_KEY),
        {
            f"{name}_before": combine_template.format(
                f"{name}_before", f"{how}({name}) {band_window}"
            )
            for name in columns
        },
    )


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add 0-based row numbers per group in ascending order of the ``order_by`` columns, which may be of any type.

    The input is checkpointed and counted, unless the caller has already done so and passes ``row_count``.
    Small inputs use a standard window. Large inputs use Spark's range partitions as bands. Range boundaries
    are based on sampling, so the partitioned data is also checkpointed to keep the bands stable.
    """
    if row_count is None:
        df = checkpoint_frame(df)
        row_count = df.count()
    if row_count <= MAX_WINDOW_ROWS:
        return with_column_exprs(
            df, {output_column: f"row_number() {over(by, names(order_by))} - 1L"}
        )
    partitioned_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), *map(quoted, [*by, *order_by])
    )
    banded_df = checkpoint_frame(
        with_column_exprs(partitioned_df, {"_band": "spark_partition_id()"})
    )
    numbered_df = add_running_aggregates(
        with_column_exprs(banded_df, {"_group": _group_key_expr(by), "_one": "1"}),
        names(order_by),
        ["_one"],
    )
    return numbered_df.selectExpr(
        *map(quoted, df.columns), f"_one_before AS {quoted(output_column)}"
    )
