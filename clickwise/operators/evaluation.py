"""Evaluation metrics for predictions, grouped by model or any other columns.

Predictions have an ``id``, the actual class ``y_true``, the predicted class ``y_pred`` and the click
probability ``y_score``. A prediction is *valid* if both ``y_true`` and ``y_pred`` are 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickwise.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_EXPRS,
    confusion_counts,
    is_binary,
)
from clickwise.functions.sql import (
    aggregate,
    with_column_exprs,
    literals,
    nan_as_null,
    over,
    quoted,
)
from clickwise.operators.ordering import compute_quantile_edges, top_n_per_group
from clickwise.operators.roc import BY_MODEL, SCORE_DECIMALS, fresh_roc_auc, roc_auc

ERROR_TYPES = ("fp", "fn")


def to_prediction_schema(
    scored_df: DataFrame,
    key: str = "id",
    label: str = "click",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert model output with ``score`` and ``prediction`` columns to the evaluation schema."""
    return scored_df.selectExpr(
        *map(quoted, keep),
        f"STRING({quoted(key)}) AS id",
        f"INT({quoted(label)}) AS y_true",
        "prediction AS y_pred",
        "score AS y_score",
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_binary("y_true", "y_pred"))


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return four rows per group, one for each combination of actual and predicted class, including zero counts."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts_df = aggregate(filter_valid_predictions(predictions), by, confusion_counts())
    return counts_df.selectExpr(
        *map(quoted, by), f"stack(4, {stack_args}) AS (y_true, y_pred, row_count)"
    )


def binary_metrics(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, fresh: bool = False
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC over each group's valid predictions.

    Set ``fresh`` when scores are computed on the fly rather than read from storage; see ``fresh_roc_auc``.
    """
    metrics_df = (fresh_roc_auc if fresh else roc_auc)(
        filter_valid_predictions(predictions), by, also=confusion_counts()
    )
    return with_column_exprs(metrics_df, METRIC_EXPRS).select(
        *map(quoted, by), *CONFUSION_CELLS, *METRIC_EXPRS, "roc_auc"
    )


def compute_error_rate(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the misclassification count and percentage over each group's valid predictions."""
    agg_exprs = {
        "row_count": "count(*)",
        "error_count": "count_if(y_pred != y_true)",
        "error_percentage": "try_divide(100 * count_if(y_pred != y_true), count(*))",
    }
    return aggregate(filter_valid_predictions(predictions), by, agg_exprs)


def get_top_errors(
    predictions: DataFrame,
    limit: int = 5,
    error_types: Sequence[str] = ERROR_TYPES,
    by: Sequence[str] = BY_MODEL,
    decimals: int | None = None,
) -> DataFrame:
    """Return each group's highest-scoring false positives and lowest-scoring false negatives.

    Errors are deduplicated by id, missing scores sort last, and ties are broken by id. ``decimals`` rounds
    the scores for ranking only.
    """
    if not error_types or not set(error_types) <= set(ERROR_TYPES):
        raise ValueError(
            f"Error types must be among {ERROR_TYPES}, not {error_types!r}"
        )
    error_type_expr = "CASE WHEN y_true = 0 AND y_pred = 1 THEN 'fp' WHEN y_true = 1 AND y_pred = 0 THEN 'fn' END"
    errors_df = with_column_exprs(predictions, {"error_type": error_type_expr}).filter(
        f"error_type IN ({literals(error_types)})"
    )
    group_columns = [*by, "error_type"]
    deduplicated_df = aggregate(
        errors_df, [*group_columns, "id"], {"y_score": f"max({nan_as_null('y_score')})"}
    )
    score = "y_score" if decimals is None else f"round(y_score, {decimals})"
    top_errors_df = top_n_per_group(
        deduplicated_df,
        group_columns,
        f"IF(error_type = 'fp', -{score}, {score}) NULLS LAST, id",
        limit,
        "error_rank",
    )
    return top_errors_df.select(
        *map(quoted, group_columns), "error_rank", "id", "y_score"
    )


def sweep_thresholds(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at thresholds from 0% to 100% in steps of 1%.

    Scores strictly above a threshold predict 1. ``is_best`` marks the lowest threshold with the group's
    highest F1. Rows are pre-aggregated by the number of thresholds they exceed, so only the aggregated
    counts are exploded across thresholds.
    """
    nearest_pct = "rint(100 * least(greatest(y_score, 0D), 1D))"
    scored_df = predictions.filter(
        f"{is_binary('y_true')} AND {nan_as_null('y_score')} IS NOT NULL"
    )
    binned_df = with_column_exprs(
        scored_df,
        {"passed": f"INT({nearest_pct}) + INT(y_score > {nearest_pct} / 100)"},
    )
    counts_df = aggregate(
        binned_df, [*by, "passed", "y_true"], {"row_count": "count(*)"}
    )
    confusion_exprs = {
        cell: f"sum(IF(y_true = {actual} AND INT(passed > threshold_pct) = {predicted}, row_count, 0))"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
    exploded_df = counts_df.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    )
    metrics_df = with_column_exprs(
        aggregate(exploded_df, [*by, "threshold_pct"], confusion_exprs), METRIC_EXPRS
    ).drop("accuracy")
    return with_column_exprs(
        metrics_df,
        {"is_best": f"row_number() {over(by, 'f1 DESC, threshold_pct')} = 1"},
    )


def calibration(
    predictions: DataFrame, bins: int = 10, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the mean score and observed click-through rate per equal-width score bin, including empty bins."""
    scored_df = predictions.filter(f"{is_binary('y_true')} AND y_score BETWEEN 0 AND 1")
    binned_df = with_column_exprs(
        scored_df, {"own_bin": f"least(INT(floor({bins} * y_score)), {bins - 1})"}
    )
    agg_exprs = {
        "row_count": "count(*)",
        "mean_score": "avg(y_score)",
        "ctr": "avg(y_true)",
    }
    bin_stats_df = aggregate(binned_df, [*by, "own_bin"], agg_exprs)
    exploded_df = bin_stats_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    bin_exprs = {name: f"max(IF(bin_no = own_bin, {name}, NULL))" for name in agg_exprs}
    return aggregate(
        exploded_df,
        [*by, "bin_no"],
        {**bin_exprs, "row_count": f"coalesce({bin_exprs['row_count']}, 0)"},
    )


def compute_segment_metrics(
    predictions: DataFrame, log_df: DataFrame, segment: str
) -> DataFrame:
    """Compute row counts, error counts and ROC AUC per model and value of the log column ``segment``.

    Both inputs are deduplicated before the join to prevent fan-out on repeated ids. Both sides scale
    with the log, so a sort-merge join hint is used to avoid a broadcast.
    """
    segments_df = log_df.select("id", quoted(segment)).dropDuplicates(["id"])
    joined_df = (
        filter_valid_predictions(predictions)
        .distinct()
        .join(segments_df.hint("merge"), "id")
    )
    count_exprs = {
        "row_count": "count(*)",
        "positives": "count_if(y_true = 1)",
        "error_count": "count_if(y_pred != y_true)",
    }
    return roc_auc(
        joined_df,
        [*BY_MODEL, segment],
        also=count_exprs,
        edges=compute_quantile_edges(predictions, "y_score"),
    )


def compute_period_metrics(predictions: DataFrame, period: str) -> DataFrame:
    """Compute confusion counts, CTR, mean score and ROC AUC per ``period`` for rows scored on the fly."""
    agg_exprs = {
        **confusion_counts(),
        "row_count": "count(*)",
        "score_sum": "sum(y_score)",
    }
    metrics_df = fresh_roc_auc(
        predictions, [period], also=agg_exprs, decimals=SCORE_DECIMALS
    )
    return metrics_df.selectExpr(
        quoted(period),
        *CONFUSION_CELLS,
        "(true_positive + false_negative) / row_count AS ctr",
        "score_sum / row_count AS mean_score",
        "roc_auc",
    )


def compute_control_totals(predictions: DataFrame) -> DataFrame:
    """Compute control totals per model to verify that predictions are unchanged after a storage round trip."""
    agg_exprs = {
        "row_count": "count(*)",
        "distinct_ids": "count(DISTINCT id)",
        "positives": "count_if(y_true = 1)",
        "predicted_positives": "count_if(y_pred = 1)",
        "null_scores": "count_if(y_score IS NULL)",
        "nan_scores": "count_if(isnan(y_score))",
        "score_sum": "sum(IF(abs(y_score) < DOUBLE('inf'), y_score, 0D))",
    }
    return aggregate(predictions, BY_MODEL, agg_exprs)
