"""Reports on the results of hyperparameter searches, for any number of searches at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickwise.functions.formatting import plain_decimal
from clickwise.functions.sql import (
    aggregate,
    derive,
    is_finite,
    literal,
    nan_as_null,
    over,
    quoted,
)
from clickwise.operators.ordering import in_bands, quantile_edges, running, top_rows
from clickwise.schema import CONFUSION_COUNTS, QUALITY_METRICS, TIMINGS

RUN_PARAMETERS = ("hidden_width", "step_size", "max_iter")
CV_PARAMETERS = ("hidden_layers", "alpha", "max_iter")

# Means of the same scores can differ in their last bits with the order of summation.
MEAN_DECIMALS = 12


def leaderboard(
    fold_scores: DataFrame,
    limit: int = 10,
    by: Sequence[str] = ("search_id",),
    parameters: Sequence[str] = CV_PARAMETERS,
) -> DataFrame:
    """Each search's best configurations by mean fold score. Ties share a rank; a failed fold ranks last."""
    all_scored = f"count({nan_as_null('test_score')}) = count(*)"
    measures = {
        "fold_count": "INT(count(*))",
        "mean_test_score": f"IF({all_scored}, avg(test_score), NULL)",
        "std_test_score": f"IF({all_scored}, stddev_pop(test_score), NULL)",
    }
    configurations = aggregate(fold_scores, [*by, *parameters], measures)
    by_mean = f"round(mean_test_score, {MEAN_DECIMALS}) DESC NULLS LAST"
    listed = top_rows(
        configurations,
        by,
        ", ".join([by_mean, *map(quoted, parameters)]),
        limit,
        "list_no",
    )
    return listed.selectExpr(
        *map(quoted, [*by, "list_no", *parameters, *measures]),
        f"rank() {over(by, by_mean)} AS rank_test_score",
    )


def best_runs(runs: DataFrame, limit: int = 1) -> DataFrame:
    """Each search's runs with the highest ROC AUC, with ``auc_rank`` and a short ``config_label``."""
    finished = runs.filter(f"{nan_as_null('roc_auc')} IS NOT NULL")
    best = top_rows(finished, ["search_id"], "roc_auc DESC, run_id", limit, "auc_rank")
    label = f"concat('h=', hidden_width, ' s=', {plain_decimal('step_size')}, ' i=', max_iter)"
    return derive(best, {"config_label": label})


def cost_summary(runs: DataFrame) -> DataFrame:
    """Per configuration, how often it was a search's best and how often no other run beat it outright.

    A run is *efficient* if it is the best of the runs that took as long and better than all faster ones.
    That is a running maximum over training time, so runs are never compared in pairs.
    """
    used = runs.filter(f"{is_finite('roc_auc')} AND {is_finite('training_seconds')}")
    moment = ["search_id", "training_seconds"]
    steps = aggregate(used, moment, {"roc_auc": "max(roc_auc)"})
    banded = in_bands(
        steps,
        ["search_id"],
        "training_seconds",
        quantile_edges(used, "training_seconds"),
    )
    records = running(banded, "training_seconds", ["roc_auc"], how="max")
    # Counting equal runs first leaves one row per configuration for each key of the join.
    alike = aggregate(used, [*moment, "roc_auc", *RUN_PARAMETERS], {"runs": "count(*)"})
    is_record = "roc_auc_total IS NOT NULL AND (roc_auc_before IS NULL OR roc_auc > roc_auc_before)"
    measures = {
        "run_count": "sum(runs)",
        "best_runs": "sum(IF(roc_auc = roc_auc_total, runs, 0))",
        "efficient_runs": f"sum(IF({is_record}, runs, 0))",
        "mean_roc_auc": "sum(runs * roc_auc) / sum(runs)",
        "mean_training_seconds": "sum(runs * training_seconds) / sum(runs)",
    }
    return aggregate(
        alike.join(records, [*moment, "roc_auc"], "left"), RUN_PARAMETERS, measures
    )


def metrics_long(
    runs: DataFrame,
    key: Sequence[str] = ("run_id",),
    metrics: Sequence[str] = QUALITY_METRICS + CONFUSION_COUNTS + TIMINGS,
) -> DataFrame:
    """One row per run and metric. A missing value keeps its row, with a null ``figure``."""
    rows = ", ".join(
        f"{literal(name)}, {number}, nanvl(DOUBLE({quoted(name)}), NULL)"
        for number, name in enumerate(metrics, 1)
    )
    return runs.selectExpr(
        *map(quoted, key),
        f"stack({len(metrics)}, {rows}) AS (metric, metric_no, figure)",
    )
