"""Walk-forward backtesting: train on historical data and evaluate on the next day."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickwise.encoding.feature_sets import MixedFeatures
from clickwise.encoding.target import TargetEncoder
from clickwise.execution import cached, run_concurrently
from clickwise.functions.calendar import add_time_features
from clickwise.functions.sql import literal, quoted
from clickwise.jobs.common import open_log
from clickwise.models.classifier import ClickClassifier
from clickwise.models.spec import REGULARIZED, NetworkSpec
from clickwise.operators.columns import select_mixed_rows
from clickwise.operators.roc import roc_auc
from clickwise.settings import Settings
from clickwise.sources.tables import write_csv, write_parquet

DEFAULT_BACKTEST_DAYS = 3
BASELINE_COLUMN = "site_category"


def backtest_days(
    spark: SparkSession,
    settings: Settings,
    dates: Sequence[date] | None = None,
    spec: NetworkSpec = REGULARIZED,
) -> DataFrame:
    """Score each of ``dates`` (default: the latest three) with a model trained on all earlier rows.

    ``baseline_score`` is the historical CTR of the row's site category, or the global CTR for an unseen category.
    Dates with no rows, or whose training data lacks a class, are skipped. Writes per-date ``predictions`` and
    ``metrics`` (CTR, plus mean score and ROC AUC for the network and the baseline) under ``backtest``.
    """
    output_dir = f"{settings.output}/backtest"
    roles = settings.roles
    log_df = open_log(spark, settings.log)
    classifier = ClickClassifier(
        MixedFeatures(roles), spec.sized_for(log_df.count()), settings.seed
    )
    complete_df = select_mixed_rows(log_df, roles, shards=classifier.spec.shards)
    base_cols = [quoted(roles.key), "event_date", quoted(roles.label)]

    def backtest_day(df: DataFrame, day: date) -> DataFrame:
        train_df = df.filter(df.event_date < day)
        model = classifier.fit(train_df)
        baseline = TargetEncoder([BASELINE_COLUMN], roles.label).fit(train_df)
        test_df = model.transform(df.filter(df.event_date == day))
        scored_df = baseline.lookup.attach(
            test_df, "positives / row_count", {BASELINE_COLUMN: "_rate"}
        ).selectExpr(
            *base_cols,
            f"{model.training_rows}L AS train_rows",
            "score",
            f"coalesce(_rate, {literal(baseline.prior)}) AS baseline_score",
        )
        return write_parquet(scored_df, f"{output_dir}/predictions/{day}")

    # Sort by date before caching so that each fit and prediction can prune the cached batches of other dates.
    with cached(
        add_time_features(complete_df, ["event_date"], roles.hour).sortWithinPartitions(
            "event_date"
        )
    ) as df:
        daily_dfs = run_concurrently(
            spark,
            [
                partial(backtest_day, df, day)
                for day in _get_testable_dates(df, roles.label, dates)
            ],
        )
    empty_df = df.limit(0).selectExpr(
        *base_cols, "0L AS train_rows", "0D AS score", "0D AS baseline_score"
    )
    predictions_df = reduce(DataFrame.union, daily_dfs, empty_df)
    write_csv(
        _compute_daily_metrics(predictions_df, roles.label).coalesce(1),
        f"{output_dir}/metrics",
    )
    return predictions_df


def _get_testable_dates(
    df: DataFrame, label: str, requested_dates: Sequence[date] | None
) -> list[date]:
    # Safe to collect: hour codes span one century, which bounds the number of dates.
    date_labels = df.select("event_date", quoted(label)).distinct().collect()
    days = sorted({day for day, _ in date_labels})
    candidates = (
        days[-DEFAULT_BACKTEST_DAYS:]
        if requested_dates is None
        else [day for day in days if day in requested_dates]
    )
    return [
        day
        for day in candidates
        if len({clicked for event_date, clicked in date_labels if event_date < day})
        == 2
    ]


def _compute_daily_metrics(predictions_df: DataFrame, label: str) -> DataFrame:
    unpivot_expr = "stack(2, 'network', score, 'baseline', baseline_score) AS (model_name, y_score)"
    agg_exprs = {
        "row_count": "count(*)",
        "positives": "sum(y_true)",
        "score_sum": "sum(y_score)",
    }
    group_cols = ["event_date", "model_name"]
    metrics_df = roc_auc(
        predictions_df.selectExpr(
            "event_date", f"{quoted(label)} AS y_true", unpivot_expr
        ),
        group_cols,
        also=agg_exprs,
    )
    rate_exprs = ["positives / row_count AS ctr", "score_sum / row_count AS mean_score"]
    return metrics_df.selectExpr(*group_cols, "row_count", *rate_exprs, "roc_auc")
