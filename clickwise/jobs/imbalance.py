"""Class imbalance strategies: class weighting, oversampling and decision threshold tuning."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickwise.encoding.feature_sets import MixedFeatures
from clickwise.execution import cached
from clickwise.functions.metrics import predicted_class
from clickwise.functions.sql import with_column_exprs, literals, quoted
from clickwise.jobs.common import open_log, report
from clickwise.models.classifier import TrainingSet, score_networks
from clickwise.models.spec import IMBALANCE_REMEDIES, REGULARIZED, NetworkSpec, grid
from clickwise.operators.columns import select_mixed_rows
from clickwise.operators.evaluation import binary_metrics, sweep_thresholds
from clickwise.operators.sampling import three_way_split
from clickwise.settings import Settings
from clickwise.sources.tables import write_csv, write_parquet


def compare_imbalance_strategies(
    spark: SparkSession, settings: Settings, spec: NetworkSpec = REGULARIZED
) -> DataFrame:
    """Train ``spec`` with each imbalance strategy and tune its threshold to maximize validation F1.

    Returns every row once per strategy (``remedy``). Writes the ``scores``, the ``models`` with their thresholds,
    test ``metrics`` at 0.5 and at the tuned threshold, and a report of class sizes and weights under
    ``imbalance``. The networks share their encoders and every pass over the data.
    """
    output_dir = f"{settings.output}/imbalance"
    roles = settings.roles
    log_df = open_log(spark, settings.log)
    spec = spec.sized_for(log_df.count())
    with cached(select_mixed_rows(log_df, roles, shards=spec.shards)) as complete_df:
        split_df = three_way_split(
            complete_df,
            settings.test_fraction,
            roles,
            settings.seed,
            distinct_keys=True,
        )
        training_set = TrainingSet.prepare(
            split_df.filter("split = 'train'"), MixedFeatures(roles), settings.seed
        )
        fits = {
            fit.specs[0].imbalance: fit
            for fit in training_set.fit(grid(spec, imbalance=IMBALANCE_REMEDIES))
        }
        scored_df = score_networks(
            split_df, training_set.encoder, [fit.network for fit in fits.values()]
        ).selectExpr(
            *map(quoted, [roles.key, roles.label, "split"]),
            f"inline(arrays_zip(array({literals(fits)}), scores)) AS (remedy, score)",
        )
        saved_df = write_parquet(scored_df, f"{output_dir}/scores")

    eval_df = with_column_exprs(
        saved_df, {"y_true": quoted(roles.label), "y_score": "score"}
    )
    best_thresholds_df = sweep_thresholds(
        eval_df.filter("split = 'validation'"), ["remedy"]
    ).filter("is_best")
    threshold_pcts = {
        row.remedy: row.threshold_pct for row in best_thresholds_df.collect()
    }
    threshold_expr = f"map({literals(item for pair in threshold_pcts.items() for item in pair)})[remedy]"
    predictions_df = with_column_exprs(
        eval_df,
        {
            "threshold_pct": threshold_expr,
            "prediction": f"INT(score > {threshold_expr} / 100)",
        },
    )

    for strategy, fit in fits.items():
        model = replace(
            training_set.model(fit), threshold=threshold_pcts[strategy] / 100
        )
        model.write().session(spark).overwrite().save(f"{output_dir}/models/{strategy}")
    write_csv(
        _compute_test_metrics(predictions_df).coalesce(1), f"{output_dir}/metrics"
    )
    class_stats = {
        strategy: {"rows": fit.class_rows, "weights": fit.class_weights}
        for strategy, fit in fits.items()
    }
    report(spark, output_dir, **class_stats)
    columns = [
        "remedy",
        roles.key,
        roles.label,
        "split",
        "score",
        "threshold_pct",
        "prediction",
    ]
    return predictions_df.select(*map(quoted, columns))


def _compute_test_metrics(predictions_df: DataFrame) -> DataFrame:
    unpivot_expr = f"stack(2, FALSE, 50, {predicted_class('score')}, TRUE, threshold_pct, prediction)"
    test_df = predictions_df.filter("split = 'test'")
    unpivoted_df = test_df.selectExpr(
        "remedy",
        "y_true",
        "y_score",
        f"{unpivot_expr} AS (is_tuned, threshold_pct, y_pred)",
    )
    return binary_metrics(unpivoted_df, ["remedy", "is_tuned", "threshold_pct"])
