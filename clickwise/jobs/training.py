"""Jobs that train a single network configuration, once or twice, and score the input rows."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickwise.errors import InputError
from clickwise.execution import cached, run_concurrently, run_timed
from clickwise.functions.metrics import predicted_class
from clickwise.functions.sql import with_column_exprs, literal, quoted
from clickwise.jobs.common import report
from clickwise.models.classifier import ClickClassifier, ClickModel
from clickwise.models.descent import run_gradient_descent
from clickwise.models.saved import load_parts
from clickwise.operators.evaluation import binary_metrics
from clickwise.operators.sampling import mark_stratified_sample, stratified_split
from clickwise.sources.tables import (
    load,
    create_small_df,
    table_path,
    write_csv,
    write_parquet,
)


def train_and_score(
    df: DataFrame, classifier: ClickClassifier, output_dir: str
) -> DataFrame:
    """Fit on the rows whose ``split`` is 'train', then score all rows and return the saved scores.

    Writes the ``model``, the ``scores`` and a report of timings and per-epoch validation scores to ``output_dir``.
    """
    spark = df.sparkSession
    roles = classifier.features.roles
    model, training_seconds = run_timed(
        partial(classifier.fit, df.filter("split = 'train'"))
    )
    model.write().session(spark).overwrite().save(f"{output_dir}/model")
    scored_df = model.transform(df).select(
        quoted(roles.key), quoted(roles.label), "split", "score", "prediction"
    )
    saved_df, prediction_seconds = run_timed(
        partial(write_parquet, scored_df, f"{output_dir}/scores")
    )
    report(
        spark,
        output_dir,
        training_seconds=training_seconds,
        prediction_seconds=prediction_seconds,
        epochs=len(model.validation_scores),
        validation_scores=model.validation_scores,
    )
    return saved_df


def score_before_and_after_saving(
    model: ClickModel, requests_df: DataFrame, path: str
) -> DataFrame:
    """Save ``model`` to ``path``, overwriting any existing one, and score with the original and reloaded models."""
    spark = requests_df.sparkSession
    model.write().session(spark).overwrite().save(path)
    scored_df = (
        model.transform(requests_df)
        .withColumnRenamed("score", "score_before")
        .drop("prediction")
    )
    return (
        ClickModel.read()
        .session(spark)
        .load(path)
        .transform(scored_df)
        .withColumnRenamed("score", "score_after")
    )


def compare_sample_with_full(
    df: DataFrame,
    classifier: ClickClassifier,
    sample_fraction: float,
    test_fraction: float,
    output_dir: str,
) -> DataFrame:
    """Train on a stratified sample of the training rows and on all of them, and score with both models.

    Returns every row's ``split``, which is 'test', 'sample' or 'train', with ``score_sample`` and
    ``score_full``. ``output`` also gets a ``comparison`` of test metrics, training sizes and timings.
    The models are trained one after the other so that their timings are comparable.
    """
    roles = classifier.features.roles
    seed = classifier.seed
    with cached(df):
        split_df = stratified_split(df, test_fraction, roles, seed, distinct_keys=True)
        train_df = split_df.filter("split = 'train'")
        test_df = split_df.filter("split = 'test'")
        flagged_df = mark_stratified_sample(
            train_df, "_drawn", None, sample_fraction, roles, seed, distinct_keys=True
        )
        scored_df = (
            with_column_exprs(flagged_df, {"split": "IF(_drawn, 'sample', split)"})
            .drop("_drawn")
            .union(test_df)
        )
        models, run_stats = {}, {}
        # Fitting scans its input several times, so cache the sample to avoid recomputing it from the full dataset.
        with cached(flagged_df.filter("_drawn")) as sample_df:
            models["sample"], run_stats["sample"] = _fit_and_time(
                classifier, sample_df, test_df
            )
        models["full"], run_stats["full"] = _fit_and_time(classifier, train_df, test_df)
        for name, model in models.items():
            scored_df = (
                model.transform(scored_df)
                .withColumnRenamed("score", f"score_{name}")
                .drop("prediction")
            )
        columns = [
            quoted(roles.key),
            quoted(roles.label),
            "split",
            "score_sample",
            "score_full",
        ]
        saved_df = write_parquet(scored_df.select(columns), f"{output_dir}/scores")
    write_csv(
        _build_comparison(saved_df.filter("split = 'test'"), roles.label, run_stats),
        f"{output_dir}/comparison",
    )
    return saved_df


class _RunStats(NamedTuple):
    training_rows: int
    training_seconds: float
    prediction_seconds: float


def _fit_and_time(
    classifier: ClickClassifier, train_df: DataFrame, test_df: DataFrame
) -> tuple[ClickModel, _RunStats]:
    model, training_seconds = run_timed(partial(classifier.fit, train_df))
    _, prediction_seconds = run_timed(
        model.transform(test_df).selectExpr("count(score)").collect
    )
    return model, _RunStats(model.training_rows, training_seconds, prediction_seconds)


def _build_comparison(
    test_df: DataFrame, label: str, run_stats: dict[str, _RunStats]
) -> DataFrame:
    stack_args = ", ".join(f"{literal(name)}, score_{name}" for name in run_stats)
    unpivoted_df = test_df.selectExpr(
        f"{quoted(label)} AS y_true",
        f"stack({len(run_stats)}, {stack_args}) AS (model_name, y_score)",
    )
    metrics_df = binary_metrics(
        with_column_exprs(unpivoted_df, {"y_pred": predicted_class("y_score")}),
        fresh=True,
    )
    schema = "model_name string, training_rows bigint, training_seconds double, prediction_seconds double"
    run_stats_df = create_small_df(
        test_df.sparkSession,
        [(name, *stats) for name, stats in run_stats.items()],
        schema,
    )
    return metrics_df.join(run_stats_df, "model_name")


def refresh_saved_model(
    log_df: DataFrame,
    model_dir: str,
    output_dir: str,
    steps: int = 100,
    step_size: float = 0.1,
) -> DataFrame:
    """Continue training the saved model on ``log_df`` and return its loss before and after every step.

    Writes a standalone model to ``output_dir``, with updated ``saved_weights`` and copies of the other two tables.
    The model in ``model_dir`` is not modified.
    """
    if output_dir.rstrip("/") == model_dir.rstrip("/"):
        raise InputError(
            "The refreshed weights must go to another folder than the saved model"
        )
    spark = log_df.sparkSession
    updated_network, history = run_gradient_descent(
        log_df, *load_parts(spark, model_dir), steps, step_size
    )
    tables = {
        name: load(spark, model_dir, name) for name in ("saved_inputs", "saved_codes")
    }
    tables["saved_weights"] = updated_network.table(spark).coalesce(1)
    run_concurrently(
        spark,
        [
            partial(write_parquet, df, table_path(output_dir, name))
            for name, df in tables.items()
        ],
    )
    return create_small_df(
        spark,
        history,
        "step_no int, log_loss double, mean_score double, weight_norm double",
    )
