"""Queries that evaluate and compare stored models and hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import new_run_dir
from clickwise.functions.calendar import TIME_FEATURES, add_time_features
from clickwise.jobs.comparison import write_comparison
from clickwise.models.saved import load_model
from clickwise.operators import comparison, evaluation, roc, sampling, searches
from clickwise.operators.columns import filter_labelled
from clickwise.sources.tables import load, load_tables, write_csv


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_predictions")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(_load_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall, F1 and ROC AUC."""
    return evaluation.binary_metrics(_load_predictions(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's misclassification count and percentage."""
    return evaluation.compute_error_rate(_load_predictions(spark, data_dir))


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's five most confident false positives and false negatives."""
    return evaluation.get_top_errors(_load_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and the number of scored rows per class."""
    return roc.roc_auc(_load_predictions(spark, data_dir), also=roc.class_count_exprs())


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without shuffling its scores."""
    return roc.approx_roc_auc(_load_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return roc.compute_roc_curve(_load_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at thresholds in steps of 0.01, and flag the best one."""
    return evaluation.sweep_thresholds(_load_predictions(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed click-through rate in ten score bins."""
    return evaluation.calibration(_load_predictions(spark, data_dir))


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error count and ROC AUC per site, to show where it performs well or poorly."""
    return evaluation.compute_segment_metrics(
        *load_tables(spark, data_dir, "stored_predictions", "impressions"), "site_id"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class balance of each model's test set with that of the remaining impressions."""
    return sampling.compute_holdout_balance(
        *load_tables(spark, data_dir, "impressions", "stored_predictions")
    )


def saved_model_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily metrics on labelled impressions; rows without a valid hour form one group."""
    impressions_df = add_time_features(
        filter_labelled(load(spark, data_dir, "impressions")),
        [*TIME_FEATURES, "event_date"],
    )
    scored_df = load_model(spark, data_dir).transform(impressions_df)
    return evaluation.compute_period_metrics(
        evaluation.to_prediction_schema(scored_df, keep=["event_date"]), "event_date"
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on only the impressions that both scored."""
    return comparison.paired_comparison(_load_predictions(spark, data_dir))


def compare_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's simplified ROC curve and AUC, falling back to the stored AUC if it has no curve."""
    return comparison.overlay_roc(
        *load_tables(spark, data_dir, "stored_predictions", "model_metrics")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model metrics formatted for display, and write them as a CSV with one column per model."""
    formatted_df = comparison.formatted_figures(load(spark, data_dir, "model_metrics"))
    write_csv(comparison.side_by_side(formatted_df), new_run_dir(spark, "side-by-side"))
    return formatted_df


def compare_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's training and prediction time in seconds."""
    return comparison.timing_table(load(spark, data_dir, "model_metrics"))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model comparison report, including ROC curves and timings, and return its summary table."""
    tables = load_tables(spark, data_dir, "stored_predictions", "model_metrics")
    return write_comparison(*tables, new_run_dir(spark, "comparison"))


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten configurations of each stored cross-validated search."""
    return searches.build_leaderboard(load(spark, data_dir, "cv_scores"))


def best_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six runs of each stored holdout search, with their configuration label and training time."""
    top_runs_df = searches.best_runs(load(spark, data_dir, "search_runs"), limit=6)
    return top_runs_df.select(
        "search_id", "auc_rank", "run_id", "config_label", "roc_auc", "training_seconds"
    )


def search_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training time versus ROC AUC for each network configuration, across all stored searches."""
    return searches.summarize_search_cost(load(spark, data_dir, "search_runs"))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each stored run's eleven metrics to one row per metric."""
    return searches.unpivot_metrics(load(spark, data_dir, "search_runs"))
