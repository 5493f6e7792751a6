"""Plans for training, tuning and scoring click models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickwise.encoding.feature_sets import IndexedFeatures, MixedFeatures
from clickwise.execution import cached, new_run_dir, get_shared_dir
from clickwise.functions.hashing import digest
from clickwise.jobs import training
from clickwise.jobs.backtest import backtest_days
from clickwise.jobs.full_training import (
    search_with_validation,
    train_on_full_log,
    train_one_hot_network,
)
from clickwise.jobs.imbalance import compare_imbalance_strategies
from clickwise.jobs.release import release_best_model
from clickwise.jobs.sampled_training import train_on_sample
from clickwise.jobs.scoring import score_requests
from clickwise.jobs.search import search_log
from clickwise.jobs.study import Study
from clickwise.models.classifier import ClickClassifier
from clickwise.models.spec import REGULARIZED, SIGMOID
from clickwise.operators.columns import select_indexed_rows, select_mixed_rows
from clickwise.operators.sampling import random_split, stratified_split
from clickwise.plans.preparation import SAMPLE_FRACTION
from clickwise.settings import Settings, load_settings
from clickwise.sources.tables import load, load_tables, table_path


def _load_run_settings(spark: SparkSession, data_dir: str) -> Settings:
    return load_settings(
        log=table_path(data_dir, "impressions"), output=new_run_dir(spark, "study")
    )


def _load_resumable_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Load settings whose output directory depends only on ``data_dir``, so an interrupted search resumes on rerun."""
    output_dir = f"{get_shared_dir(spark).rstrip('/')}/searches-{digest(data_dir)}"
    return load_settings(log=table_path(data_dir, "impressions"), output=output_dir)


def mlp_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sigmoid MLP on the indexed features of a random 80% split and score all usable impressions."""
    impressions_df = load(spark, data_dir, "impressions")
    classifier = ClickClassifier(
        IndexedFeatures(), SIGMOID.sized_for(impressions_df.count())
    )
    with cached(
        random_split(select_indexed_rows(impressions_df, shards=classifier.spec.shards))
    ) as split_df:
        return training.train_and_score(
            split_df, classifier, new_run_dir(spark, "network")
        )


def mlp_train_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularized MLP on the mixed features of a stratified 80% split and score all complete impressions."""
    impressions_df = load(spark, data_dir, "impressions")
    classifier = ClickClassifier(
        MixedFeatures(), REGULARIZED.sized_for(impressions_df.count())
    )
    with cached(
        select_mixed_rows(impressions_df, shards=classifier.spec.shards)
    ) as features_df:
        split_df = stratified_split(features_df, distinct_keys=True)
        return training.train_and_score(
            split_df, classifier, new_run_dir(spark, "network")
        )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small model and score the requests before and after saving and reloading it."""
    impressions_df, requests_df = load_tables(
        spark, data_dir, "impressions", "ad_requests"
    )
    spec = replace(SIGMOID, hidden_layers=(10,), max_iter=100).sized_for(
        impressions_df.count()
    )
    with cached(select_indexed_rows(impressions_df, shards=spec.shards)) as features_df:
        model = ClickClassifier(IndexedFeatures(), spec).fit(features_df)
    scored_df = training.score_before_and_after_saving(
        model, select_indexed_rows(requests_df), new_run_dir(spark, "model")
    )
    return scored_df.select("id", "score_before", "score_after", "prediction")


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 18 MLPs by 3-fold cross-validated ROC AUC on the full log, then refit and save the best."""
    return search_log(spark, _load_resumable_settings(spark, data_dir))


def holdout_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 12 MLPs on a validation set and report the best model's ROC AUC on a held-out test set."""
    return search_with_validation(spark, _load_run_settings(spark, data_dir))


def sample_versus_full_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete impressions with models trained on a 2.5% sample and on the full training set."""
    features_df = select_mixed_rows(load(spark, data_dir, "impressions"))
    output_dir = new_run_dir(spark, "sample-versus-full")
    return training.compare_sample_with_full(
        features_df, ClickClassifier(), SAMPLE_FRACTION, 0.2, output_dir
    )


def full_log_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full-data job: rank 12 MLPs on a random 20% test split and save the best with its results."""
    return train_on_full_log(spark, _load_run_settings(spark, data_dir))


def sampled_cv_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-validated search on a sample and score the sample with the best model."""
    return train_on_sample(spark, _load_run_settings(spark, data_dir))


def one_hot_lbfgs_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L-BFGS MLP on the scaled one-hot features of a random 80% split and score all usable impressions."""
    return train_one_hot_network(spark, _load_run_settings(spark, data_dir))


def imbalance_remedy_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete impressions with baseline, class-weighted and oversampled MLPs, using tuned thresholds."""
    return compare_imbalance_strategies(spark, _load_run_settings(spark, data_dir))


def next_day_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the last three days with an MLP trained on all prior days and with a click-rate baseline."""
    return backtest_days(spark, _load_run_settings(spark, data_dir))


def searched_model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a new model, release it if it outperforms the saved model on the latest day, and score the requests."""
    return release_best_model(
        spark,
        _load_resumable_settings(spark, data_dir),
        data_dir,
        table_path(data_dir, "ad_requests"),
    )


def study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage of the study with the default settings and compare its two best models."""
    study = Study(spark, _load_run_settings(spark, data_dir))
    study.run()
    return study.comparison()


def saved_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved model on the current log for 100 gradient descent steps and return the loss history."""
    return training.refresh_saved_model(
        load(spark, data_dir, "impressions"), data_dir, new_run_dir(spark, "refreshed")
    )


def request_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's click probability and prediction for every request."""
    return score_requests(
        spark,
        table_path(data_dir, "ad_requests"),
        data_dir,
        new_run_dir(spark, "scoring"),
    )
