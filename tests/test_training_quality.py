"""Evaluate the training queries on held-out data using their production settings.

The baseline model scores each row with the training click-through rate of its site category.
"""

import math

import numpy as np
import pandas as pd
import pytest
from clickwise.plans import training
from clickwise.plans.shared_sql import LOG, REQUESTS
from clickwise.schema import CONFUSION_COUNTS, ROLES
from clickwise.sources.tables import load
from tests.support import auc, run_sql

# On a dataset this small, models using index-encoded categories may fall this far below the baseline AUC.
INDEXED_AUC_TOLERANCE = 0.06


def usable_rows(data_dir):
    return run_sql(
        data_dir,
        f"SELECT DISTINCT * FROM {LOG} WHERE click IN (0, 1) AND event_timestamp IS NOT NULL",
    )


def fetch_complete_rows(data_dir):
    return usable_rows(data_dir).dropna(subset=[*ROLES.target_encoded, *ROLES.one_hot])


@pytest.fixture(scope="module")
def usable(medium_dir):
    return usable_rows(medium_dir)


@pytest.fixture(scope="module")
def complete(medium_dir):
    return fetch_complete_rows(medium_dir)


def baseline_auc(train_df, test_df):
    ctr_by_category = train_df.groupby("site_category").click.mean()
    return auc(
        test_df.click,
        test_df.site_category.map(ctr_by_category).fillna(train_df.click.mean()),
    )


def auc_gain_over_baseline(scored_df, source_df, score_col="score"):
    """Assert that every source row has a score, then return the test ROC AUC minus the baseline AUC."""
    assert (
        sorted(scored_df.id) == sorted(source_df.id)
        and scored_df[score_col].between(0, 1).all()
    )
    joined_df = scored_df.merge(source_df[["id", "site_category"]], on="id")
    test_df = joined_df[joined_df.split == "test"]
    return auc(test_df.click, test_df[score_col]) - baseline_auc(
        joined_df[joined_df.split != "test"], test_df
    )


def test_sigmoid_mlp_meets_baseline_within_tolerance(spark, medium_dir, usable):
    scored_df = training.mlp_train(spark, medium_dir).toPandas()
    assert auc_gain_over_baseline(scored_df, usable) > -INDEXED_AUC_TOLERANCE
    assert (
        abs((scored_df.split == "test").sum() - len(usable) / 5)
        <= 2 * len(usable) ** 0.5
    )
    assert (scored_df.prediction == (scored_df.score > 0.5)).all()


def test_regularized_mlp_outperforms_baseline(spark, medium_dir, complete):
    scored_df = training.mlp_train_regularized(spark, medium_dir).toPandas()
    assert auc_gain_over_baseline(scored_df, complete) > 0
    assert (scored_df.split == "test").sum() == math.ceil(len(complete) / 5)


def test_full_model_outperforms_baseline_and_sampled_model(spark, medium_dir, complete):
    scored_df = training.sample_versus_full_training(spark, medium_dir).toPandas()
    assert auc_gain_over_baseline(scored_df, complete, "score_full") > max(
        0, auc_gain_over_baseline(scored_df, complete, "score_sample")
    )
    assert (scored_df.split == "sample").sum() == math.ceil(
        (scored_df.split != "test").sum() / 40
    )


def test_sampled_cv_training_outperforms_baseline(spark, medium_dir, complete):
    scored_df = training.sampled_cv_training(spark, medium_dir).toPandas()
    assert auc_gain_over_baseline(scored_df, complete) > 0
    assert len(scored_df[["hidden_layers", "alpha", "max_iter"]].drop_duplicates()) == 1


def test_cv_grid_search_ranks_candidates_by_mean_fold_score(
    spark, medium_dir, complete
):
    results_df = training.cv_grid_search(spark, medium_dir).toPandas()
    fold_scores = results_df.filter(regex=r"fold\d")
    assert (
        fold_scores.shape == (18, 3) and (results_df.usable_rows == len(complete)).all()
    )
    np.testing.assert_allclose(results_df.mean_test_score, fold_scores.mean(axis=1))
    np.testing.assert_allclose(
        results_df.std_test_score, fold_scores.std(axis=1, ddof=0)
    )
    assert list(results_df.rank_test_score) == list(
        results_df.mean_test_score.rank(method="min", ascending=False)
    )
    assert results_df.mean_test_score.max() > baseline_auc(complete, complete)


@pytest.mark.parametrize(
    "search", [training.full_log_training, training.holdout_grid_search]
)
def test_holdout_search_ranks_candidates_by_auc(spark, medium_dir, usable, search):
    results_df = search(spark, medium_dir).toPandas()
    ranked_df = results_df.assign(loss=-results_df.roc_auc).sort_values(
        ["loss", "hidden_width", "max_iter", "step_size"]
    )
    assert (
        list(ranked_df.auc_rank) == list(range(1, 13))
        and (results_df.usable_rows == len(usable)).all()
    )
    assert results_df[list(CONFUSION_COUNTS)].sum(axis=1).nunique() == 1
    assert (results_df.training_seconds > 0).all() and (
        results_df.prediction_seconds > 0
    ).all()
    assert (
        results_df.get("test_roc_auc", results_df.roc_auc).max()
        > baseline_auc(usable, usable) - INDEXED_AUC_TOLERANCE
    )
    auc_by_max_iter = (
        results_df.query("hidden_width == 10 and step_size == 0.01")
        .set_index("max_iter")
        .roc_auc
    )
    assert auc_by_max_iter[100] != auc_by_max_iter[200] and (
        "test_roc_auc" in results_df or auc_by_max_iter[200] > 0.62
    )


def test_sampled_and_full_study_models_outperform_baseline_on_large_dataset(
    spark, large_dir
):
    results_df = (
        training.study_end_to_end(spark, large_dir).toPandas().set_index("model_name")
    )
    usable_df = usable_rows(large_dir)
    [labelled_count] = run_sql(
        large_dir,
        "SELECT count(DISTINCT id) AS n FROM impressions WHERE click IN (0, 1)",
    ).n
    assert results_df.dataset_size.to_dict() == {
        "sampled": labelled_count,
        "full": len(usable_df),
    }
    assert (results_df.roc_auc > baseline_auc(usable_df, usable_df)).all()


def test_full_model_outperforms_baseline_and_sampled_model_on_large_dataset(
    spark, large_dir
):
    scored_df = training.sample_versus_full_training(spark, large_dir).toPandas()
    complete_df = fetch_complete_rows(large_dir)
    assert auc_gain_over_baseline(scored_df, complete_df, "score_full") > max(
        0, auc_gain_over_baseline(scored_df, complete_df, "score_sample")
    )


def min_logistic_loss(features, labels):
    features, weights = np.column_stack([features, np.ones(len(features))]), np.zeros(
        features.shape[1] + 1
    )
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_lbfgs_fits_training_data_as_well_as_logistic_regression(
    spark, medium_dir, usable
):
    scored_df = training.one_hot_lbfgs_training(spark, medium_dir).toPandas()
    assert (
        auc_gain_over_baseline(scored_df, usable) > -INDEXED_AUC_TOLERANCE
        and 1 <= scored_df.iterations.max() <= 200
    )
    train_df = scored_df[scored_df.split == "train"].merge(
        usable.drop(columns="click"), on="id"
    )
    log_loss = -np.log(
        train_df.score.where(train_df.click == 1, 1 - train_df.score)
    ).mean()
    np.testing.assert_allclose(scored_df.training_loss, log_loss)
    features = pd.get_dummies(
        train_df[[*ROLES.one_hot, *ROLES.numeric]], columns=list(ROLES.one_hot)
    )
    assert (
        log_loss
        < min_logistic_loss(features.to_numpy(float), train_df.click.to_numpy()) + 0.002
    )


def test_reloaded_model_scores_unseen_and_null_categories_identically(spark, odd_dir):
    scored_df = training.model_roundtrip(spark, odd_dir).toPandas()
    requests_df = run_sql(
        odd_dir, f"SELECT DISTINCT id FROM {REQUESTS} WHERE event_timestamp IS NOT NULL"
    )
    assert sorted(scored_df.id) == sorted(requests_df.id)
    assert (
        scored_df.score_before.between(0, 1).all()
        and (scored_df.score_before == scored_df.score_after).all()
    )


def test_saved_model_refresh_reduces_log_loss(spark, small_dir):
    loss_history_df = training.saved_model_refresh(spark, small_dir).toPandas()
    assert (
        list(loss_history_df.step_no) == list(range(101))
        and loss_history_df.log_loss.iloc[-1] < loss_history_df.log_loss.iloc[0]
    )
