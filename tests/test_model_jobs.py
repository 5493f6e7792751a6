"""Tests for model releases, class imbalance handling, backtests and permutation importance."""

import json
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from clickwise.plans import training
from clickwise.sources.tables import load
from tests.support import auc
from tests.test_training_quality import fetch_complete_rows, usable_rows


def collect_scores(model, df):
    return (
        model.transform(df)
        .select("id", "score", "prediction")
        .toPandas()
        .groupby("id")
        .first()
    )


def test_next_day_backtest_trains_on_prior_days_and_beats_baseline(spark, medium_dir):
    predictions = training.next_day_backtest(spark, medium_dir).toPandas()
    rows = fetch_complete_rows(medium_dir)
    auc_gains = []
    test_days = sorted(set(rows.event_date))[-3:]
    assert sorted(predictions.id) == sorted(rows[rows.event_date.isin(test_days)].id)
    for day in test_days:
        train = rows[rows.event_date < day]
        test = predictions[predictions.event_date == day.date()].merge(
            rows[["id", "site_category"]], on="id"
        )
        baseline_ctr = test.site_category.map(
            train.groupby("site_category").click.mean()
        ).fillna(train.click.mean())
        np.testing.assert_allclose(test.baseline_score, baseline_ctr)
        assert set(test.train_rows) == {len(train)}
        auc_gains.append(
            auc(test.click, test.score) - auc(test.click, test.baseline_score)
        )
    assert np.mean(auc_gains) > 0
