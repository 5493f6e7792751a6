import os
from dataclasses import replace

import numpy as np
import pytest
from clickwise.jobs.training import compare_sample_with_full
from clickwise.models import descent
from clickwise.models.blocks import Block, NarrowBlock, loss_and_gradient
from clickwise.models.network import READOUTS, Network, parameter_count, total_log_loss
from clickwise.plans import training as plans
from clickwise.plans.training_sql import REQUEST_BATCH_SCORING
from clickwise.schema import ColumnRoles
from clickwise.sources.tables import load
from tests.support import auc

TOY_ROLES = ColumnRoles(
    target_encoded=("noise",), one_hot=("a", "b"), indexed=("a", "b"), numeric=("x",)
)


def make_xor_dataset(spark, start_id, num_rows):
    """Generate rows labelled ``a`` XOR ``b`` with about 10% label noise, which requires a hidden layer to learn."""
    cardinalities = {"a": 2, "b": 2, "x": 9, "noise": 3000}
    feature_exprs = [
        f"pmod(hash(id, '{name}'), {cardinality}) AS {name}"
        for name, cardinality in cardinalities.items()
    ]
    features_df = spark.range(start_id, start_id + num_rows).selectExpr(
        "id", *feature_exprs
    )
    return features_df.selectExpr(
        "*", "INT((a != b) != (pmod(hash(id), 10) = 0)) AS click"
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_xor_dataset(spark, 0, 4000)


def held_out_auc(spark, model):
    predictions = model.transform(make_xor_dataset(spark, 10_000, 2000)).toPandas()
    return auc(predictions.click, predictions.score)


@pytest.mark.parametrize(
    ("activation", "output"), [("relu", "logistic"), ("sigmoid", "softmax")]
)
def test_gradient_matches_finite_differences(activation, output):
    rng = np.random.default_rng(0)
    sizes = (4, 5, 3, len(READOUTS[output]))
    network = Network(
        sizes, activation, READOUTS[output], rng.normal(size=parameter_count(sizes))
    )
    inputs = rng.normal(size=(30, 4))
    clicks = rng.integers(0, 3, 30)
    counts = rng.integers(2, 5, 30)

    def perturbed_loss(step):
        return total_log_loss(
            replace(network, parameters=network.parameters + step).log_odds(inputs),
            clicks,
            counts,
        )

    expected = [
        (perturbed_loss(step) - perturbed_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    np.testing.assert_allclose(
        network.gradient(inputs, clicks, counts)[0], expected, atol=1e-5
    )


@pytest.mark.parametrize("sizes", [(4, 1), (4, 5, 1), (4, 5, 2), (4, 5, 3, 1)])
@pytest.mark.parametrize(
    "varying", [[True] * 4, [False] * 4, [False, True, False, True]]
)
def test_factoring_out_constant_features_preserves_gradient(sizes, varying):
    rng = np.random.default_rng(0)
    varying = np.array(varying)
    readout = (-1.0, 1.0)[-sizes[-1] :]
    network = Network(sizes, "relu", readout, rng.normal(size=parameter_count(sizes)))
    inputs = np.where(varying, rng.normal(size=(1500, 4)), rng.normal(size=4))
    columns = np.array([rng.integers(0, 3, 1500), rng.integers(2, 5, 1500)], float)
    narrow_block = NarrowBlock(
        Block(inputs[:, varying].__getitem__, columns), varying, inputs[0, ~varying]
    )
    expected = loss_and_gradient(network, 0, [Block(inputs.__getitem__, columns)] * 2)
    actual = descent._narrow_gradient(network, 0, [narrow_block] * 2)
    np.testing.assert_allclose(
        np.concatenate(actual), np.concatenate(expected), rtol=1e-10, atol=1e-10
    )


def test_model_refresh_on_empty_log_reports_no_steps(spark, empty_dir):
    assert plans.saved_model_refresh(spark, empty_dir).count() == 0
