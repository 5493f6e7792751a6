"""Check that per-task NumPy kernels match the reference formulas without allocating extra temporary arrays."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from clickwise.encoding.matrices import MatrixReader
from clickwise.encoding.slots import EncodedSlots, OneHotSlots, NumericSlot
from clickwise.models.network import Network, parameter_count


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_expander_unpacks_rows_without_copying_matrix(dtype):
    rng = np.random.default_rng(0)
    categories = list(map(str, range(200)))
    wide_slots = OneHotSlots(categories, "a", categories, rng.random(200))
    empty_slots = OneHotSlots([], "b", [])
    dense_slots = EncodedSlots(["p", "q"], "c", ["x"], np.array([[1, 2], [0, np.nan]]))
    expand = MatrixReader(
        [
            NumericSlot("m", "m"),
            NumericSlot("n", "n"),
            wide_slots,
            empty_slots,
            dense_slots,
            NumericSlot("o", "o"),
        ]
    ).expander(dtype)
    (m, n, o), a, c = (
        rng.normal(size=(3, 2000)),
        rng.integers(0, 201, 2000),
        rng.integers(0, 2, 2000),
    )
    packed = np.array([m, n, a, 0 * a, c, o], dtype)
    matrix, peak_bytes = measure_peak_memory(lambda: expand(packed))
    expected = np.column_stack(
        [m, n, wide_slots.as_codes().codes[a], dense_slots.codes[c], o]
    ).astype(dtype)
    np.testing.assert_array_equal(matrix, expected, strict=True)
    assert peak_bytes < 1.3 * matrix.nbytes and expand(packed[:, :0]).shape == (0, 205)


def test_sigmoid_layer_is_computed_in_place():
    rng, sizes = np.random.default_rng(0), (3, 100, 1)
    network = Network(sizes, "sigmoid", (1.0,), rng.normal(size=parameter_count(sizes)))
    inputs = rng.random((2000, 3))
    (weights, biases), (output_weights, output_biases) = network.layers()
    hidden = 1 / (1 + np.exp(-inputs @ weights - biases))
    log_odds, peak_bytes = measure_peak_memory(lambda: network.log_odds(inputs))
    np.testing.assert_allclose(
        log_odds, (hidden @ output_weights + output_biases).ravel(), atol=1e-12
    )
    assert peak_bytes < 1.3 * hidden.nbytes


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("activation", ["relu", "sigmoid"])
@pytest.mark.parametrize("sizes", [(3, 100, 2), (3, 100, 5, 2), (3, 2)])
def test_quick_log_odds_matches_log_odds_with_bounded_memory(activation, sizes):
    rng = np.random.default_rng(0)
    network = Network(
        sizes, activation, (-1.0, 1.0), rng.normal(size=parameter_count(sizes))
    )
    inputs = rng.normal(size=(10_000, 3)) * rng.choice([1, 1000], (10_000, 1))
    log_odds, peak_bytes = measure_peak_memory(lambda: network.quick_log_odds(inputs))
    np.testing.assert_allclose(log_odds, network.log_odds(inputs), rtol=1e-9, atol=1e-9)
    assert peak_bytes < 0.3 * len(inputs) * 100 * inputs.itemsize


def test_sigmoid_gradient_matches_reference_using_two_layer_buffers():
    rng, sizes = np.random.default_rng(0), (3, 100, 1)
    network = Network(sizes, "sigmoid", (1.0,), rng.normal(size=parameter_count(sizes)))
    inputs = rng.random((2000, 3))
    (weights, biases), (output_weights, output_biases) = network.layers()
    clicks = rng.integers(0, 2, 2000)
    hidden = 1 / (1 + np.exp(-inputs @ weights - biases))
    errors = (
        1 / (1 + np.exp(-hidden @ output_weights - output_biases)) - clicks[:, None]
    )
    hidden_deltas = errors @ output_weights.T * hidden * (1 - hidden)
    expected = np.concatenate(
        [
            inputs.T @ hidden_deltas,
            hidden_deltas.sum(axis=0),
            hidden.T @ errors,
            errors.sum(),
        ],
        axis=None,
    )
    (gradient, _), peak_bytes = measure_peak_memory(
        lambda: network.gradient(inputs, clicks)
    )
    np.testing.assert_allclose(gradient, expected, atol=1e-9)
    assert peak_bytes < 2.3 * hidden.nbytes


@pytest.mark.parametrize(
    "entries", [1, 3], ids=["numbers alone", "with indicators and codes"]
)
def test_expander_applies_mean_centring(entries):
    rng = np.random.default_rng(0)
    dense_slots = EncodedSlots(
        ["p", "q"], "c", ["x"], np.array([[1.0, 2.0], [3.0, 4.0]])
    )
    layout = [
        NumericSlot("m", "m"),
        OneHotSlots(["u", "v"], "a", ["u", "v"], rng.random(2)),
        dense_slots,
    ][:entries]
    packed = np.array(
        [rng.normal(size=50), rng.integers(0, 3, 50), rng.integers(0, 2, 50)][:entries],
        np.float32,
    )
    expand = MatrixReader(layout).expander(np.float32)
    means = expand(packed).mean(axis=0)
    np.testing.assert_array_equal(
        expand(packed, means), expand(packed) - means, strict=True
    )
