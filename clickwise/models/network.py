"""Forward pass and backpropagation for a small feed-forward network on a batch of rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from clickwise.encoding.matrices import row_slices

ACTIVATIONS = ("relu", "sigmoid")

# Coefficients that combine the output units into the log-odds of a click: one logistic unit, or a softmax over
# the two units "no click" and "click".
READOUTS = {"logistic": (1.0,), "softmax": (-1.0, 1.0)}

Layers = list[tuple[np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    result = np.tanh(np.multiply(values, 0.5, out=out), out=out)
    result *= 0.5
    result += 0.5
    return result


def _sigmoid_of_negative(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(-values)``."""
    with np.errstate(over="ignore"):
        np.exp(values, out=out)
    out += 1
    return np.divide(1, out, out=out)


def _relu(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    # ``np.maximum`` is several times faster against an array than against a scalar.
    return np.maximum(values, np.zeros_like(values), out=out)


def column_sums(matrix: np.ndarray) -> np.ndarray:
    # With multiple columns, ``einsum`` adds in the same order as ``sum`` at a fraction of the per-row cost.
    return np.einsum("ij->j", matrix) if matrix.shape[1] > 1 else matrix.sum()


def total_log_loss(
    log_odds: np.ndarray, clicks: np.ndarray, impressions: np.ndarray | int = 1
) -> float:
    """Return the total log loss over rows with the given ``clicks`` and ``impressions`` counts."""
    return float(
        np.sum(
            impressions * np.logaddexp(0, log_odds) - clicks * log_odds,
            dtype=np.float64,
        )
    )


def parameter_count(layer_sizes: Sequence[int]) -> int:
    return sum((n_inputs + 1) * n_units for n_inputs, n_units in pairwise(layer_sizes))


@dataclass(eq=False)
class Network:
    """A fully connected network with the given layer ``sizes``, ordered from input to output.

    ``parameters`` is a flat array holding each layer's weights (one row per input) followed by its biases.
    """

    sizes: Sequence[int]
    activation: str
    readout: Sequence[float]
    parameters: np.ndarray

    def layers(self, flat_params: np.ndarray | None = None) -> Layers:
        """Return each layer's weights and biases as views into ``parameters``, or an array with the same layout."""
        flat_params = self.parameters if flat_params is None else flat_params
        views, offset = [], 0
        for n_inputs, n_units in pairwise(self.sizes):
            layer = flat_params[offset : offset + (n_inputs + 1) * n_units].reshape(
                n_inputs + 1, n_units
            )
            views.append((layer[:-1], layer[-1]))
            offset += layer.size
        return views

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(inputs, self.layers())[1]

    def quick_log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Compute ``log_odds`` faster, with rounding that may depend on row position. Suitable for sums over rows."""
        *hidden, (output_weights, output_biases) = self.layers()
        # Negating the weights yields the sigmoid's exponent directly, and ``exp`` is cheaper than ``tanh``.
        activation_fn = _relu if self.activation == "relu" else _sigmoid_of_negative
        hidden = (
            hidden
            if self.activation == "relu"
            else [(-weights, -biases) for weights, biases in hidden]
        )
        readout = np.asarray(self.readout, output_weights.dtype)
        logit_weights = output_weights @ readout
        log_odds = np.empty(len(inputs), np.result_type(inputs, readout))
        for row_slice in row_slices(len(inputs)):
            activations = inputs[row_slice]
            for weights, biases in hidden:
                activations = activations @ weights
                activations += biases
                activation_fn(activations, out=activations)
            log_odds[row_slice] = activations @ logit_weights
        return log_odds + output_biases @ readout

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's click probability, or NaN for rows with a missing input."""
        with np.errstate(invalid="ignore"):
            return np.exp(-np.logaddexp(0, -self.log_odds(inputs)))

    def gradient(
        self, inputs: np.ndarray, clicks: np.ndarray, impressions: np.ndarray | int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of ``total_log_loss`` with respect to the parameters, and the forward-pass log-odds."""
        layers = self.layers()
        gradient = np.empty_like(self.parameters)
        layer_inputs, log_odds = self._forward(inputs, layers)
        delta = np.dot(
            (impressions * sigmoid(log_odds) - clicks)[:, None],
            np.array([self.readout], gradient.dtype),
        )
        for (weights, _), (weight_grad, bias_grad) in zip(
            layers[::-1], self.layers(gradient)[::-1], strict=True
        ):
            activations = layer_inputs.pop()
            np.matmul(activations.T, delta, out=weight_grad)
            bias_grad[:] = column_sums(delta)
            if layer_inputs and self.activation == "relu":
                delta = np.dot(delta, weights.T)
                np.copyto(activations, activations > 0)
                delta *= activations
            elif layer_inputs:
                weight_grad *= 0.5
                buffer = 2 - activations
                activations *= buffer
                delta = np.matmul(delta, 0.25 * weights.T, out=buffer)
                delta *= activations
        return gradient, log_odds

    def _forward(
        self, inputs: np.ndarray, layers: Layers
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Run the forward pass and return each layer's inputs and the output log-odds.

        Sigmoid activations are stored doubled, as ``1 + tanh(z / 2)``. Halving is exact in floating point, so it is
        applied to the weights rather than to the much larger activation matrices.
        """
        *hidden, (output_weights, output_biases) = layers
        layer_inputs, scale = [inputs], 1.0
        for weights, biases in hidden:
            if self.activation == "relu":
                activations = layer_inputs[-1] @ weights
                activations += biases
                _relu(activations, out=activations)
            else:
                activations = layer_inputs[-1] @ (0.5 * scale * weights)
                scale = 0.5
                activations += 0.5 * biases
                np.tanh(activations, out=activations)
                activations += 1
            layer_inputs.append(activations)
        readout = np.asarray(self.readout, output_weights.dtype)
        return (
            layer_inputs,
            np.einsum("ij,j->i", layer_inputs[-1], output_weights @ (scale * readout))
            + output_biases @ readout,
        )
