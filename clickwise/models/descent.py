"""Resume training a saved network using exact, full-batch gradient descent."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from clickwise.encoding.encoder import FeatureEncoder, get_input_columns
from clickwise.encoding.matrices import SLICE_ROWS, row_slices
from clickwise.execution import get_parallelism
from clickwise.functions.calendar import get_source_columns
from clickwise.functions.sql import aggregate, quoted
from clickwise.models.blocks import (
    Block,
    NarrowBlock,
    NarrowBlocks,
    Sums,
    loss_and_gradient,
)
from clickwise.models.network import Network, sigmoid, total_log_loss
from clickwise.models.saved import SavedNetwork
from clickwise.operators.columns import filter_labelled

# Approximate maximum rows per task, large enough to amortize the fixed task overhead paid on every pass.
ROWS_PER_TASK = 2_000_000


class DescentStep(NamedTuple):
    """Model metrics after ``step_no`` steps."""

    step_no: int
    log_loss: float
    mean_score: float
    weight_norm: float


def run_gradient_descent(
    log_df: DataFrame,
    encoder: FeatureEncoder,
    saved: SavedNetwork,
    steps: int = 100,
    step_size: float = 0.1,
    label: str = "click",
) -> tuple[SavedNetwork, list[DescentStep]]:
    """Minimize mean log loss on labelled rows over the weights in ``saved.places``, without modifying ``saved``.

    Before the first pass, rows with identical source columns are aggregated into weighted rows and sorted, so
    features shared by adjacent rows are computed once. If there are no labelled rows, no steps are run or reported.
    """
    source_cols = get_source_columns(encoder.sources(), encoder.hour)
    counts_df = aggregate(
        filter_labelled(log_df, label),
        source_cols,
        {"_clicks": f"sum({quoted(label)})", "_rows": "count(*)"},
    )
    cores = log_df.sparkSession.sparkContext.defaultParallelism
    clustered_df = _cluster_by_indicators(counts_df, encoder).coalesce(
        cores * max(math.ceil(log_df.count() / cores / ROWS_PER_TASK), 1)
    )
    network = replace(saved.network, parameters=saved.network.parameters.copy())
    trainable_idx = list(saved.places.values())
    history = []
    with NarrowBlocks(clustered_df, encoder.reader(), ["_clicks", "_rows"]) as blocks:
        for step_no in range(steps + 1):
            (impressions, loss, score_sum), gradient = blocks.sum(
                partial(_narrow_gradient, network)
            ) or ((0, 0, 0), None)
            if not impressions:
                break
            metrics = (
                loss / impressions,
                score_sum / impressions,
                np.linalg.norm(network.parameters),
            )
            history.append(DescentStep(step_no, *map(float, metrics)))
            if step_no < steps:
                network.parameters[trainable_idx] -= (
                    step_size * gradient[trainable_idx] / impressions
                )
    return replace(saved, network=network), history


def _cluster_by_indicators(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Add the input columns, then range-partition and sort by the indicator columns. A row hash salts skewed keys."""
    encoded_df = encoder.with_inputs(df)
    indicator_cols = [
        name
        for name, slots in zip(get_input_columns(encoded_df), encoder.layout())
        if len(slots.names) > 1
    ]
    sort_keys = [*indicator_cols, xxhash64(*map(quoted, df.columns))]
    return encoded_df.repartitionByRange(
        get_parallelism(df.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _narrow_gradient(
    network: Network, partition: int, blocks: Iterator[NarrowBlock]
) -> Sums:
    """Compute ``loss_and_gradient`` using a reduced network for each block.

    The block's constant features are folded into the first layer's biases.
    """
    totals = np.zeros(3)
    gradient = np.zeros_like(network.parameters)
    (weights, biases), (weight_grad, _) = (
        network.layers()[0],
        network.layers(gradient)[0],
    )
    remaining_params = network.parameters[weights.size + biases.size :]
    for block, is_varying, constants in blocks:
        varying_weights = weights[is_varying]
        parameters = np.concatenate(
            [
                varying_weights.ravel(),
                biases + constants @ weights[~is_varying],
                remaining_params,
            ]
        )
        narrow_network = replace(
            network,
            sizes=(len(varying_weights), *network.sizes[1:]),
            parameters=parameters,
        )
        if network.activation == "relu" and len(network.sizes) == 3:
            block_totals, block_grad = _shallow_gradient(narrow_network, block)
        else:
            block_totals, block_grad = loss_and_gradient(
                narrow_network, partition, [block]
            )
        varying_weight_grad, bias_grad = narrow_network.layers(block_grad)[0]
        weight_grad[is_varying] += varying_weight_grad
        weight_grad[~is_varying] += np.outer(constants, bias_grad)
        gradient[weights.size :] += block_grad[varying_weights.size :]
        totals += block_totals
    return [totals, gradient]


def _shallow_gradient(network: Network, block: Block) -> Sums:
    """Compute ``loss_and_gradient`` for a network with a single hidden ReLU layer.

    A ReLU is linear where active, so all its gradients follow from the error-weighted inputs of its active rows.
    """
    (weights, biases), (output_weights, output_biases) = network.layers()
    hidden_params = np.vstack([weights, biases])
    logit_weights = output_weights @ network.readout
    (clicks, impressions), moments = block.columns, np.zeros_like(hidden_params)
    log_odds = np.full(len(impressions), output_biases @ network.readout)
    scores = np.empty(len(impressions))
    zeros = np.zeros((SLICE_ROWS, len(biases)))
    for row_slice in row_slices(len(impressions)):
        inputs = np.vstack(
            [block.inputs(row_slice).T, np.ones_like(impressions[row_slice])]
        )
        activations = inputs.T @ hidden_params
        np.maximum(activations, zeros[: len(activations)], out=activations)
        log_odds[row_slice] += activations @ logit_weights
        inputs *= (
            impressions[row_slice] * sigmoid(log_odds[row_slice], out=scores[row_slice])
            - clicks[row_slice]
        )
        np.copyto(activations, activations > 0)
        moments += inputs @ activations
    output_grad = np.append(
        (moments * hidden_params).sum(axis=0), (impressions * scores - clicks).sum()
    )
    totals = np.array(
        [
            impressions.sum(),
            total_log_loss(log_odds, clicks, impressions),
            impressions @ scores,
        ]
    )
    return [
        totals,
        np.append(moments * logit_weights, np.outer(output_grad, network.readout)),
    ]
