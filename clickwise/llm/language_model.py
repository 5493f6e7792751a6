"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution and the maximum-likelihood estimate of each order. Weights
are bucketed by the longest context seen in training and the log2 of its count. They are learned by
expectation-maximisation on leave-one-out counts: each training document is subtracted from the counts in turn and
predicted from the remaining documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from clickwise.llm.batches import offsets
from clickwise.llm.exchange import BLOCK_BYTES
from clickwise.llm.ngram_counts import (
    CountedBlock,
    CountedCorpus,
    TrainingTotals,
    count_ngrams,
)

MAX_ORDER = 5
FREQUENCY_BUCKETS = 64
MAX_ITERATIONS = 500
TOLERANCE = 1e-7

# Held-out tokens are grouped by their estimates, quantized to this many steps per doubling. The memory needed to fit
# a bucket is therefore bounded by the grid size rather than the corpus size. Scoring uses the exact estimates.
STEPS_PER_DOUBLING = 2
_STEP_BITS = 7
_ZERO_STEP = (1 << _STEP_BITS) - 1

_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


@dataclass(frozen=True)
class _Estimates:
    """Per-token buckets, and maximum-likelihood estimates with shape ``(order, n_tokens)``, unigrams first."""

    buckets: np.ndarray
    values: np.ndarray


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens in the training vocabulary),
    ``train_tokens``, ``score`` (the text's log10 probability) and ``perplexity``. ``base_score`` is the baseline
    score from a unigram model with add-one smoothing. All out-of-vocabulary words share one extra vocabulary entry.

    A null or empty text has only the end token. Rows where ``is_training`` is null are held out. Duplicate rows are
    all counted and returned, and ids may be null or non-unique. Other columns are ignored. With no training rows,
    both scores are 0. Empty input returns an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    corpus = count_ngrams(docs, is_training, order, block_bytes)
    return apply_weights(corpus, learn_weights(corpus))


def learn_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit one row of interpolation weights per bucket: the uniform weight, then one for each order from 1."""
    totals = corpus.totals
    shifts = _STEP_BITS * np.arange(totals.order + 1)[:, None]

    def count_held_out(block: CountedBlock) -> pa.Table:
        cells = []
        for part in block.parts():
            n_other_tokens = totals.tokens - np.repeat(part.lengths, part.lengths)
            leave_one_out = _compute_estimates(
                part.counts() - part.own_counts(),
                part.lengths,
                totals.documents - 1,
                n_other_tokens,
            )
            coordinates = np.vstack(
                [_quantize(leave_one_out.values), leave_one_out.buckets]
            )
            cells.append(
                (coordinates << shifts).sum(axis=0)[
                    np.repeat(part.is_training, part.lengths)
                ]
            )
        unique_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return pa.table({"cell": unique_cells, "tokens": counts})

    def fit_bucket(held_out: pa.Table) -> pa.Table:
        sorted_cells = held_out.sort_by("cell")
        bucket = held_out["bucket"][0].as_py()
        estimates = _with_uniform(
            _dequantize(sorted_cells["cell"].to_numpy() >> shifts[:-1] & _ZERO_STEP),
            totals,
        )
        bucket_weights = fit_mixture(
            estimates,
            sorted_cells["tokens"].to_numpy(),
            _equal_weights(totals.order)[bucket],
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    block_counts = corpus.map_blocks(count_held_out, "cell long, tokens long")
    cell_counts = block_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    by_bucket = cell_counts.withColumn(
        "bucket", shiftright("cell", _STEP_BITS * totals.order)
    ).groupBy("bucket")
    weights = _equal_weights(totals.order)
    for bucket, bucket_weights in by_bucket.applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    ).collect():
        weights[bucket] = bucket_weights
    return weights


def fit_mixture(
    estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM. Rows of ``estimates`` are components; columns are samples weighted by ``counts``.

    One pseudocount is distributed according to ``prior``, so every usable component gets a nonzero weight.
    """
    weights = prior
    for _ in range(MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (counts / (weights @ estimates))) + prior
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights


def apply_weights(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score the corpus with the given interpolation weights. See ``score_documents`` for the output columns."""
    totals = corpus.totals

    def score_part(part: CountedBlock) -> pa.Table:
        counts = part.counts()
        starts = offsets(part.lengths)[:-1]
        estimates = _compute_estimates(
            counts, part.lengths, totals.documents, totals.tokens
        )
        interpolated_probs = np.einsum(
            "tk,kt->t",
            weights[estimates.buckets],
            _with_uniform(estimates.values, totals),
        )
        baseline_probs = (counts[0] + 1) / (totals.tokens + totals.distinct_tokens + 1)
        return pa.table(
            {
                "doc_id": part.doc_ids,
                "held_out": ~part.is_training,
                "n_tokens": part.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), totals.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), starts),
            }
        )

    scores = corpus.map_blocks(
        lambda block: pa.concat_tables(map(score_part, block.parts())), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


def _compute_estimates(
    counts: np.ndarray,
    lengths: np.ndarray,
    n_documents: int,
    n_tokens: np.ndarray | int,
) -> _Estimates:
    # Every word has a successor, so a context's count equals that of the (n-1)-gram ending at the previous token.
    context_counts = np.roll(counts, (1, 1), axis=(0, 1))
    context_counts[:, offsets(lengths)[:-1]] = n_documents
    context_counts[0] = n_tokens
    is_seen = np.logical_and.accumulate(context_counts > 0, axis=0)
    highest_order = is_seen.sum(axis=0)
    frequency = np.where(
        highest_order > 0,
        context_counts[highest_order - 1, np.arange(len(highest_order))],
        1,
    )
    values = np.divide(
        counts, context_counts, out=np.zeros_like(counts), where=is_seen
    ).clip(0, 1)
    return _Estimates(
        highest_order * FREQUENCY_BUCKETS + np.frexp(frequency)[1] - 1, values
    )


def _with_uniform(estimates: np.ndarray, totals: TrainingTotals) -> np.ndarray:
    return np.insert(estimates, 0, 1 / (totals.distinct_tokens + 1), axis=0)


def _equal_weights(order: int) -> np.ndarray:
    """Return per-bucket weights split equally among the estimates whose context was seen in training."""
    usable = np.tri(order + 1).repeat(FREQUENCY_BUCKETS, axis=0)
    return usable / usable.sum(axis=1, keepdims=True)


def _quantize(estimates: np.ndarray) -> np.ndarray:
    min_estimate = 2 ** (-_ZERO_STEP / STEPS_PER_DOUBLING)
    return np.rint(
        -STEPS_PER_DOUBLING * np.log2(np.maximum(estimates, min_estimate))
    ).astype(np.int64)


def _dequantize(steps: np.ndarray) -> np.ndarray:
    return np.where(steps == _ZERO_STEP, 0, 2 ** (-steps / STEPS_PER_DOUBLING))
