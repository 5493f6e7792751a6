"""Batched forward-backward inference for linear-chain CRFs."""

from itertools import pairwise

import numpy as np

from clickwise.llm.batches import offsets, concat_ranges

# A chunk's transfer matrix costs O(n_labels^3) per item, so chunking only helps with small label sets.
_MAX_LABELS_FOR_CHUNKING = 32


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-item label marginals and expected transition counts summed over all sequences.

    ``scores`` has one row per item, with sequences concatenated, and one column per label. The weight of a label path
    is the exponential of the sum of its item scores and ``transitions[a, b]`` wherever label b follows label a.
    """
    positions, bounds = _time_major_order(lengths)
    steps = [slice(start, stop) for start, stop in pairwise(bounds.tolist())]
    step_pairs = [
        (slice(a.start, a.start + b.stop - b.start), b) for a, b in pairwise(steps)
    ]
    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(transition_weights), 1), scores.dtype)

    emissions = np.empty_like(scores)
    emissions[positions] = np.exp(scores - scores.max(axis=1, keepdims=True))
    emissions /= emissions @ ones
    forward = emissions.copy()
    for prev, curr in step_pairs:
        unnormalized = (forward[prev] @ transition_weights) * emissions[curr]
        scale = unnormalized @ ones
        forward[curr] = unnormalized / scale
        emissions[curr] /= scale

    backward = np.ones_like(scores)
    pair_weights = np.zeros_like(transition_weights)
    for prev, curr in reversed(step_pairs):
        message = emissions[curr] * backward[curr]
        backward[prev] = message @ transition_weights.T
        pair_weights += forward[prev].T @ message

    forward *= backward
    forward /= forward @ ones
    return forward[positions], pair_weights * transition_weights


def compute_marginals(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    chunk_size: int = 256,
) -> np.ndarray:
    """Compute the ``forward_backward`` marginals without iterating over every item of the longest sequence.

    Sequences are split into chunks, and forward and backward messages are first propagated between chunks. Adding
    them to each chunk's first and last scores lets all chunks be processed in one batch, with exact results.
    """
    if len(transitions) > _MAX_LABELS_FOR_CHUNKING:
        return forward_backward(scores, lengths, transitions)[0]
    n_chunks = -(-lengths // chunk_size)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_lengths = np.minimum(
        lengths.repeat(n_chunks) - chunk_indices * chunk_size, chunk_size
    )
    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float64)
    scores = scores - scores.max(axis=1, keepdims=True)
    transfer_matrices = _path_weights(scores, chunk_lengths, transition_weights)

    forward, backward = np.ones((2, len(chunk_lengths), len(transition_weights)))
    chunks_by_step = np.split(
        np.argsort(chunk_indices, kind="stable"), np.cumsum(np.bincount(chunk_indices))
    )[1:-1]
    for chunks in chunks_by_step:
        message = (
            np.einsum("pa,pab->pb", forward[chunks - 1], transfer_matrices[chunks - 1])
            @ transition_weights
        )
        forward[chunks] = message / message.sum(axis=1, keepdims=True)
    for chunks in reversed(chunks_by_step):
        message = (
            np.einsum("pab,pb->pa", transfer_matrices[chunks], backward[chunks])
            @ transition_weights.T
        )
        backward[chunks - 1] = message / message.sum(axis=1, keepdims=True)

    bounds = offsets(chunk_lengths)
    scores[bounds[:-1]] += np.log(forward)
    scores[bounds[1:] - 1] += np.log(backward)
    return forward_backward(scores, chunk_lengths, transitions)[0]


def _path_weights(
    scores: np.ndarray, lengths: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Return each sequence's transfer matrix: normalized path weights indexed by first and last label."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets(lengths)[longest_first]
    n_labels = len(transition_weights)
    paths = np.exp(scores[starts])[:, None] * np.eye(n_labels)
    for step in range(1, lengths.max()):
        active = slice(np.count_nonzero(lengths > step))
        unnormalized = (
            paths[active].reshape(-1, n_labels) @ transition_weights
        ).reshape(-1, n_labels, n_labels)
        unnormalized *= np.exp(scores[starts[active] + step])[:, None]
        paths[active] = unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)
    return paths[np.argsort(longest_first)]


def _time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's position in time-major order and the offsets of the time steps.

    Longer sequences come first within each step, so the active sequences are always a prefix of the previous step.
    """
    bounds = offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    return (
        bounds[concat_ranges(np.zeros_like(lengths), lengths)]
        + np.repeat(rank, lengths),
        bounds,
    )
