"""Span tagger training on labelled texts, using backpropagation through time and Adam."""

from collections.abc import Sequence

import numpy as np

from cropweave.functions.sampling import SEED
from cropweave.llm import tagger
from cropweave.llm.tagger import (
    N_EMBEDDED,
    N_HIDDEN,
    StepActivations,
    Span,
    Tagger,
    Weights,
)

N_UPDATES, WINDOWS_PER_UPDATE = 500, 24
LEARNING_RATE = 0.04
# Clipping transition scores lets the tagger prune most positions as outside before decoding.
MAX_TRANSITION = 1.5
_N_SYMBOLS = 256
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.98


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    n_updates: int = N_UPDATES,
    seed: int = SEED,
) -> Tagger:
    """Train a tagger for the given span kinds. Every such span in the examples must be labelled."""
    symbols, tags = tagger.training_windows(examples, kinds)
    if not len(symbols):
        raise ValueError("There is no labelled text to learn from.")
    rng = np.random.default_rng(seed)
    weights = initial_weights(2 * len(kinds) + 1, rng)
    means, variances = ([np.zeros_like(param) for param in weights] for _ in range(2))
    for update in range(1, n_updates + 1):
        batch_indices = rng.integers(len(symbols), size=WINDOWS_PER_UPDATE)
        _, grads = loss_and_gradients(
            weights, symbols[batch_indices].T, tags[batch_indices].T
        )
        # Normalise by the global norm to guard against occasional exploding gradients.
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-12
        step_size = LEARNING_RATE * min(1, 2 * (1 - (update - 1) / n_updates))
        step_size *= (1 - _VARIANCE_MOMENTUM**update) ** 0.5 / (1 - _MOMENTUM**update)
        for param, grad, mean, variance in zip(
            weights, grads, means, variances, strict=True
        ):
            mean += (1 - _MOMENTUM) * (grad / grad_norm - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (
                np.square(grad / grad_norm) - variance
            )
            param -= step_size * mean / (np.sqrt(variance) + 1e-8)
        np.clip(
            weights.transitions,
            -MAX_TRANSITION,
            MAX_TRANSITION,
            out=weights.transitions,
        )
    return Tagger(tuple(kinds), weights)


def initial_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    """Create small random weights.

    All digits start with the same embedding, as do letters of all scripts.
    """
    embedding = rng.normal(0, 0.7, (N_EMBEDDED, _N_SYMBOLS))
    for in_char_class in (str.isdigit, str.isalpha):
        class_symbols = [
            n for n in range(_N_SYMBOLS) if in_char_class(chr(n) if n < 128 else "a")
        ]
        embedding[:, class_symbols] = embedding[:, class_symbols[:1]]
    gates = rng.normal(0, 0.15, (2, 4 * N_HIDDEN, N_HIDDEN + N_EMBEDDED + 1))
    gates[:, N_HIDDEN : 2 * N_HIDDEN, -1] = np.linspace(0, 1.5, N_HIDDEN)
    emission = rng.normal(0, 0.2, (2, n_tags, N_HIDDEN))
    tag_bias = 3.0 * (np.arange(n_tags) == tagger.OUTSIDE)
    weights = embedding, gates, emission, tag_bias, np.zeros((n_tags, n_tags))
    return Weights(*(param.astype(np.float32) for param in weights))


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the loss and its gradients for a time-major batch of windows.

    The loss is the CRF negative log-likelihood plus per-character cross-entropy. The second term
    makes the emission scores confident on untagged text without relying on the transitions.
    """
    activations = list(tagger.read(weights, symbols))
    scores = tagger.tag_scores(weights, activations)
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores, -30))
    one_hot = (tags[:, None] == np.arange(scores.shape[1])[:, None]).astype(
        scores.dtype
    )
    observed_counts = _sum_outer_products(one_hot[:-1], one_hot[1:])
    log_z, marginals, expected_counts = _forward_backward(
        exp_scores, np.exp(weights.transitions)
    )
    softmax_denom = exp_scores.sum(axis=1, keepdims=True)
    loss = log_z + np.log(softmax_denom).sum() - 2 * (scores * one_hot).sum()
    loss -= (observed_counts * weights.transitions).sum()

    d_scores = marginals + exp_scores / softmax_denom - 2 * one_hot
    d_emissions = tagger.to_bidirectional(d_scores)
    trace = StepActivations(*map(np.stack, zip(*activations)))
    d_gates = _backprop_through_time(weights, trace, weights.emission.mT @ d_emissions)
    d_embedded = (weights.gates[:, :, N_HIDDEN:-1].mT @ d_gates).transpose(2, 0, 1, 3)
    flat_symbols = tagger.to_bidirectional(symbols).ravel()
    d_embedding = [
        np.bincount(flat_symbols, feature.ravel(), _N_SYMBOLS) for feature in d_embedded
    ]
    return float(loss), Weights(
        embedding=np.array(d_embedding, scores.dtype),
        gates=_sum_outer_products(d_gates, trace.inputs),
        emission=_sum_outer_products(d_emissions, trace.state),
        tag_bias=d_scores.sum(axis=(0, 2)),
        transitions=expected_counts - observed_counts,
    )


def _forward_backward(
    exp_scores: np.ndarray, exp_transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, tag marginals and expected transition counts."""
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    scaled = exp_scores / scales
    for step in reversed(range(1, len(exp_scores))):
        beta[step - 1] = exp_transitions @ (scaled[step] * beta[step])
    expected_counts = exp_transitions * _sum_outer_products(
        alpha[:-1], scaled[1:] * beta[1:]
    )
    return np.log(scales).sum(), alpha * beta, expected_counts


def _backprop_through_time(
    weights: Weights, trace: StepActivations, d_states: np.ndarray
) -> np.ndarray:
    """Return the gate pre-activation gradients, given each hidden state's direct gradient."""
    input_gate, forget_gate, output_gate, candidate = np.split(trace.gates, 4, axis=2)
    tanh_cell = np.tanh(trace.cell)
    prev_cell = np.concatenate((np.zeros_like(tanh_cell[:1]), trace.cell[:-1]))
    d_state_d_cell = output_gate * (1 - tanh_cell * tanh_cell)
    d_gates = np.stack(
        (
            candidate * 2 * input_gate * (1 - input_gate),
            prev_cell * 2 * forget_gate * (1 - forget_gate),
            tanh_cell * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate * candidate),
        ),
        axis=2,
    ).reshape(trace.gates.shape)
    recurrent_weights = np.ascontiguousarray(weights.gates[:, :, :N_HIDDEN].mT)
    d_state = d_cell = 0
    for step in reversed(range(len(d_gates))):
        d_state = d_state + d_states[step]
        d_cell = d_cell + d_state * d_state_d_cell[step]
        d_gates[step] *= np.concatenate((d_cell, d_cell, d_state, d_cell), axis=1)
        d_state = recurrent_weights @ d_gates[step]
        d_cell = d_cell * forget_gate[step]
    return d_gates


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over all time steps and windows."""
    return (left @ right.mT).sum(axis=0)
