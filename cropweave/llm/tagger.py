"""A character-level bidirectional LSTM-CRF for span tagging.

Based on Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015). Texts are
split into overlapping windows, which are processed in batches of hundreds. Each character gets its
emission scores from the window whose core contains it. Viterbi decoding then runs over the whole
text, so spans that cross a window boundary are not split.

The network is defined and trained in NumPy; :mod:`lstm_runtime` runs inference over a corpus.
Array axes are ordered as time, (direction,) feature, window.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cropweave.functions import arrays
from cropweave.llm import texts
from cropweave.llm.lstm_runtime import compile_network

CORE, MARGIN = 160, 20
N_HIDDEN, N_EMBEDDED = 12, 8
# BIO encoding: tag 0 is outside (O). Span kind k uses 2k + 1 for begin (B), 2k + 2 for inside (I).
OUTSIDE = 0
_PAD_SYMBOL = ord("\n")
_WINDOWS_PER_BATCH = 1200


class Span(NamedTuple):
    """A labelled range of code points; ``stop`` is exclusive."""

    kind: str
    start: int
    stop: int


class Weights(NamedTuple):
    # Shape: (feature, symbol).
    embedding: np.ndarray
    # Per-direction projection from the previous hidden state, the embedding and a bias input to the
    # input, forget and output gates and the candidate cell state.
    gates: np.ndarray
    # Per-direction projection from the hidden state to the emission scores.
    emission: np.ndarray
    tag_bias: np.ndarray
    # CRF transition scores, indexed by (previous tag, next tag).
    transitions: np.ndarray


class StepActivations(NamedTuple):
    """LSTM activations at one time step, for both directions and all windows."""

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class Tagger:
    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, column: pa.Array) -> list[list[Span]]:
        """Return the spans on the Viterbi path of each text."""
        symbols, lengths = to_symbols(column)
        positions, scores = self._doubtful(symbols, lengths)
        offsets = arrays.offsets(lengths)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        run_starts = arrays.group_starts(
            text_ids, positions - np.arange(len(positions))
        )
        tags = viterbi_decode(scores, run_starts, self.weights.transitions)
        kind_ids = (tags - 1) // 2
        span_ids = np.cumsum(tags % 2)
        span_starts = np.union1d(run_starts, arrays.group_starts(kind_ids, span_ids))
        spans_by_text = [[] for _ in lengths]
        for idx, length in zip(
            span_starts, np.diff(span_starts, append=len(tags)), strict=True
        ):
            if tags[idx] != OUTSIDE:
                start = int(positions[idx] - offsets[text_ids[idx]])
                span = Span(self.kinds[kind_ids[idx]], start, start + int(length))
                spans_by_text[text_ids[idx]].append(span)
        return spans_by_text

    def _doubtful(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions that could belong to a span, and their emission scores.

        Where the outside tag leads by more than any transitions could offset, the Viterbi path
        provably takes it. Those positions are pruned, and the runs between them can be decoded
        independently.
        """
        *layers, transitions = self.weights
        network = compile_network(*layers)
        two_step_scores = transitions[:, :, None] + transitions
        max_gains = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        windows, core_starts, core_lengths = to_windows(symbols, lengths, _PAD_SYMBOL)
        positions = [np.empty(0, np.int64)]
        scores = [np.empty((0, len(max_gains)), np.float32)]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            core_scores = network(windows[start : start + _WINDOWS_PER_BATCH].T)[
                MARGIN:-MARGIN
            ]
            max_span_scores = (core_scores[:, 1:] + max_gains[1:, None]).max(axis=1)
            window, step = np.nonzero((max_span_scores >= core_scores[:, OUTSIDE]).T)
            in_text = step < core_lengths[start + window]
            window, step = window[in_text], step[in_text]
            positions.append(core_starts[start + window] + step)
            scores.append(core_scores[step, :, window])
        return np.concatenate(positions), np.concatenate(scores)


def to_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per character (its leading UTF-8 byte) and each text's character count."""
    data, offsets = texts.to_utf8_buffer(column)
    is_continuation = data & 0xC0 == 0x80
    n_continuation = np.searchsorted(np.flatnonzero(is_continuation), offsets)
    return data[~is_continuation], np.diff(offsets - n_continuation)


def to_windows(
    values: np.ndarray, lengths: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping windows over each text, plus the start and length of each core."""
    n_windows = -(-lengths // CORE)
    padded_offsets = arrays.offsets(n_windows * CORE + MARGIN)
    padded = np.full(padded_offsets[-1] + CORE + 2 * MARGIN, pad_value, values.dtype)
    starts = padded_offsets[:-1] + MARGIN
    padded[arrays.runs_to_mask(starts, starts + lengths, len(padded))] = values
    text_ids = arrays.owners(n_windows)
    shifts = CORE * arrays.positions_within(n_windows)
    views = np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * MARGIN)
    core_starts = arrays.offsets(lengths)[text_ids] + shifts
    return (
        views[padded_offsets[text_ids] + shifts],
        core_starts,
        np.minimum(lengths[text_ids] - shifts, CORE),
    )


def training_windows(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Convert labelled texts to aligned windows of symbols and BIO tags."""
    symbols, lengths = to_symbols(
        pa.array([text for text, _ in examples], pa.large_string())
    )
    tags = np.full(len(symbols), OUTSIDE, np.uint8)
    for offset, length, (_, spans) in zip(arrays.offsets(lengths), lengths, examples):
        for kind, start, stop in spans:
            if not 0 <= start < stop <= length:
                raise ValueError(
                    f"A span from {start} to {stop} does not lie within its text."
                )
            tags[offset + start : offset + stop] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
    return (
        to_windows(symbols, lengths, _PAD_SYMBOL)[0],
        to_windows(tags, lengths, OUTSIDE)[0],
    )


def to_bidirectional(values: np.ndarray) -> np.ndarray:
    """Stack a time-major array with its reverse along a new direction axis."""
    return np.stack((values, values[::-1]), axis=1)


def read(weights: Weights, symbols: np.ndarray) -> Iterator[StepActivations]:
    """Run the BiLSTM over symbols of shape (time, window), yielding each step's activations."""
    n = N_HIDDEN
    state = cell = np.zeros((2, n, symbols.shape[1]), weights.gates.dtype)
    bias_input = np.ones_like(state[:, :1])
    for step_symbols in to_bidirectional(symbols):
        embedded = weights.embedding.take(step_symbols, axis=1).swapaxes(0, 1)
        inputs = np.concatenate((state, embedded, bias_input), axis=1)
        gates = weights.gates @ inputs
        np.tanh(gates, out=gates)
        # A sigmoid is a scaled and shifted tanh, so one tanh call covers all gates.
        gates[:, : 3 * n] += 1
        gates[:, : 3 * n] *= 0.5
        cell = gates[:, n : 2 * n] * cell
        cell += gates[:, :n] * gates[:, 3 * n :]
        state = np.tanh(cell)
        state *= gates[:, 2 * n : 3 * n]
        yield StepActivations(inputs, gates, cell, state)


def tag_scores(weights: Weights, activations: Iterable[StepActivations]) -> np.ndarray:
    """Compute emission scores of shape (time, tag, window)."""
    emissions = [weights.emission @ step.state for step in activations]
    scores = np.empty((len(emissions), *emissions[0].shape[1:]), emissions[0].dtype)
    for step_scores, forward, backward in zip(
        scores, emissions, reversed(emissions), strict=True
    ):
        np.add(forward[0], backward[1], out=step_scores)
        step_scores += weights.tag_bias[:, None]
    return scores


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode consecutive runs of scores, assuming an outside tag before and after each run."""
    lengths = np.diff(starts, append=len(scores))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best = np.full((len(starts), len(transitions)), -np.inf)
    best[:, OUTSIDE] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, n in enumerate(n_active):
        path_scores = best[:n, :, None] + transitions
        backpointers[starts[:n] + step] = path_scores.argmax(axis=1)
        best[:n] = path_scores.max(axis=1) + scores[starts[:n] + step]
    tags = np.empty(len(scores), np.int64)
    current = (best + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, n in reversed(list(enumerate(n_active))):
        tags[starts[:n] + step] = current[:n]
        current[:n] = backpointers[starts[:n] + step, current[:n]]
    return tags
