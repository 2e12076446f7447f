"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Arrays have shape (position, ..., window), so each time step processes a batch of windows. Both
directions advance in the same step. Tag 0 means that a character is outside any span.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np

from loanrisk.llm import arrays
from loanrisk.llm.batches import Texts
from loanrisk.llm.optimizer import Weights, minimise_with_adam

WINDOW_SIZE = 384
WINDOW_OVERLAP = 48
PADDING_SYMBOL = ord(" ")

_VOCAB_SIZE = 128
_EMBEDDING_SIZE = 7
_HIDDEN_SIZE = 12
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 48
# Lowercase ASCII letters, and map digits, whitespace and non-ASCII characters to one symbol each.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.digits + string.ascii_uppercase + string.whitespace).encode()
    + bytes(range(128, 256)),
    (
        "0" * 10 + string.ascii_lowercase + " " * len(string.whitespace) + "\x7f" * 128
    ).encode(),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_symbols(texts: Texts) -> Texts:
    """Encode texts as one vocabulary symbol per code point."""
    symbols = np.frombuffer(
        texts.data.tobytes().translate(_NORMALIZATION_TABLE, _CONTINUATION_BYTES),
        np.uint8,
    )
    dropped_counts = np.searchsorted(
        np.flatnonzero(texts.data & 0xC0 == 0x80), texts.offsets
    )
    return Texts(symbols, texts.offsets - dropped_counts)


@dataclass(frozen=True)
class CharacterTagger:
    """A BiLSTM-CRF tagger, defined by its network and tag transition weights."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        num_span_types: int,
        steps: int,
        seed: int,
    ) -> Self:
        """Maximise the CRF likelihood of windows (one per row) tagged 0 to ``num_span_types``."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (_EMBEDDING_SIZE, _VOCAB_SIZE)),
            "gates": rng.normal(
                0, 0.15, (2, 4 * _HIDDEN_SIZE, _HIDDEN_SIZE + _EMBEDDING_SIZE + 1)
            ),
            "output": np.zeros((2, num_span_types + 1, _HIDDEN_SIZE)),
            "transitions": 2 * np.eye(num_span_types + 1) - 2,
        }
        weights["gates"][:, _HIDDEN_SIZE : 2 * _HIDDEN_SIZE, -1] = 1
        tagger = cls(
            {name: value.astype(np.float32) for name, value in weights.items()}
        )

        def compute_minibatch_gradients() -> Weights:
            batch_indices = rng.integers(len(symbols), size=_TRAINING_BATCH_SIZE)
            return tagger.gradients(symbols[batch_indices].T, tags[batch_indices].T)

        minimise_with_adam(
            tagger.weights,
            compute_minibatch_gradients,
            steps if len(symbols) else 0,
            rate=0.025,
        )
        return tagger

    def tag(self, symbols: Texts) -> np.ndarray:
        """Predict a tag for every symbol in a batch of complete texts.

        Each text is decoded in overlapping windows. Adjacent paths are merged at the position
        closest to the middle of their overlap where they agree. This avoids using predictions that
        lack context and keeps spans intact across window boundaries.
        """
        stride = WINDOW_SIZE - WINDOW_OVERLAP
        sizes = symbols.sizes
        window_counts = np.maximum(-((WINDOW_OVERLAP - sizes) // stride), 1)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = symbols.offsets[text_indices] + stride * arrays.ranges(
            np.zeros_like(window_counts), window_counts
        )
        ends = np.minimum(symbols.offsets[text_indices + 1] - starts, WINDOW_SIZE)
        padded = np.pad(symbols.data, (0, WINDOW_SIZE))
        positions = np.arange(WINDOW_SIZE, dtype=np.int16)
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_SIZE)[starts]
        windows[positions >= ends.astype(np.int16)[:, None]] = PADDING_SYMBOL
        batches = np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE))
        paths = np.vstack(
            [self.best_paths(self.emissions(batch.T)).T for batch in batches]
        )

        overlaps = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        keep_from = np.zeros(len(starts), np.int16)
        mismatches = paths[overlaps, stride:] != paths[overlaps + 1, :WINDOW_OVERLAP]
        splits = np.argmin(
            mismatches * WINDOW_OVERLAP
            + np.abs(positions[:WINDOW_OVERLAP] - WINDOW_OVERLAP // 2),
            axis=1,
        )
        ends[overlaps], keep_from[overlaps + 1] = stride + splits, splits
        return paths[
            (positions >= keep_from[:, None])
            & (positions < ends.astype(np.int16)[:, None])
        ]

    def confidences(
        self, symbols: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return, for each symbol range, the mean probability that its characters are in a span."""
        chunk_counts = -((starts - ends) // WINDOW_OVERLAP)
        range_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_starts = starts[range_indices] + WINDOW_OVERLAP * arrays.ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        prob_sums = np.zeros(len(starts))
        for batch_start in range(0, len(chunk_starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            positions = (
                chunk_starts[batch]
                + np.arange(-WINDOW_OVERLAP, 2 * WINDOW_OVERLAP)[:, None]
            )
            text_indices = arrays.find_parent_indices(
                symbols.offsets, chunk_starts[batch]
            )
            in_bounds = (positions >= symbols.offsets[text_indices]) & (
                positions < symbols.offsets[text_indices + 1]
            )
            windows = np.where(
                in_bounds, symbols.data.take(positions, mode="clip"), PADDING_SYMBOL
            )
            marginals, _ = self._expected_counts(self.emissions(windows))
            span_probs = (1 - marginals[:, 0]) * (
                positions < ends[range_indices[batch]]
            )
            np.add.at(
                prob_sums,
                range_indices[batch],
                span_probs[WINDOW_OVERLAP:-WINDOW_OVERLAP].sum(axis=0),
            )
        return prob_sums / (ends - starts)

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute (position, tag, window) scores. ``cache`` collects activations for backprop."""
        weights, (seq_len, batch_size) = self.weights, symbols.shape
        embedded = weights["embedding"].take(symbols, axis=1, mode="wrap")
        inputs = np.zeros(
            (2, _HIDDEN_SIZE + _EMBEDDING_SIZE + 1, batch_size), embedded.dtype
        )
        inputs[:, -1] = 1
        gates = np.empty((2, 4 * _HIDDEN_SIZE, batch_size), embedded.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        hidden = inputs[:, :_HIDDEN_SIZE]
        sigmoid_gates = gates[:, : 3 * _HIDDEN_SIZE]
        cell, buffer = np.zeros((2, *hidden.shape), embedded.dtype)
        scores = np.empty(
            (seq_len, *weights["output"].shape[:2], batch_size), embedded.dtype
        )
        for step in range(seq_len):
            inputs[0, _HIDDEN_SIZE:-1], inputs[1, _HIDDEN_SIZE:-1] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            np.tanh(np.matmul(weights["gates"], inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=buffer)
            np.multiply(output_gate, np.tanh(cell, out=buffer), out=hidden)
            np.matmul(weights["output"], hidden, out=scores[step])
        return scores[:, 0] + scores[::-1, 1]

    def best_paths(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most likely tags by position and window, using Viterbi decoding."""
        # Scores are relative to the path without spans, which therefore scores exactly zero.
        transitions = self.weights["transitions"] - self.weights["transitions"][0, 0]
        scores = emissions - emissions[:, :1]
        for step in range(1, len(scores)):
            scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )
        paths = np.zeros((len(scores), scores.shape[2]), np.uint8)
        tagged_windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
        next_transition = 0
        for step in reversed(range(len(scores) if len(tagged_windows) else 0)):
            paths[step, tagged_windows] = tags = (
                scores[step][:, tagged_windows] + next_transition
            ).argmax(axis=0)
            next_transition = transitions[:, tags]
        return paths

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Weights:
        """Compute the gradient of the windows' mean negative log-likelihood for every weight."""
        weights, cache = self.weights, []
        grad_emissions, grad_transitions = self._crf_gradients(
            self.emissions(symbols, cache), tags
        )
        inputs, gates, prev_cells = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell_tanh = np.tanh(forget_gate * prev_cells + input_gate * candidate)
        grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
        grad_from_scores = weights["output"].mT @ grad_scores
        dhidden_dcell = output_gate * (1 - cell_tanh**2)

        grad_gates = 2 * gates * (1 - gates)
        grad_gates[:, :, 3 * _HIDDEN_SIZE :] = 1 - candidate**2
        grad_gates *= np.concatenate(
            [candidate, prev_cells, cell_tanh, input_gate], axis=2
        )
        grad_inputs = np.empty_like(inputs)
        grad_hidden = 0
        grad_cell = 0
        for step in reversed(range(len(symbols))):
            grad_hidden = grad_hidden + grad_from_scores[step]
            grad_cell = grad_cell + grad_hidden * dhidden_dcell[step]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            np.matmul(weights["gates"].mT, grad_gates[step], out=grad_inputs[step])
            grad_hidden = grad_inputs[step, :, :_HIDDEN_SIZE]
            grad_cell = grad_cell * forget_gate[step]

        grad_embedded = (grad_inputs[:, 0] + grad_inputs[::-1, 1])[
            :, _HIDDEN_SIZE:-1
        ].swapaxes(0, 1)
        grad_by_symbol = [
            np.bincount(symbols.ravel(), row.ravel(), _VOCAB_SIZE)
            for row in grad_embedded
        ]
        return {
            "embedding": np.stack(grad_by_symbol),
            "gates": (grad_gates @ inputs.mT).sum(axis=0),
            "output": (grad_scores @ (output_gate * cell_tanh).mT).sum(axis=0),
            "transitions": grad_transitions,
        }

    def _crf_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute emission and transition gradients as expected minus observed counts."""
        (expected, expected_transitions), batch_size = (
            self._expected_counts(emissions),
            tags.shape[1],
        )
        observed = (tags[:, None] == np.arange(expected.shape[1])[:, None]).astype(
            np.float64
        )
        grad_transitions = expected_transitions - observed[:-1] @ observed[1:].mT
        return ((expected - observed) / batch_size).astype(
            emissions.dtype
        ), grad_transitions.sum(axis=0) / batch_size

    def _expected_counts(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute tag and transition marginals at each position using forward-backward."""
        transitions = np.exp(self.weights["transitions"], dtype=np.float64)
        potentials = np.exp(
            emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
        )
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for step in range(1, len(emissions)):
            forward[step] *= transitions.T @ (
                forward[step - 1] / forward[step - 1].sum(axis=0)
            )
            suffix_scores = potentials[-step] * backward[-step]
            backward[~step] = transitions @ (suffix_scores / suffix_scores.sum(axis=0))
        marginals = forward * backward
        marginals /= marginals.sum(axis=1, keepdims=True)
        suffix_scores = (potentials * backward)[1:]
        prefix_scores = forward[:-1] / (
            forward[:-1] * (transitions @ suffix_scores)
        ).sum(axis=1, keepdims=True)
        return marginals, transitions * (prefix_scores @ suffix_scores.mT)
