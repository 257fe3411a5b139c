"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    isin_sorted,
    expand_run_lengths,
)
from arpent.llm.tasks import iter_slices
from arpent.llm.words import Words

# Feature hashing fixes the model size at 2**17 weights per label, regardless of the amount of training data.
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3
_FEATURE_SLICE_BYTES = 64 * 1024

_ITERATIONS = 25
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.6
_REGULARIZATION = 1.0


class WordCRF:
    """Predicts label probabilities for each word in a sequence from its spelling and the neighbouring labels."""

    def __init__(self, lexicons: Sequence[np.ndarray]):
        """Create an untrained model. Each label has one lexicon: the sorted hashes of its frequent words."""
        self.lexicons = lexicons
        self.weights = np.zeros((len(lexicons), 1 << _FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(lexicons), len(lexicons)), np.float32)

    @classmethod
    def fit(
        cls,
        vocab: pa.Array,
        word_ids: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
    ) -> "WordCRF":
        """Train a model by maximising the regularised likelihood of the zero-based labels with AdaGrad.

        `word_ids` holds the concatenated sequences as indices into `vocab`, and `lengths` holds the sequence lengths.
        """
        n_labels = labels.max() + 1
        observed_counts = _sum_by_group(
            word_ids, np.eye(n_labels, dtype=np.float32)[labels], len(vocab)
        )
        hashes = Words(vocab).hashes()
        model = cls(
            [
                np.sort(hashes[counts >= _MIN_LEXICON_COUNT])
                for counts in observed_counts
            ]
        )

        non_initial = np.flatnonzero(expand_run_lengths(lengths)[1])
        observed_trans = np.bincount(
            labels[non_initial - 1] * n_labels + labels[non_initial],
            minlength=n_labels**2,
        ).reshape(n_labels, -1)
        vocab_ids, feature_ids = model._features(vocab)
        grad_sq_sums = [
            np.full_like(model.weights, 1e-6),
            np.full_like(model.transitions, 1e-6),
        ]
        for _ in range(_ITERATIONS):
            potentials = model._potentials(vocab_ids, feature_ids, len(vocab))
            marginals, expected_trans = forward_backward(
                potentials[word_ids], lengths, model.transitions
            )
            residuals = observed_counts - _sum_by_group(word_ids, marginals, len(vocab))
            gradient = np.array(
                [
                    np.bincount(feature_ids, residual[vocab_ids], 1 << _FEATURE_BITS)
                    for residual in residuals
                ]
            )
            _apply_adagrad_step(
                model.weights, gradient, grad_sq_sums[0], _LEARNING_RATE
            )
            _apply_adagrad_step(
                model.transitions,
                observed_trans - expected_trans,
                grad_sq_sums[1],
                _TRANSITION_LEARNING_RATE,
            )
        return model

    def marginals(
        self, vocab: pa.Array, word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a row of label probabilities per word, scoring each `vocab` entry once. See `fit` for the arguments."""
        potentials = [
            self._potentials(*self._features(batch), len(batch))
            for batch in iter_slices(vocab, _FEATURE_SLICE_BYTES)
        ]
        return forward_backward(
            np.concatenate(potentials).take(word_ids, 0), lengths, self.transitions
        )[0]

    def _potentials(
        self, vocab_ids: np.ndarray, feature_ids: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(vocab_ids, weights[feature_ids], vocab_size)
                for weights in self.weights
            ],
            np.float32,
        )
        return np.ascontiguousarray(np.exp(scores - scores.max(0)).T)

    def _features(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paired vocabulary and feature ids for character n-grams, affixes, whole words and lexicon membership."""
        delimited = "".join(
            f"^{word}$" for word in vocab.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(
            (delimited + " " * _MAX_AFFIX_LENGTH).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(vocab).to_numpy() + 2
        vocab_ids, offsets = expand_run_lengths(lengths)
        remaining = lengths[vocab_ids] - offsets

        hashes = Words(vocab).hashes()
        features = [(np.arange(len(vocab)), hashes)]
        ngram_hashes = np.zeros(len(vocab_ids), np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 2):
            ngram_hashes = (
                ngram_hashes + code_points[n - 1 : n - 1 + len(vocab_ids)]
            ) * GOLDEN_GAMMA
            in_bounds = remaining >= n
            selected = np.flatnonzero(
                in_bounds
                if n <= _MAX_NGRAM_LENGTH
                else in_bounds & ((offsets == 0) | (remaining == n))
            )
            features.append((vocab_ids[selected], ngram_hashes[selected]))
        for label, lexicon in enumerate(self.lexicons):
            matched_ids = np.flatnonzero(isin_sorted(hashes, lexicon))
            features.append(
                (
                    matched_ids,
                    ~np.full(len(matched_ids), label, np.uint64) * GOLDEN_GAMMA,
                )
            )
        feature_vocab_ids, feature_hashes = map(np.concatenate, zip(*features))
        return feature_vocab_ids, (feature_hashes >> (64 - _FEATURE_BITS)).view(
            np.int64
        )


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute per-position label marginals and expected transition counts for a batch of sequences.

    `potentials` has one row per position of the concatenated sequences. All sequences are processed together,
    packed longest first so that those still active at each time step form a contiguous block of rows.
    """
    sequence_ids, steps = expand_run_lengths(lengths)
    batch_sizes = np.bincount(steps)
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = (
        step_offsets[steps] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    emissions = np.empty_like(potentials)
    emissions[packed_indices] = potentials

    trans_potentials = np.exp(transitions)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    step_slices = [
        (slice(prev_start, prev_start + size), slice(start, start + size))
        for prev_start, start, size in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ ones)

    forward = normalize(emissions)
    backward = np.ones_like(emissions)
    expected = np.zeros_like(trans_potentials)
    for prev, curr in step_slices:
        forward[curr] = normalize(forward[prev] @ trans_potentials * emissions[curr])
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        unscaled_backward = weighted_backward @ trans_potentials.T
        scale = (unscaled_backward * forward[prev]) @ ones
        backward[prev] = unscaled_backward / scale
        expected += forward[prev].T @ (weighted_backward / scale)
    return (forward * backward).take(packed_indices, 0), expected * trans_potentials


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum each column of `values` by group, returning an array of shape (n_columns, n_groups)."""
    return np.array([np.bincount(group_ids, column, n_groups) for column in values.T])


def _apply_adagrad_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    grad_sq_sum: np.ndarray,
    learning_rate: float,
) -> None:
    gradient = gradient - _REGULARIZATION * weights
    grad_sq_sum += gradient**2
    weights += learning_rate * gradient / np.sqrt(grad_sq_sum)
