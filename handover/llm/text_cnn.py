"""A convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of the word's hash embeddings. Filters of several widths are convolved
over the vectors, k-max pooling keeps each filter's top activations over the whole text
(Kalchbrenner et al., 2014), and a logistic output layer scores the pooled features. Plain max
pooling could not distinguish a text with one false-positive word from one that is full of abuse.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from handover.llm.arrays import lengths_to_offsets, concat_ranges, run_boundaries
from handover.llm.hashed_words import HashedWords, hash_words

_WINDOWS_AT_ONCE = 1 << 12
_ACTIVATION_TOLERANCE = 1e-9
_BATCH_SIZE = 32
_LONG_TEXT_WORDS = 2048
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
_WORD_DROPOUT = 0.05
_WILSON_Z_SCORE = 3.0


@dataclass
class TextCnn:
    """A trained text CNN classifier.

    Only the hash buckets in the sorted `buckets` array have an embedding; all others map to row 0
    of `embeddings`, the zero vector. `filters[i]` applies to the i-th word of a window, and is zero
    in the columns of filters too narrow to cover that word. `weights` has one row per filter and
    one column per pooled activation.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text, treating null as empty."""
        if not len(texts):
            return np.empty(0)
        hashed, width, (num_filters, ranks) = (
            hash_words(texts),
            len(self.filters),
            self.weights.shape,
        )
        vectors = self.word_vectors(self.embedding_rows(hashed.hashes))
        words, bounds = _pad_texts(hashed, np.arange(len(texts)), width)
        chunk_maxima, segment_ids = [], []
        for offset in range(0, len(words) - width + 1, _WINDOWS_AT_ONCE):
            chunk = words[offset : offset + _WINDOWS_AT_ONCE + width - 1]
            activations = self.convolve(vectors.take(chunk, axis=0))
            low, high = np.searchsorted(
                bounds, [offset, offset + activations.shape[1] - 1], "right"
            )
            starts = np.maximum(bounds[low - 1 : high] - offset, 0)
            chunk_maxima.append(
                _k_max_pool(activations, starts, ranks)
                .swapaxes(0, 1)
                .reshape(num_filters, -1)
            )
            segment_ids.append(np.arange(low - 1, high))
        maxima = _k_max_pool(
            np.hstack(chunk_maxima),
            run_boundaries(np.hstack(segment_ids))[:-1] * ranks,
            ranks,
        )
        # Round off floating-point noise, which depends on a text's position in its batch.
        return self.classify(maxima[::2])[1].round(10)

    def embedding_rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's embedding indices, plus a final row for padding (word -1)."""
        rows = np.zeros((len(hashes) + 1, hashes.shape[1]), np.int32)
        valid_hashes = hashes[hashes >= 0]
        positions = np.searchsorted(self.buckets, valid_hashes, "right")
        rows[:-1][hashes >= 0] = positions * (
            np.append(-1, self.buckets)[positions] == valid_hashes
        )
        return rows

    def word_vectors(self, rows: np.ndarray) -> np.ndarray:
        """Sum the embeddings indexed by each row."""
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the activation of each filter (rows) on each sliding window (columns)."""
        width, _, num_filters = self.filters.shape
        windows = np.hstack(
            [vectors[i : len(vectors) - width + 1 + i] for i in range(width)]
        )
        return self.filters.reshape(-1, num_filters).T @ windows.T

    def classify(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's pooled activations after ReLU, and its predicted probability."""
        hidden = np.maximum(maxima + self.filter_bias[:, None], 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (np.tensordot(hidden, self.weights) + self.bias) / 2
        )


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    maxima_per_filter: int = 3,
    embedding_dim: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> TextCnn:
    """Train a classifier on texts with 0/1 labels, using minibatch gradient descent on log loss.

    Only hashes that occur in at least two texts get an embedding. Max pooling propagates gradients
    to few words, so the first embedding dimension is initialised with a count-based score for
    label 1, and the filters with positive weights on that dimension. Very long texts are sampled
    less often, but never truncated, so that they don't dominate training time. Unless both labels
    occur, the model predicts the smoothed label mean for every text.
    """
    rng = np.random.default_rng(seed)
    hashed = hash_words(texts)
    buckets, feature_scores = _score_hash_features(hashed, labels)
    num_filters = len(widths) * filters_per_width
    width_mask = (
        np.arange(max(widths))[:, None] < np.repeat(widths, filters_per_width)
    )[:, None]
    embeddings = np.zeros((len(buckets) + 1, embedding_dim))
    embeddings[1:] = rng.normal(0, 0.005, (len(buckets), embedding_dim))
    embeddings[1:, 0] = feature_scores
    filters = rng.normal(0, 0.3, (max(widths), embedding_dim, num_filters))
    filters[:, 0] = rng.uniform(0.5, 1.5, (max(widths), num_filters))
    prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)
    filter_bias = rng.uniform(-1, 0.1, num_filters)
    weights = np.zeros((num_filters, maxima_per_filter))
    model = TextCnn(
        buckets,
        embeddings,
        filters * width_mask,
        filter_bias,
        weights,
        np.log([prior_odds]),
    )
    if not 0 < labels.sum() < len(labels):
        return model

    rows = model.embedding_rows(hashed.hashes)
    optimiser = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
    sample_weights = 1 / np.maximum(np.diff(hashed.offsets), _LONG_TEXT_WORDS)
    for step in range(steps):
        batch_indices = rng.choice(
            len(labels), _BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        words, bounds = _pad_texts(hashed, batch_indices, max(widths))
        words[rng.random(len(words)) < _WORD_DROPOUT] = -1
        dense_grads, sparse_rows, sparse_grads = _compute_gradients(
            model, rows.take(words, axis=0), bounds, labels[batch_indices]
        )
        dense_grads[0] *= width_mask
        lr_scale = min(1, 2 - 2 * step / steps)
        optimiser.step(dense_grads, lr_scale * _DENSE_LEARNING_RATE)
        np.subtract.at(
            embeddings, sparse_rows, lr_scale * _EMBEDDING_LEARNING_RATE * sparse_grads
        )
    return model


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) with weight decay. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            gradient = gradient + _WEIGHT_DECAY * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _compute_gradients(
    model: TextCnn, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate mean log loss; return dense gradients, embedding rows and their gradients."""
    vectors = model.word_vectors(rows)
    activations = model.convolve(vectors)
    maxima = _k_max_pool(activations, bounds, model.weights.shape[1])[::2]
    max_indices = [
        start
        + (activations[:, None, start:end] == text_maxima[..., None]).argmax(axis=-1)
        for (start, end), text_maxima in zip(bounds.reshape(-1, 2), maxima, strict=True)
    ]
    hidden, scores = model.classify(maxima)
    grad_logits = (scores - labels) / len(labels)
    grad_maxima = grad_logits[:, None, None] * model.weights * (hidden > 0)
    positions = np.array(max_indices)[..., None] + np.arange(len(model.filters))
    grad_filters = np.einsum("tfr,tfrwd->wdf", grad_maxima, vectors[positions])
    grad_words = np.einsum("tfr,wdf->tfrwd", grad_maxima, model.filters)
    grad_weights = np.tensordot(grad_logits, hidden, axes=1)
    dense_grads = [
        grad_filters,
        grad_maxima.sum(axis=(0, 2)),
        grad_weights,
        grad_logits.sum(keepdims=True),
    ]
    active_indices = np.nonzero(rows[positions] * (hidden > 0)[..., None, None])
    return dense_grads, rows[positions][active_indices], grad_words[active_indices[:-1]]


def _k_max_pool(activations: np.ndarray, starts: np.ndarray, ranks: int) -> np.ndarray:
    """Return the top activations by column segment, filter and rank, padded with -inf.

    Equal activations count once, so repeating a line in a text does not increase its weight.
    """
    lengths = np.diff(starts, append=activations.shape[1])
    maxima = [np.maximum.reduceat(activations, starts, axis=1)]
    while len(maxima) < ranks:
        is_lower = activations < np.repeat(
            maxima[-1] - _ACTIVATION_TOLERANCE, lengths, axis=1
        )
        maxima.append(
            np.maximum.reduceat(
                np.where(is_lower, activations, -np.inf), starts, axis=1
            )
        )
    return np.array(maxima).T


def _pad_texts(
    hashed: HashedWords, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad and concatenate the selected texts; return the words and each text's window bounds."""
    starts = hashed.offsets[text_indices]
    lengths = hashed.offsets[text_indices + 1] - starts
    padded_offsets = lengths_to_offsets(lengths + 2 * width)
    words = np.full(padded_offsets[-1], -1, np.int32)
    words[concat_ranges(padded_offsets[:-1] + width, lengths)] = hashed.words[
        concat_ranges(starts, lengths)
    ]
    return (
        words,
        np.column_stack([padded_offsets[:-1], padded_offsets[1:] - width]).ravel(),
    )


def _score_hash_features(
    hashed: HashedWords, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in at least two texts, each with a 0-1 score of association with label 1.

    The score measures how far the Wilson lower bound of its positive rate exceeds the base rate.
    """
    hashes_per_text = [
        np.unique(hashed.hashes[hashed.words[start:end]])
        for start, end in pairwise(hashed.offsets)
    ]
    all_hashes = np.concatenate([np.empty(0, np.int32), *hashes_per_text])
    hash_labels = np.repeat(
        labels, np.array([len(hashes) for hashes in hashes_per_text], int)
    )
    buckets, text_counts = np.unique(all_hashes, return_counts=True)
    positive_indices = np.searchsorted(buckets, all_hashes[hash_labels == 1])
    positives = np.bincount(positive_indices, minlength=len(buckets))
    base_rate = (positives.sum() + 1) / (len(all_hashes) + 2)
    z_squared = _WILSON_Z_SCORE**2
    margin = np.sqrt(
        z_squared * positives * (text_counts - positives) / text_counts
        + z_squared**2 / 4
    )
    lower_bound = (positives + z_squared / 2 - margin) / (text_counts + z_squared)
    keep_mask = (text_counts > 1) & (buckets >= 0)
    return buckets[keep_mask], np.maximum(lower_bound[keep_mask] - base_rate, 0) / (
        1 - base_rate
    )
