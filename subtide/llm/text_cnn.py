"""A small convolutional text classifier in NumPy.

The model uses hash embeddings: each word's embedding is the sum of a few table rows selected by
hashing, so no vocabulary is needed and full collisions are very rare. Convolutional filters of
several widths are applied to the embeddings, followed by max pooling and a logistic output unit.
"""

import io
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from subtide.llm.words import run_starts, mix64

TABLE_BITS = 19
HASHES = 3
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_WIDTH = max(WIDTHS)
_NUM_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
# All filters share one matrix padded to the maximum width; this mask zeroes the padding weights.
_KERNEL_MASK = (
    np.arange(_MAX_WIDTH * DIMENSIONS)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)
_WORDS_PER_BATCH = 16_384
_EPOCHS, _MAX_STEPS, _RATE = 30, 30_000, 0.05


class TextCnn(NamedTuple):
    """Model weights (16 MiB regardless of training data). Texts are arrays of 32-bit hashes."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCnn":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize to ``.npz`` bytes, which compress well because most embedding rows are zero."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self._asdict())
        return buffer.getvalue()

    def score(self, words: np.ndarray) -> float:
        """Return a score from 0 to 1. A text with no words is scored by the output bias alone."""
        return self._probability(self._pool(words)[0])

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start index of its window."""
        pooled = np.zeros(_NUM_FILTERS, np.float32)
        max_indices = np.zeros(_NUM_FILTERS, np.int64)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            count = min(_WORDS_PER_BATCH, len(words) - start)
            chunk = words[start : start + count + _MAX_WIDTH - 1]
            embeddings = np.zeros((count + _MAX_WIDTH - 1, DIMENSIONS), np.float32)
            embeddings[: len(chunk)] = self.table.take(
                _embedding_indices(chunk), axis=0
            ).sum(axis=0)
            windows = np.hstack([embeddings[i : i + count] for i in range(_MAX_WIDTH)])
            feature_maps = self.filters @ windows.T
            chunk_argmax = feature_maps.argmax(axis=1)
            chunk_max = (
                feature_maps[np.arange(_NUM_FILTERS), chunk_argmax] + self.filter_bias
            )
            max_indices = np.where(
                chunk_max > pooled, start + chunk_argmax, max_indices
            )
            pooled = np.maximum(pooled, chunk_max)
        return pooled, max_indices

    def _probability(self, pooled: np.ndarray) -> float:
        return (
            float(1 + np.tanh(float(pooled @ self.output + self.output_bias[0]) / 2))
            / 2
        )

    def _learn(self, words: np.ndarray, label: int, learning_rate: float) -> None:
        """Apply one in-place gradient descent step on the log loss of a single text."""
        pooled, max_indices = self._pool(words)
        output_delta = learning_rate * (label - self._probability(pooled))
        self.output_bias[0] += output_delta
        if not pooled.any():
            return
        # Max pooling backpropagates the gradient to only one window per filter.
        positions = (max_indices[:, None] + np.arange(_MAX_WIDTH)).ravel()
        in_bounds = (positions < len(words))[:, None]
        rows = _embedding_indices(words.take(positions, mode="clip"))
        windows = (self.table[rows].sum(axis=0) * in_bounds).reshape(_NUM_FILTERS, -1)
        conv_delta = output_delta * self.output * (pooled > 0)
        embedding_delta = (conv_delta[:, None] * self.filters).reshape(
            -1, DIMENSIONS
        ) * in_bounds
        np.add.at(
            self.table, rows, (embedding_delta / HASHES**2).astype(np.float32)[None]
        )
        self.filters[:] += conv_delta[:, None] * windows * _KERNEL_MASK
        self.filter_bias[:] += conv_delta
        self.output[:] += output_delta * pooled


def train(texts: Sequence[np.ndarray], labels: Sequence[int], seed: int = 0) -> TextCnn:
    """Fit by stochastic gradient descent. Without positive examples, all scores stay low."""
    rng = np.random.default_rng(seed)
    model = _init_model(texts, labels, rng)
    num_steps = min(_EPOCHS * len(texts), _MAX_STEPS)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(_EPOCHS)])[
        :num_steps
    ]
    for step, text_index in enumerate(order):
        model._learn(
            texts[text_index], labels[text_index], _RATE * (1 - step / num_steps)
        )
    return model


def _init_model(
    texts: Sequence[np.ndarray], labels: Sequence[int], rng: np.random.Generator
) -> TextCnn:
    """Initialize half of the filters to detect high ``_word_attributions``, and the rest randomly.

    A rare word with a random embedding would seldom be selected by max pooling, so it would get few
    updates. Only common words get random embeddings, from which the random filters learn phrases.
    """
    table = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
    vocabulary, doc_freq = np.unique(
        np.concatenate([np.zeros(0, np.uint32), *map(np.unique, texts)]),
        return_counts=True,
    )
    common_rows = _embedding_indices(vocabulary[doc_freq > len(texts) / 5])
    table[common_rows, 1:] = rng.normal(0, 0.1, (*common_rows.shape, DIMENSIONS - 1))
    words, attributions = _word_attributions(texts, labels, vocabulary, doc_freq)
    for rows in _embedding_indices(words):
        np.add.at(table[:, 0], rows, np.tanh(10 * attributions).round(2) / HASHES)
    uses_attribution = np.arange(_NUM_FILTERS) % 2 == 0
    filters = rng.normal(0, 0.1, _KERNEL_MASK.shape) * _KERNEL_MASK
    filters[:, 0] += uses_attribution
    bias = -rng.uniform(0.3, 0.7, _NUM_FILTERS) * uses_attribution
    output = np.where(uses_attribution, 1, rng.normal(0, 0.3, _NUM_FILTERS))
    return TextCnn(
        table, *(np.array(w, np.float32) for w in (filters, bias, output, [-3]))
    )


def _word_attributions(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    vocabulary: np.ndarray,
    doc_freq: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words in positive texts and each word's estimated contribution to the label.

    Each iteration distributes a positive text's label across its words in proportion to their
    current attributions. This down-weights words that only co-occur with stronger predictors.
    """
    positives = [
        np.unique(text) for text, label in zip(texts, labels) if label and len(text)
    ]
    if not positives:
        return np.zeros(0, np.uint32), np.zeros(0)
    words, word_ids = np.unique(np.concatenate(positives), return_inverse=True)
    text_ids = np.repeat(np.arange(len(positives)), [len(text) for text in positives])
    # Near-duplicates share even their rare words. Use those frequencies to count each group once.
    positive_freqs = np.split(np.bincount(word_ids)[word_ids], run_starts(text_ids)[1:])
    weights = (
        1 / np.array([np.quantile(freqs, 0.1) for freqs in positive_freqs])[text_ids]
    )
    # Smoothing grows with corpus size, since more words appear in a few positive texts by chance.
    smoothing = 2 + len(texts) / 3_000
    doc_freq = doc_freq[vocabulary.searchsorted(words)] - np.bincount(
        word_ids, 1 - weights
    )
    doc_freq += smoothing
    attributions = np.bincount(word_ids, weights) / doc_freq
    for _ in range(12):
        shares = (
            attributions[word_ids]
            / np.bincount(text_ids, attributions[word_ids])[text_ids]
        )
        attributions = np.bincount(word_ids, weights * shares) / doc_freq
    return words, attributions


def _embedding_indices(words: np.ndarray) -> np.ndarray:
    """Return ``HASHES`` embedding table row indices for each word."""
    shifts = np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(TABLE_BITS)
    return (mix64(words.astype(np.uint64)) >> shifts).view(np.int64) & (
        (1 << TABLE_BITS) - 1
    )
