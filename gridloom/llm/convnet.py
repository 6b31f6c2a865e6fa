"""A small convolutional network over raw bytes, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over each chunk's byte embeddings
and max-pooled. A hidden layer detects which filters are active or inactive (most are inactive on a repeated
word). The resulting logits are averaged over all chunks to give one probability per text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_SIZE = 80
_STRIDE = 72
_FILTER_WIDTH = 4
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 24

# This byte never occurs in UTF-8, so it is safe padding for texts shorter than a chunk.
_PAD = 0xFF

_LETTERS = string.ascii_lowercase.encode()

_CHUNKS_PER_BATCH = 128

_BATCH_TEXTS, _BATCH_CHUNKS = 48, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.01

# The fraction of positive examples truncated in training, so that short text is not mistaken for repetitive text.
_TRUNCATION_RATE = 0.15


class ByteConvNet(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks_by_text = [chunks_of(text) for text in texts]
        counts = np.array([len(text_chunks) for text_chunks in chunks_by_text])
        chunks = np.concatenate(chunks_by_text)
        batch_starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        logits = np.concatenate(
            [
                self._forward(chunks[start : start + _CHUNKS_PER_BATCH])[-1]
                for start in batch_starts
            ]
        )
        return _sigmoid(
            np.add.reduceat(logits.astype(np.float64), np.cumsum(counts) - counts)
            / counts
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean log loss gradient for each weight. ``chunks`` has shape (texts, chunks per text, bytes)."""
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_SIZE)
        windows, feature_maps, pooled, hidden, logits = self._forward(chunks)
        errors = (
            _sigmoid(logits.reshape(n_texts, chunks_per_text).mean(axis=1)) - labels
        )
        d_logits = (np.repeat(errors, chunks_per_text) / len(chunks)).astype(
            logits.dtype
        )
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T * (pooled > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(
            d_feature_maps, feature_maps.argmax(axis=0)[None], d_pooled[None], axis=0
        )
        d_windows = (d_feature_maps @ self.filters.T).reshape(-1, _EMBEDDING)
        byte_ids = _extract_byte_windows(chunks).ravel()
        d_embedding = np.stack(
            [np.bincount(byte_ids, column, 256) for column in d_windows.T], axis=1
        )
        return [
            d_embedding,
            (windows.swapaxes(1, 2) @ d_feature_maps).sum(axis=0),
            d_pooled.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]

    def _forward(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = self.embedding.take(_extract_byte_windows(chunks), axis=0).reshape(
            -1, len(chunks), len(self.filters)
        )
        feature_maps = windows @ self.filters
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            windows,
            feature_maps,
            pooled,
            hidden,
            hidden @ self.output + self.output_bias,
        )


def chunks_of(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks covering every filter window. The last chunk aligns with the text's end."""
    data = np.frombuffer(text.ljust(CHUNK_SIZE, bytes([_PAD])), np.uint8)
    last_start = len(data) - CHUNK_SIZE
    return sliding_window_view(data, CHUNK_SIZE)[
        np.minimum(np.arange(0, last_start + _STRIDE, _STRIDE), last_start)
    ]


def fit(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    steps: int,
    seed: int,
    permutation_rate: float = 0.0,
) -> ByteConvNet:
    """Train with Adam on each example's chunks. If a class is missing, the model predicts the smoothed label mean.

    Batches are class-balanced so that the minority class is learned too. A probability of 0.5 therefore
    means equal evidence, regardless of the class distribution. As data augmentation, the letters a to z
    are randomly permuted in a fraction ``permutation_rate`` of the sampled texts.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    class_indices = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.output[:] = 0
        model.output_bias[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    first_moments = [np.zeros_like(weight) for weight in model]
    second_moments = [np.zeros_like(weight) for weight in model]
    for step in range(1, steps + 1):
        learning_rate = _LEARNING_RATE * min(1.0, 2 - 2 * (step - 1) / steps)
        gradients = model.gradients(
            *_sample_batch(examples, class_indices, permutation_rate, rng)
        )
        for weight, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    return model


def _init_model(rng: np.random.Generator) -> ByteConvNet:
    def init_layer(input_dim: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, input_dim**-0.5, (input_dim, *output_dims))

    weights = (
        rng.normal(0, 0.5, (256, _EMBEDDING)),
        init_layer(_FILTER_WIDTH * _EMBEDDING, _FILTERS),
        np.zeros(_FILTERS),
        init_layer(_FILTERS, _HIDDEN),
        np.zeros(_HIDDEN),
        init_layer(_HIDDEN),
        np.zeros(1),
    )
    return ByteConvNet(*(weight.astype(np.float32) for weight in weights))


def _sample_batch(
    examples: Sequence[np.ndarray],
    class_indices: list[np.ndarray],
    permutation_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.arange(_BATCH_TEXTS) % 2
    chunks = np.empty((_BATCH_TEXTS, _BATCH_CHUNKS, CHUNK_SIZE), np.uint8)
    for text_chunks, label in zip(chunks, labels):
        example = examples[rng.choice(class_indices[label])]
        # Sample one chunk from each of _BATCH_CHUNKS equal segments of the text.
        text_chunks[:] = example[
            (
                (np.arange(_BATCH_CHUNKS) + rng.random()) * len(example) / _BATCH_CHUNKS
            ).astype(int)
        ]
        if label and rng.random() < _TRUNCATION_RATE:
            text_chunks[:, rng.integers(1, CHUNK_SIZE) :] = _PAD
        if rng.random() < permutation_rate:
            permuted_letters = rng.permutation(
                np.frombuffer(_LETTERS, np.uint8)
            ).tobytes()
            translation_table = bytes.maketrans(
                _LETTERS + _LETTERS.upper(), permuted_letters + permuted_letters.upper()
            )
            text_chunks[:] = np.frombuffer(translation_table, np.uint8)[text_chunks]
    return chunks, labels


def _extract_byte_windows(chunks: np.ndarray) -> np.ndarray:
    """Return the filter windows with shape (position, chunk, byte), so that pooling operates on whole rows."""
    return sliding_window_view(chunks.T, _FILTER_WIDTH, axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
