"""A one-layer convolutional text classifier in NumPy, based on Kim (2014), with hashed embeddings.

A word vector is the sum of several embedding rows, selected by hashing the word and its four- to eight-byte prefixes.
No vocabulary is needed, inflected forms share weights, and a single hash collision does not make two words identical.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from martspark.llm.batches import lengths_to_offsets, concat_ranges
from martspark.llm.words import hash_words, mix64

STEM_BYTES = (4, 5, 6, 7, 8)
ROWS_PER_WORD = 1 + len(STEM_BYTES)
_PADDING_ROW = 0
_POSITIONS_PER_BATCH = 8192


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters. The embeddings take ``24 * dimensions * 2**hash_bits`` bytes.

    K-max pooling keeps each filter's top ``maxima`` activations, to distinguish a chance match from repeated abuse.
    """

    hash_bits: int = 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.5
    word_dropout: float = 0.1
    seed: int = 0


def compute_embedding_indices(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of every word and the word offsets of each text. Texts must be non-null."""
    words = hash_words(texts)
    stems = [
        mix64(words.heads & np.uint64((1 << 8 * length) - 1)) for length in STEM_BYTES
    ]
    indices = np.column_stack(
        [
            (hashes >> (64 - hash_bits)).astype(np.int32)
            for hashes in (words.hashes, *stems)
        ]
    )
    return (
        indices + (np.arange(ROWS_PER_WORD, dtype=np.int32) << hash_bits) + 1,
        words.offsets,
    )


@dataclass
class ConvNet:
    """Text CNN with embeddings, filters of several widths, global k-max pooling and a logistic output."""

    design: ConvNetConfig
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        indices, offsets = self._padded(
            *compute_embedding_indices(texts, self.design.hash_bits)
        )
        return self._probability(self._pool(indices, offsets)[0])

    def gradients(
        self, indices: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the dense gradients, active embedding indices and embedding gradients for the mean log loss.

        Gradients propagate only through the windows selected by pooling.
        """
        indices, offsets = self._padded(indices, offsets)
        pooled, top_positions = self._pool(indices, offsets)
        grad_logits = ((self._probability(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        grad_pooled = grad_logits[:, None, None] * self.output * (pooled > 0)

        top_indices = indices[
            top_positions[..., None] + np.arange(self.filters.shape[1])
        ]
        grad_filters = np.einsum(
            "tfm,tfmwd->fwd", grad_pooled, self._vectors(top_indices)
        ) * _filter_masks(self.design)
        grad_words = grad_pooled[..., None, None] * self.filters[:, None]
        has_grad = (top_indices[..., 0] != _PADDING_ROW) & grad_words.any(axis=-1)
        grad_output = np.einsum("t,tfm->fm", grad_logits, pooled)
        dense_grads = [
            grad_filters,
            grad_pooled.sum(axis=(0, 2)),
            grad_output,
            grad_logits.sum(keepdims=True),
        ]
        return (
            dense_grads,
            top_indices[has_grad].ravel(),
            np.repeat(grad_words[has_grad], ROWS_PER_WORD, axis=0),
        )

    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _padded(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text at both ends, so all words appear in equally many windows and every text has at least one."""
        lengths = np.diff(offsets)
        padding = self.filters.shape[1] - 1
        padded_offsets = lengths_to_offsets(lengths + 2 * padding + 1)
        padded = np.full((padded_offsets[-1], ROWS_PER_WORD), _PADDING_ROW, np.int32)
        padded[concat_ranges(padded_offsets[:-1] + padding, lengths)] = indices
        return padded, padded_offsets

    def _vectors(self, indices: np.ndarray) -> np.ndarray:
        """Sum each word's embedding rows in float32, even if the table is stored as float16 to save memory."""
        parts = (
            self.embeddings.take(indices[..., part], axis=0)
            for part in range(ROWS_PER_WORD)
        )
        return sum(part.astype(np.float32, copy=False) for part in parts)

    def _pool(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ReLU activations and their positions per text and filter, computed in fixed-size chunks."""
        num_filters, width, _ = self.filters.shape
        top_values = np.full(
            (len(offsets) - 1, num_filters, self.design.maxima), -np.inf, np.float32
        )
        top_positions = np.zeros(top_values.shape, np.int64)
        for start in range(0, len(indices) - width + 1, _POSITIONS_PER_BATCH):
            vectors = self._vectors(
                indices[start : start + _POSITIONS_PER_BATCH + width - 1]
            )
            windows = sliding_window_view(vectors.ravel(), self.filters[0].size)[
                :: self.design.dimensions
            ]
            activations = (
                self.filters.reshape(num_filters, -1) @ np.ascontiguousarray(windows).T
            )

            text_ids = np.arange(
                *np.searchsorted(offsets, [start, start + len(windows) - 1], "right")
                - [1, 0]
            )
            bounds = (
                np.column_stack((offsets[text_ids], offsets[text_ids + 1] - width + 1))
                - start
            )
            values, positions = _k_max_pool(
                activations, np.maximum(bounds, 0), self.design.maxima
            )
            values = np.dstack((top_values[text_ids], values))
            positions = np.dstack((top_positions[text_ids], positions + start))
            top_k = np.argsort(-values, axis=2)[:, :, : self.design.maxima]
            top_values[text_ids], top_positions[text_ids] = np.take_along_axis(
                values, top_k, 2
            ), np.take_along_axis(positions, top_k, 2)
        return np.maximum(top_values + self.filter_bias[:, None], 0), top_positions

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self.output).sum(
            axis=(1, 2)
        ) + self.output_bias
        return np.exp(-np.logaddexp(0, -logits))


def train(
    texts: pa.Array, labels: np.ndarray, base_rate: float, config: ConvNetConfig
) -> ConvNet:
    """Train a model on full-length, non-null texts, using Adam and sparse embedding updates.

    Batches are class-balanced; the output bias is then calibrated to ``base_rate``, the prior probability of
    label 1 in the population. If either class has no examples, every text scores ``base_rate``.
    """
    rng = np.random.default_rng(config.seed)
    model = _init_network(config, rng)
    ids_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, ids_by_label)):
        model.embeddings[:, 0] = _log_count_ratios(texts, labels, config.hash_bits)
        optimizer = _Adam(model.dense_weights())
        for step in range(config.steps):
            batch = np.concatenate(
                [
                    rng.choice(text_ids, config.batch_size // 2)
                    for text_ids in ids_by_label
                ]
            )
            indices, offsets = compute_embedding_indices(
                texts.take(batch), config.hash_bits
            )
            indices[rng.random(len(indices)) < config.word_dropout] = _PADDING_ROW
            dense_grads, active_indices, embedding_grads = model.gradients(
                indices, offsets, labels[batch]
            )
            lr_scale = min(1.0, 2 * (1 - step / config.steps))
            optimizer.step(dense_grads, lr_scale * config.learning_rate)
            np.subtract.at(
                model.embeddings,
                active_indices,
                lr_scale * config.embedding_rate * embedding_grads,
            )
    else:
        model.output[:] = 0
    model.output_bias += np.log(base_rate / (1 - base_rate))
    return model


def _k_max_pool(
    activations: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` values and their positions per column range. Modifies ``activations`` in place."""
    values = np.full((len(bounds), len(activations), k), -np.inf, np.float32)
    positions = np.zeros(values.shape, np.int64)
    filter_ids = np.arange(len(activations))
    for text_id, (start, stop) in enumerate(bounds.tolist()):
        for rank in range(min(k, stop - start)):
            max_positions = positions[text_id, :, rank] = (
                activations[:, start:stop].argmax(axis=1) + start
            )
            values[text_id, :, rank] = activations[filter_ids, max_positions]
            activations[filter_ids, max_positions] = -np.inf
    return values, positions


def _filter_masks(config: ConvNetConfig) -> np.ndarray:
    """Return a mask of the positions each filter covers within the widest window."""
    widths = np.repeat(config.widths, config.filters_per_width)
    return (np.arange(max(config.widths)) < widths[:, None])[:, :, None]


def _init_network(config: ConvNetConfig, rng: np.random.Generator) -> ConvNet:
    """Initialize embeddings to zero and each filter to average the first dimension over its window, plus noise."""
    masks = _filter_masks(config)
    filters = 0.2 * rng.standard_normal((*masks.shape[:2], config.dimensions))
    filters[:, :, :1] += 1 / masks.sum(axis=1, keepdims=True)
    return ConvNet(
        config,
        embeddings=np.zeros(
            ((ROWS_PER_WORD << config.hash_bits) + 1, config.dimensions), np.float32
        ),
        filters=(filters * masks).astype(np.float32),
        filter_bias=-rng.random(len(masks), np.float32),
        output=np.full(
            (len(masks), config.maxima), 1 / len(masks) / config.maxima, np.float32
        ),
        output_bias=np.zeros(1, np.float32),
    )


def _log_count_ratios(
    texts: pa.Array, labels: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Return each embedding row's log-count ratio of label 1 to label 0, smoothed toward zero for rare rows.

    Max pooling only trains the windows it selects, and with random initialization it would rarely select the
    informative words of a long text. Each row's top-contributing text per label is excluded to avoid label leakage.
    """
    counts, max_counts = np.zeros((2, 2, (ROWS_PER_WORD << hash_bits) + 1), np.float32)
    for i, label in enumerate(labels):
        indices, frequencies = np.unique(
            compute_embedding_indices(texts[i : i + 1], hash_bits)[0],
            return_counts=True,
        )
        counts[label, indices] += np.sqrt(frequencies)
        max_counts[label, indices] = np.maximum(
            max_counts[label, indices], np.sqrt(frequencies)
        )
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_counts = np.log1p((counts - max_counts) * totals.min() / totals)
    return log_counts[1] - log_counts[0]


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates."""

    def __init__(self, weights: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
