"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning applies BayesLSH-Lite (Satuluri and Parthasarathy, 2012) to one-byte MinHash values.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from martspark.llm.batches import lengths_to_offsets, concat_ranges
from martspark.llm.words import GOLDEN_RATIO_64, hash_words, mix64

_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Candidates are generated from ``bands`` bands of ``band_rows`` hashes each. With the defaults, a pair exactly at
    the threshold shares no band with probability 5e-5. Hashes are then compared ``step`` at a time, and a pair is
    pruned as soon as its posterior probability of meeting the threshold falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 128
    bands: int = 25
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and 0 < self.bands < 64
        ):
            raise ValueError(
                "Give a threshold in (0, 1], shingles of at least one word and 1 to 63 bands."
            )
        if self.bands * self.band_rows > self.hashes or self.hashes % self.step:
            raise ValueError(
                "The bands must fit into the hashes, and the step must divide them."
            )

    def least_agreements(self) -> np.ndarray:
        """Return the minimum number of matching hashes needed to keep a pair after each step, under a uniform prior."""
        similarity_grid = np.linspace(0, 1, 2001)
        match_prob = np.minimum(
            similarity_grid + (1 - similarity_grid) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        min_matches = []
        for n_compared in range(self.step, self.hashes + 1, self.step):
            n_matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = n_matches * np.log(match_prob) + (
                n_compared - n_matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity_grid >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(np.argmax(tail_prob >= self.tolerance))
        return np.array(min_matches)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every shingle of ``shingle_size`` words, and each text's offset into the hashes.

    A shorter text produces a single shingle, or none if it has no words.
    """
    words = hash_words(texts)
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes

    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return mix64(
        rolling_hashes[concat_ranges(starts[:-1], counts)]
    ), lengths_to_offsets(counts)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's LSH band keys and one-byte MinHash values. Both are meaningless for a text with no shingles."""
    has_shingles = np.diff(offsets) > 0
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[:-1][has_shingles]
    minhashes = np.zeros((similarity.hashes, len(has_shingles)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        minhashes,
        mix64(np.arange(1, similarity.hashes + 1, dtype=np.uint64)).astype(np.uint32),
    ):
        row[has_shingles] = np.minimum.reduceat(
            np.multiply(values, multiplier | 1, out=permuted), starts
        )

    rehashed = mix64(
        minhashes.T + np.arange(similarity.hashes, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    band_values = rehashed[:, : similarity.bands * similarity.band_rows].reshape(
        len(has_shingles), similarity.bands, -1
    )
    return band_values.sum(axis=2).view(np.int64), rehashed.astype(np.uint8)


def prune_candidate_pairs(
    sketches: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    least_agreements: np.ndarray,
) -> np.ndarray:
    """Return the indices of the ``(left, right)`` pairs that pass pruning. Pruned pairs are skipped in later steps."""
    remaining = np.arange(len(left))
    n_matches = np.zeros(len(left), np.int64)
    for values, min_matches in zip(
        np.hsplit(sketches, len(least_agreements)), least_agreements
    ):
        n_matches += np.count_nonzero(
            values[left[remaining]] == values[right[remaining]], axis=1
        )
        remaining = remaining[n_matches >= min_matches]
        n_matches = n_matches[n_matches >= min_matches]
    return remaining


def exact_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair's shingle sets."""
    sets = [_unique_sorted(shingles[start:stop]) for start, stop in pairwise(offsets)]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    if len(left) > 4 * len(sets):
        overlaps = _intersection_sizes(sets, sizes, left, right)
    else:
        overlaps = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for many pairs among few sets by multiplying incidence matrices of shared shingles."""
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    order = np.argsort(columns)
    columns = columns[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared][order]

    min_right = right.min()
    overlaps = np.zeros((left.max() + 1, len(sets) - min_right))
    for start in range(0, np.count_nonzero(doc_freq > 1), _SHINGLES_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_CHUNK]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += incidence[: len(overlaps)] @ incidence[min_right:].T
    return overlaps[left, right - min_right]
