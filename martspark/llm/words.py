"""Word extraction and hashing.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from martspark.llm.batches import flatten_column, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps each byte to its lowercase form, or to zero if it is a word separator.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower()) * chr(code).isalnum()
    for code in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def extract_words(text_column: str) -> Column:
    """Split a text column into an array of words. Null text yields an empty array."""
    lowercased = translate(
        coalesce(text_column, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class HashedWords(NamedTuple):
    """The hash and eight-byte prefix of every word in a batch of texts, with each text's offset into those arrays."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash every word in a non-null text column, using vectorized operations on eight-byte blocks."""
    data, text_offsets = flatten_column(texts)
    normalized = np.insert(data, text_offsets[:-1], 0).tobytes().translate(
        _CASE_FOLD_TABLE
    ) + bytes(8)
    is_word_byte = np.frombuffer(normalized, np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        uint64_view[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return HashedWords(
        hashes,
        prefixes,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
    )
