"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from martspark.llm.batches import (
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    chunk_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_BATCH_BYTES = 3 << 20
WORD_CACHE_SIZE = 1 << 17
_PART_BYTES = 1 << 19
_BYTES_PER_CALL = 1 << 14
_PHRASE_WORDS = 100
_DECAY_FACTOR = 0.95
_SPACE, _DELETE = 0x20, 0x7F
# Matches a space followed by Latin, Greek or Cyrillic letters, which byte-level pre-tokenization never splits.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ʯα-ωЀ-ҁ]+$"
# In the byte-level alphabet, matches a space preceded by anything except whitespace or U+0080 to U+00BF.
_CROSS_WORD_PATTERN = re.compile("Ġ(?<=[^ĠĊĉč ].)(?<!Â..)")


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a vocabulary file, defaulting to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_path.read_text(encoding="utf-8"))


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With ``specials_as_text``, special tokens that appear in the input are tokenized as ordinary text.
    For byte-level vocabularies, the token ids of the ``remembered_words`` most frequent words are cached across calls.
    """

    def __init__(
        self,
        vocabulary: str,
        specials_as_text: bool = False,
        remembered_words: int = WORD_CACHE_SIZE,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self.dtype = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        token_to_id = self.tokenizer.get_vocab()
        self._token_bytes = _token_byte_lengths(self.tokenizer, token_to_id)
        self._for_plain_words = _without_pretokenization(self.tokenizer, token_to_id)
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.binary())
        self._uses = np.empty(0, np.float32)
        self._spellings = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flat token ids and per-text offsets."""
        use_word_cache = self._token_bytes is not None
        ids, offsets = (
            self._encode_by_word(texts)
            if use_word_cache
            else self._encode_each(texts, self.tokenizer)
        )
        # Python workers are reused across tasks and would otherwise retain the freed buffers in all later stages.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_each(
        self, texts: pa.Array, tokenizer: Tokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self.dtype)], []
        for start, stop in chunk_ranges(flatten_column(texts)[1], _BYTES_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            lengths.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    self.dtype,
                )
            )
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, tokenizing each uncached word once. Texts are processed in chunks to limit memory use."""
        chunks = [
            _split_words(texts[start:stop])
            for start, stop in chunk_ranges(flatten_column(texts)[1], _PART_BYTES)
        ]
        num_cached = len(self._words)
        dict_array = (
            pa.chunked_array([self._words, *(words for words, _ in chunks)])
            .dictionary_encode()
            .combine_chunks()
        )
        word_indices = dict_array.indices[num_cached:]
        word_tokens = pa.concat_arrays(
            [self._spellings, self._spell(dict_array.dictionary[num_cached:])]
        )
        self._remember(dict_array.dictionary, word_tokens, word_indices.to_numpy())

        ids, lengths, word_offset = [], [], 0
        for words, text_offsets in chunks:
            chunk_tokens = word_tokens.take(word_indices.slice(word_offset, len(words)))
            ids.append(chunk_tokens.values.to_numpy())
            lengths.append(np.diff(chunk_tokens.offsets.to_numpy()[text_offsets]))
            word_offset += len(words)
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _remember(
        self, words: pa.Array, word_tokens: pa.Array, word_indices: np.ndarray
    ) -> None:
        """Cache the most frequent words. Older counts decay so that the cache adapts when the language changes."""
        counts = np.bincount(word_indices, minlength=len(words)).astype(np.float32)
        counts[: len(self._uses)] += _DECAY_FACTOR * self._uses
        top_k = np.argsort(-counts)[: self._remembered_words]
        self._words, self._spellings, self._uses = (
            words.take(top_k),
            word_tokens.take(top_k),
            counts[top_k],
        )

    def _spell(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_tokens = self._spell_with(words.filter(is_plain), self._for_plain_words)
        other_tokens = self._spell_with(words.filter(~is_plain), self.tokenizer)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_tokens) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_tokens, other_tokens]).take(indices)

    def _spell_with(self, words: pa.Array, tokenizer: Tokenizer) -> pa.LargeListArray:
        """Tokenize words with ``tokenizer``, concatenating them into phrases to reduce per-call overhead."""
        data, word_offsets = flatten_column(words)
        is_phrase_start = ~_word_start_mask(data)[word_offsets]
        is_phrase_start[::_PHRASE_WORDS] = True
        ids, _ = self._encode_each(
            to_binary_column(data, word_offsets[is_phrase_start]).cast(pa.string()),
            tokenizer,
        )
        byte_ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_ends, word_offsets.astype(np.int32), "right"), ids
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and each text's offset into them."""
    data, text_offsets = flatten_column(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_column(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _token_byte_lengths(
    tokenizer: Tokenizer, token_to_id: dict[str, int]
) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is a plain, lossless byte-level one."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(byte in token_to_id for byte in pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or set(" .,") & set(token.content)
            for token in added_tokens.values()
        )
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
    lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _without_pretokenization(
    tokenizer: Tokenizer, token_to_id: dict[str, int]
) -> Tokenizer:
    """Return a tokenizer that skips the expensive regex word split, or the original if a merge could span words."""
    model = tokenizer.model
    is_plain_bpe = isinstance(model, models.BPE) and not (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_plain_bpe
        or has_added_words
        or _CROSS_WORD_PATTERN.search(" ".join(token_to_id))
    ):
        return tokenizer
    no_split_tokenizer = Tokenizer(model)
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return no_split_tokenizer


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a byte-level tokenizer always starts a new word, plus a trailing False.

    These are a period or comma after an ASCII letter, and a space after a visible character: printable ASCII
    or U+00C0 to U+07FF, a range that contains no whitespace.
    """
    is_visible = (data > _SPACE) & (data < _DELETE)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | _SPACE) >= ord("a")) & ((data | _SPACE) <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (data[1:] == _SPACE) & is_visible[:-1] | is_punctuation[
        1:
    ] & is_letter[:-1]
    return mask
