"""Tests for the tokenization, word hashing and batching helpers. All texts are synthetic."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from martspark.llm.batches import rebatch_by_bytes, iter_sorted_groups
from martspark.llm.tokens import Encoder
from martspark.llm.words import hash_words
from tests.llm.samples import generate_text, tokenize_words

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u2003",
    "\x1c",
    "\x00",
    "a",
    "A",
    "É",
    "é",
    "'s",
    "'",
    "12",
    ".",
    "😀",
    "日本",
    "abcdefgh",
    "<|endoftext|>",
    "<|",
    ",",
    "...",
    " the",
    " voilà",
    " слово",
    " λόγος",
    " a×b",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[False, True])
def encoder(vocabulary, request):
    return Encoder(vocabulary, specials_as_text=request.param)


@thorough_settings
@given(texts=TEXTS_STRATEGY)
def test_batch_encoding_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=1)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("remembered_words", [0, 5, 1000])
def test_token_ids_are_independent_of_word_cache(vocabulary, remembered_words):
    encoder = Encoder(vocabulary, remembered_words=remembered_words)
    for text in [
        generate_text(1, 50, 30),
        "",
        generate_text(1, 50, 30),
        generate_text(2, 50, 60),
        "é 日本",
        generate_text(3, 50, 30),
    ]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]), end_id=1)[0].tolist() == [*expected, 1]


def test_bpe_merges_do_not_cross_word_boundaries():
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate([*alphabet, "aĠ"])},
            [("a", "Ġ")],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([" ba ca da"]), end_id=1)
    assert ids.tolist() == [*tokenizer.encode(" ba ca da").ids, 1]


@thorough_settings
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed_words = hash_words(pa.array(["sliced off", *texts])[1:])
    assert [end - start for start, end in pairwise(hashed_words.offsets)] == [
        len(tokenize_words(text)) for text in texts
    ]
    words = [word for text in texts for word in tokenize_words(text)]
    assert (
        len(set(zip(words, hashed_words.hashes)))
        == len(set(words))
        == len(set(hashed_words.hashes))
    )


@pytest.mark.parametrize("arriving_rows", [1, 2, 5])
def test_rebatching_and_grouping_are_independent_of_input_batch_size(arriving_rows):
    batches = pa.table(
        {"key": [1, 1, 1, 2, 3], "text": ["ab", "", "x" * 50, "cd", "ef"]}
    ).to_batches(arriving_rows)
    assert [len(batch) for batch in rebatch_by_bytes(batches, "text", 20)] == [2, 1, 2]
    assert [len(batch) for batch in iter_sorted_groups(batches, ["key"])] == [3, 1, 1]
