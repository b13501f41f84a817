import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from martspark.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    find_split_candidates,
    pack_documents,
)
from martspark.llm.queries import packed_sequences, read_table
from martspark.llm.tokens import DEFAULT_VOCABULARY
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("seed", range(40))
def test_optimal_splits_match_brute_force_cost(seed):
    rng, window = random.Random(seed), 10
    positions = np.cumsum(
        [0, *(rng.randint(1, rng.choice([3, window])) for _ in range(11))]
    ).tolist()
    penalties = {position: rng.choice([0, 0, 4, 25]) for position in positions}

    def compute_cost(splits):
        lengths = np.diff(splits)
        return (
            (window - lengths).sum() + sum(map(penalties.get, splits[1:]))
            if lengths.max() <= window
            else np.inf
        )

    candidates = (
        candidate
        for count in range(11)
        for candidate in combinations(positions[1:-1], count)
    )
    optimal_splits = find_optimal_splits(
        np.array(positions), np.array(list(penalties.values())), window
    ).tolist()
    assert (optimal_splits[0], optimal_splits[-1]) == (0, positions[-1])
    assert compute_cost(optimal_splits) == min(
        compute_cost([0, *candidate, positions[-1]]) for candidate in candidates
    )


def test_token_level_splits_apply_only_to_sentences_longer_than_window():
    is_sentence_end = np.isin(np.arange(10), [1, 4])
    positions, penalties = find_split_candidates(
        is_sentence_end, np.array([0, 5, 10]), 4, SplitPenalties(sentence=2, token=9)
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        2: 2,
        5: 0,
        6: 9,
        7: 9,
        8: 9,
        9: 9,
        10: 0,
    }


def test_split_penalty_trades_off_padding_against_splitting(table):
    documents = table([(doc_id, "a b. c d.") for doc_id in range(3)])
    split_df, padded_df = (
        pack_documents(documents, 11, 1, penalties=SplitPenalties(sentence=penalty))
        for penalty in (1, 100)
    )
    assert collect_sorted_rows(split_df, "sequence_id", "offset", "length") == [
        (0, 0, 7),
        (0, 7, 3),
        (1, 0, 4),
        (1, 4, 7),
    ]
    assert collect_sorted_rows(padded_df, "sequence_id", "offset", "length") == [
        (0, 0, 7),
        (1, 0, 7),
        (2, 0, 7),
    ]


def test_packed_sequences_reconstruct_all_documents_in_order(table, ids_of):
    rows = [
        (seed, ". ".join(generate_text(seed + i, 5) for i in range(seed % 9)))
        for seed in range(200)
    ] + EDGE_CASE_DOCUMENTS
    packed_df = pack_documents(table(rows), 64, 1, run_bytes=2000)
    documents, sequence_lengths = [], {}
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.start, segment.offset) == (
            len(documents[-1][2]),
            sequence_lengths.get(segment.sequence_id, 0),
        )
        documents[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        sequence_lengths[segment.sequence_id] = segment.offset + segment.length
    assert (
        max(sequence_lengths.values()) == 64
        and len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 3
    )
    assert [(doc_id,) for doc_id, _, _ in documents] == collect_sorted_rows(
        table(rows), "doc_id"
    )
    expected = [(doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows]
    assert sorted(documents, key=repr) == sorted(expected, key=repr)
    assert collect_sorted_rows(
        pack_documents(table(rows[::-1]).repartition(3), 64, 1, run_bytes=2000)
    ) == collect_sorted_rows(packed_df)


def test_packs_sample_documents_with_low_padding(spark, sample_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    segments = packed_sequences(spark, sample_dir).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
    total_tokens = sum(segment.length for segment in segments)
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.97 * 2048 * len({segment.sequence_id for segment in segments})
    )


def test_empty_input_returns_no_sequences(table):
    assert pack_documents(table([]), 8, 1).isEmpty()
