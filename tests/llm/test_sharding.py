import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from martspark.llm.queries import document_shards, read_table
from martspark.llm.sharding import VIRTUAL_NODES, HashRing, assign_shards
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS

DISTINCT_DOCUMENTS = [(doc_id, f"text {doc_id}") for doc_id in range(4000)]


def get_shard_sizes(sharded_df):
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_shard_sizes_differ_by_at_most_one_under_skew(table):
    rows = DISTINCT_DOCUMENTS + [(0, "hot")] * 2000 + EDGE_CASE_DOCUMENTS
    shard_sizes = get_shard_sizes(assign_shards(table(rows), 5))
    assert list(shard_sizes.items()) == [
        (0, 1203),
        (1, 1202),
        (2, 1202),
        (3, 1202),
        (4, 1202),
    ]


def test_rows_overflow_clockwise_only_past_full_shards(table):
    documents = table(DISTINCT_DOCUMENTS)
    sharded_df = assign_shards(documents, 4, slack=0.05, virtual_nodes=3)
    shard_sizes = get_shard_sizes(sharded_df)
    assert max(shard_sizes.values()) == 1050
    shards_with_capacity = {shard for shard, size in shard_sizes.items() if size < 1050}
    positions = dict(documents.selectExpr("doc_id", "xxhash64(text)").collect())
    for doc_id, shard, overflowed in collect_sorted_rows(
        sharded_df, "doc_id", "shard", "overflowed"
    ):
        assert (
            HashRing(sorted(shards_with_capacity | {shard}), 3).shard_of(
                positions[doc_id]
            )
            == shard
        )
        assert overflowed == (
            HashRing(range(4), 3).shard_of(positions[doc_id]) != shard
        )


def test_adding_shard_moves_few_rows_between_existing_shards(table):
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(table(DISTINCT_DOCUMENTS), num_shards), "doc_id", "shard"
            )
        )
        for num_shards in (8, 9)
    )
    moved_to_new_shard = Counter(
        after[doc_id] == 8 for doc_id in before if before[doc_id] != after[doc_id]
    )
    assert moved_to_new_shard[True] == len(
        DISTINCT_DOCUMENTS
    ) // 9 and moved_to_new_shard[False] < 0.07 * len(DISTINCT_DOCUMENTS)


def test_growing_hash_ring_remaps_positions_only_to_new_shard():
    positions = np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    before, after = (
        HashRing(range(num_shards), VIRTUAL_NODES).shard_of(positions)
        for num_shards in (8, 9)
    )
    assert set(after[before != after]) == {8}


def test_duplicates_are_colocated_and_assignment_is_independent_of_partitioning(table):
    documents = table(
        DISTINCT_DOCUMENTS
        + [(-doc_id, text) for doc_id, text in DISTINCT_DOCUMENTS[1:500]]
    )
    assignments = collect_sorted_rows(assign_shards(documents, 8))
    assert len({row[3:5] for row in assignments}) == len(DISTINCT_DOCUMENTS)
    assert (
        collect_sorted_rows(assign_shards(documents.repartition(3), 8)) == assignments
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(table, count):
    assert (
        list(
            get_shard_sizes(
                assign_shards(table(DISTINCT_DOCUMENTS[:count]), 8)
            ).values()
        )
        == [1] * count
    )


def test_sample_documents_have_expected_sizes_and_checksums(spark, sample_dir):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            document_shards(spark, sample_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )
