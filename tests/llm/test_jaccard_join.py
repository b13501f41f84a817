from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martspark.llm import jaccard_join as joining
from martspark.llm.jaccard_join import jaccard_join, deduplicate_by_class
from martspark.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from martspark.llm.queries import near_duplicate_classes, read_table
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    generate_text,
    tokenize_words,
)


def brute_force_classes(rows):
    """Return each row's id, class id and link count, computed by comparing all pairs."""
    token_lists = [tokenize_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    classes = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_similar = overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                classes[a] | classes[b],
            )
            for member in merged:
                classes[member] = merged
    class_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in classes
    ]
    return sorted(zip((row[0] for row in rows), class_ids, link_counts), key=repr)


def collect_classes(df):
    return sorted(collect_sorted_rows(df, "doc_id", "class_id", "n_links"), key=repr)


def make_near_duplicate_chain(length):
    """Return texts in which each is a near-duplicate of the next, but the first and last are dissimilar."""
    words = generate_text(7, 100 + 8 * length).split()
    return [" ".join(words[8 * i : 8 * i + 100]) for i in range(length)]


@pytest.mark.parametrize("block_documents", [7, 1024])
def test_classes_and_link_counts_match_brute_force(table, block_documents):
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), seed, seed % 5) for seed in range(60)
    ]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(30)
    ]
    short_texts = ["One two", "one, TWO!", "one two three", "?!", "!?"]
    rows = [
        *enumerate(
            near_duplicates + boilerplate + make_near_duplicate_chain(20) + short_texts
        ),
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(1, 200)),
    ]
    assert collect_classes(
        jaccard_join(table(rows), block_documents=block_documents)
    ) == brute_force_classes(rows)


def test_near_duplicate_clique_is_compared_only_with_non_member(table, monkeypatch):
    base_text = generate_text(1, 200)
    tiled_dfs = []
    original_per_tile = joining._per_tile
    rows = [
        *((doc_id, f"{base_text} seen {doc_id % 250}") for doc_id in range(300)),
        (300, f"{base_text} {generate_text(2, 35)}"),
    ]
    monkeypatch.setattr(
        joining,
        "_per_tile",
        lambda tiled_df, *args: tiled_dfs.append(tiled_df)
        or original_per_tile(tiled_df, *args),
    )
    assert collect_classes(
        jaccard_join(table(rows), block_documents=10)
    ) == brute_force_classes(rows)
    assert collect_sorted_rows(
        tiled_dfs[0]
        .filter("clique >= 0")
        .groupBy("anchor", "node")
        .count()
        .select("count")
        .distinct()
    ) == [(1,)]


def test_similarity_threshold_is_inclusive(table):
    words = generate_text(3, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert collect_classes(jaccard_join(table(rows))) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_classes(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_classes(rows)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(num_shared_words):
        texts = [
            generate_text(seed, length)
            for seed in range(300)
            for length in (204, num_shared_words)
        ]
        _, sketches = compute_signatures(
            *hash_shingles(pa.array(texts), 5), SimilarityConfig()
        )
        return len(
            prune_candidate_pairs(
                sketches,
                np.arange(0, 600, 2),
                np.arange(1, 600, 2),
                SimilarityConfig().least_agreements(),
            )
        )

    assert count_retained_pairs(164) == 300 and count_retained_pairs(104) <= 3
    assert (
        SimilarityConfig(tolerance=0.05).least_agreements()
        > SimilarityConfig().least_agreements()
    ).all()


def test_deduplicate_keeps_one_row_per_class_and_preserves_columns(table):
    near_duplicates = [
        (3, generate_text(1, 200)),
        (2, apply_random_edits(generate_text(1, 200), 0, 1)),
        (None, generate_text(1, 200)),
    ]
    documents_df = table(
        [
            *near_duplicates,
            (5, "repeated"),
            (5, "repeated"),
            (5, "another text"),
            (6, None),
            (7, ""),
        ]
    )
    deduplicated_df = deduplicate_by_class(documents_df, jaccard_join(documents_df))
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        near_duplicates[1],
        (5, "another text"),
        (5, "repeated"),
        (6, None),
    ]


def test_deduplicate_returns_empty_result_for_empty_input(table):
    assert deduplicate_by_class(table([]), jaccard_join(table([]))).isEmpty()
