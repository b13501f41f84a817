import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, split

from martspark.llm.decontamination import find_contamination, winnow
from martspark.llm.queries import benchmark_overlap, read_table
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, tokenize_words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(documents, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    results = []
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return sorted(results, key=repr)


@pytest.fixture
def assert_exact(spark, table, tmp_path):
    def check(documents, items):
        table(documents).write.parquet(f"{tmp_path}/documents.parquet")
        table(items, ITEM_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
        assert sorted(
            collect_sorted_rows(benchmark_overlap(spark, str(tmp_path))), key=repr
        ) == brute_force_contamination(documents, items)

    return check


def test_two_word_vocabulary_with_ties_and_near_matches(assert_exact):
    documents = [
        (seed, generate_text(seed, 10 * seed, vocabulary=2)) for seed in range(120)
    ] + [(200, "w0 " * 2000)]
    items = [
        (seed, generate_text(1000 + seed, 13 + seed, vocabulary=2))
        for seed in range(12)
    ] + [(50, "w0 " * 14)]
    assert_exact(documents, items)


def test_varied_item_lengths_offsets_and_edge_case_documents(assert_exact):
    items = [(length, generate_text(500 + length, length)) for length in range(16)]
    items += [
        (None, generate_text(600, 14)),
        (20, None),
        items[13],
        (21, items[13][1]),
        (21, generate_text(902, 20)),
        (22, "ÜNï 😀"),
    ]
    padded_texts = [
        f"{'x ' * padding}{text.upper()}{', y' * padding}"
        for _, text in items[:17]
        for padding in (0, 9)
    ]
    segment_boundary_texts = [
        f"{'x ' * offset}{items[length][1]}"
        for offset in range(495, 530)
        for length in (1, 5, 12, 13)
    ]
    assert_exact(
        [*enumerate(padded_texts + segment_boundary_texts), *EDGE_CASE_DOCUMENTS], items
    )


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a b")], [])])
def test_empty_tables(assert_exact, documents, items):
    assert_exact(documents, items)


def test_sample_documents_match_brute_force(spark, sample_dir):
    documents = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force_contamination(
        documents, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert (
        sorted(collect_sorted_rows(benchmark_overlap(spark, sample_dir)), key=repr)
        == expected
    )


def test_spans_are_maximal_and_contamination_threshold_is_five_percent(table):
    passage = generate_text(1, 30)
    documents_df = table(
        [(1, f"a b {passage} {'c ' * 568}"), (2, f"a b {passage} {'c ' * 569}")]
    )
    result_df = find_contamination(documents_df, table([(7, passage)], ITEM_SCHEMA))
    assert collect_sorted_rows(
        result_df, "doc_id", "spans", "item_ids", "contaminated"
    ) == [
        (1, [(2, 32)], [7], True),
        (2, [(2, 32)], [7], False),
    ]


def test_winnow_keeps_about_a_quarter_of_hashes_without_python_udfs_or_shuffle(spark):
    fingerprints_df = winnow(
        spark.range(1).select(split(lit(generate_text(1, 4000)), " ").alias("words")),
        13,
        13,
    )
    assert 0.22 < fingerprints_df.count() / 4000 < 0.28
    assert not any(
        operator in get_physical_plan(fingerprints_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
