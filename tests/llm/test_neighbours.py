import math

import numpy as np
import pytest

from martspark.llm.graph import (
    NO_EDGE,
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
)
from martspark.llm.neighbours import build_index, search
from martspark.llm.queries import nearest_embeddings, read_table
from tests.helpers import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result_df, ids, vectors):
    """Assert that scores and ranks are correct, then return recall@20 against brute-force search."""
    vectors_f64 = vectors.astype(np.float64)
    result_pdf = result_df.toPandas().sort_values("rank")
    hits = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = dict(zip(ids, (vectors_f64 * vectors_f64[query_idx]).sum(axis=1)))
        expected_ids = sorted(
            set(ids) - {ids[query_idx]}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:20]
        neighbours = result_pdf[result_pdf.query_id == ids[query_idx]]
        assert (
            neighbours["rank"].tolist() == list(range(1, 21))
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            [scores[vec_id] for vec_id in neighbours.vec_id], rel=1e-12
        )
        hits.append(len(set(expected_ids) & set(neighbours.vec_id)))
    assert len(result_pdf) == 20 * len(hits)
    return np.mean(hits) / 20


def test_recall_across_shards_and_blocks_with_duplicate_vectors_and_varying_norms(
    table,
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.standard_normal((3000, 32)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_vectors=1000)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 3000
    result_df = search(index, vectors_df.where("vec_id % 20 = 0"), 20, block_queries=50)
    assert compute_recall(result_df, np.arange(3000), vectors) > 0.95


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *collect_sorted_rows(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert (
        compute_recall(
            nearest_embeddings(spark, data_dir), np.array(ids), np.array(vectors)
        )
        > 0.95
    )


def test_beam_search_recall_on_tightly_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((80, 24))[rng.integers(80, size=4000)] + rng.normal(
        0, 0.05, (4000, 24)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    approx_neighbours = beam_search(
        vectors, build_graph(vectors, GraphConfig()), vectors[-300:], 96
    )[:, :20]
    exact_neighbours = np.argsort(-vectors[-300:] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(approx_neighbours, exact_neighbours)
            ]
        )
        > 19
    )


def test_robust_prune_prefers_diverse_directions_over_closer_occluded_points():
    angles = np.radians([0, 10, 12, -40, 80])
    points = np.column_stack((np.cos(angles), np.sin(angles))).astype(np.float32)

    def prune_edges(alpha):
        return robust_prune(
            points,
            np.array([0]),
            np.array([[4, 3, NO_EDGE, 2, 1]]),
            GraphConfig(3, alpha=alpha),
        )[0]

    assert prune_edges(1.0).tolist() == [1, 3, NO_EDGE] and prune_edges(
        1.2
    ).tolist() == [1, 3, 4]


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (-2, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (4, [-3e38, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = table(
        [
            *valid_rows,
            *enumerate(invalid_vectors, 20),
            (None, [9.0, 9.0]),
            (40, [1.0, 1.0, 1.0]),
        ],
        VECTOR_SCHEMA,
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 20"), 20
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        (0, 1, -2),
        (0, 2, 1),
        (0, 3, 3),
        (0, 4, 4),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_empty_result_with_fewer_than_two_vectors(table, rows):
    assert search(
        build_index(table(rows, VECTOR_SCHEMA)), table(rows, VECTOR_SCHEMA), 20
    ).isEmpty()
