"""Approximate nearest neighbour search by inner product, using beam search over one pruned graph per shard."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martspark.llm.batches import lengths_to_offsets, concat_ranges
from martspark.llm.graph import GraphConfig, beam_search, build_graph
from martspark.runtime import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
SEARCH_BEAM = 96
_RESCORE_BATCH_SIZE = 64
_MAX_TASKS = 100_000
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class GraphIndex(NamedTuple):
    """A materialized index with one row per ``node``: its ``vector``, the ``vec_ids`` sharing it, and its ``edges``."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    config: GraphConfig = GraphConfig(),
    *,
    shard_vectors: int = SHARD_VECTORS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> GraphIndex:
    """Index the valid vectors, hash-partitioned by ID into shards of about ``shard_vectors`` rows.

    Rows are dropped if the ID is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate IDs keep the lexicographically smallest vector. Identical vectors in a shard share a node,
    vectors of different dimensions are never compared, and other columns are ignored.
    """
    valid_vectors, vector_count = materialize(
        _filter_valid_vectors(vectors, id_column, vector_column), "vectors"
    )
    num_shards = max(1, math.ceil(vector_count / shard_vectors))

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        _, unique_indices, inverse = np.unique(
            _to_matrix(shard, "vector"), axis=0, return_index=True, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_indices))
        nodes = shard.take(unique_indices[order])
        row_to_node = np.argsort(order)[inverse]
        ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        edges = build_graph(_scale_to_float32(_to_matrix(nodes, "vector")), config)
        return pa.table(
            {
                **{name: nodes[name] for name in ("dimensions", "shard", "vector")},
                "node": np.arange(len(nodes)),
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_to_node)), ids
                ),
                "edges": pa.ListArray.from_arrays(
                    np.arange(len(nodes) + 1) * config.degree, edges.ravel()
                ),
            }
        )

    sharded = _repartition_and_group(
        valid_vectors.withColumn("shard", pmod(xxhash64("id"), num_shards)),
        num_shards,
        "dimensions",
        "shard",
    )
    schema = "dimensions int, shard long, vector array<double>, node long, vec_ids array<long>, edges array<int>"
    return GraphIndex(
        materialize(sharded.applyInArrow(build_shard, schema), "graph-index").rows,
        num_shards,
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    *,
    beam: int = SEARCH_BEAM,
    skip_own_id: bool = True,
    block_queries: int = BLOCK_QUERIES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each valid query.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Each task searches one shard for one block
    of queries. The graph is traversed in single precision, and the candidates are rescored exactly in double
    precision on the original vectors. Ties go to the smaller ID.
    """
    valid_queries, query_count = materialize(
        _filter_valid_vectors(queries, id_column, vector_column), "queries"
    )
    num_blocks = max(1, math.ceil(query_count / block_queries))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("node")
        vectors = _to_matrix(shard, "vector")
        query_vectors = _to_matrix(block, "vector")
        candidates = beam_search(
            _scale_to_float32(vectors),
            _to_matrix(shard, "edges"),
            _scale_to_float32(query_vectors, axis=1),
            max(beam, k + 1),
        )
        ids_by_node = shard["vec_ids"].combine_chunks()
        query_ids = block["id"].to_numpy()
        batch_results = []
        for start in range(0, len(block), _RESCORE_BATCH_SIZE):
            batch = slice(start, start + _RESCORE_BATCH_SIZE)
            scores = np.cumsum(
                vectors[candidates[batch]] * query_vectors[batch, None, :], axis=2
            )[:, :, -1]
            batch_results.append(
                _top_k_results(
                    query_ids[batch],
                    candidates[batch],
                    scores,
                    ids_by_node,
                    k,
                    skip_own_id,
                )
            )
        return pa.concat_tables(batch_results)

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    group_args = (index.shards * num_blocks, "dimensions", "shard", "block")
    grouped_nodes = _repartition_and_group(
        index.nodes.withColumn("block", explode_range(num_blocks)), *group_args
    )
    replicated_queries = valid_queries.withColumn(
        "block", pmod(xxhash64("id"), num_blocks)
    ).withColumn("shard", explode_range(index.shards))
    results = grouped_nodes.cogroup(
        _repartition_and_group(replicated_queries, *group_args)
    ).applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_df = typed_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count. Spark sizes partitions by bytes, but this work is CPU-bound."""
    return df.repartition(min(4 * num_groups, _MAX_TASKS), *keys).groupBy(*keys)


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast to float32 after max-abs scaling, which prevents overflow and preserves the ranking of inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _top_k_results(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Expand candidate nodes into vector IDs and keep the top ``k`` per query. Each node's IDs must be ascending."""
    offsets = ids_by_node.offsets.to_numpy()
    sizes = np.minimum(np.diff(offsets), k + 1)[candidates]
    vec_id = ids_by_node.values.to_numpy()[
        concat_ranges(offsets[candidates.ravel()], sizes.ravel())
    ]
    query_id = np.repeat(query_ids, sizes.sum(axis=1))
    score = np.repeat(scores.ravel(), sizes.ravel())
    order = np.lexsort((vec_id, -score, query_id))
    if skip_own_id:
        order = order[vec_id[order] != query_id[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return pa.table(
        [query_id[top_k], vec_id[top_k], score[top_k]], schema=_RESULT_SCHEMA
    )
