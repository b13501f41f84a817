"""Self-join documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes that share an LSH band key are candidates. Buckets with the same minimum node form one neighbourhood, so a
   node is shuffled once per neighbourhood rather than once per band. Each pair is assigned to the neighbourhood of
   its first shared band.
3. In a large neighbourhood, each node is compared with a representative node, its pivot. Jaccard distance is a
   metric, so nodes within half the maximum distance of a pivot form a clique, whose links are counted without being
   enumerated.
4. Each neighbourhood is hash-partitioned into blocks, and each pair of blocks forms a tile, a bounded unit of work.
   The largest clique gets its own blocks, which are never paired with each other.
5. Each tile prunes its candidate pairs using only signatures. Texts are fetched only for nodes with a remaining pair.
6. Each tile verifies the remaining pairs exactly and emits link counts and a spanning forest instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from martspark.llm.batches import (
    to_binary_column,
    rebatch_by_bytes,
    flatten_column,
    coalesce_batches,
    map_large_rows,
    lengths_to_offsets,
    iter_sorted_groups,
)
from martspark.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    prune_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from martspark.llm.rows import ROW_KEY, KeySet, row_key, unique_column_name
from martspark.operators.joins import lookup_join, lookup_join_by
from martspark.operators.linking import find_connected_components
from martspark.runtime import literal_table, materialize

BLOCK_DOCUMENTS = 1024
SHINGLES_PER_BLOCK_DOCUMENT = 512
_TILE_KEYS = ["anchor", "left_block", "right_block"]
_BATCH_BYTES = 1 << 20
_ROWS_PER_CHUNK = 128

_CLIQUES_SCHEMA = "node long, pivot long, copies long"
_LINKS_SCHEMA = "node long, lowest long, links long"
_CANDIDATES_SCHEMA = f"""
    anchor long, left_block long, right_block long, block long, node long, {ROW_KEY} struct<id: long, hash: long>,
    copies long, seat long, partners binary"""


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity at or above the threshold.

    Returns one row per input row with ``doc_id``, ``row_key``, ``n_links`` (the number of other rows linked to it,
    including exact duplicates), ``class_id`` (the minimum ID in its connected component), ``class_size`` and
    ``is_first`` (whether it is the document with that ID).

    Identical texts are always linked, so duplicate rows link to each other. A text with no words links only to
    identical texts, and null is treated as the empty string. Rows with null or duplicate IDs are still matched on
    their text. Other columns are ignored.
    """
    keyed_docs = documents.select(
        col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias(ROW_KEY),
        coalesce(text_column, lit("")).alias("text"),
    )
    signatures = materialize(_add_signatures(keyed_docs, similarity), "signatures").rows
    nodes = materialize(_distinct_texts(signatures), "distinct-texts").rows
    members = materialize(
        _build_neighbourhoods(nodes, block_documents), "neighbourhoods"
    ).rows
    cliques = _find_cliques(
        _select_pivots(members, nodes, block_documents), keyed_docs, similarity
    )

    tile_rows = _assign_tiles(members, cliques, nodes, block_documents)
    pruned = _per_tile(
        tile_rows,
        "node",
        partial(_prune_tile, least_agreements=similarity.least_agreements()),
        _CANDIDATES_SCHEMA,
    )
    candidates = _join_texts(materialize(pruned, "survivors").rows, keyed_docs)
    verified = _per_tile(
        candidates, "seat", partial(_verify_tile, similarity=similarity), _LINKS_SCHEMA
    )
    classes = _build_duplicate_classes(
        nodes,
        materialize(verified.unionByName(_count_clique_links(cliques)), "links").rows,
    )

    canonical = coalesce("first", _canonical_order())
    return lookup_join(
        signatures.select("doc_id", ROW_KEY, "digest"), classes, ["digest"]
    ).select(
        "doc_id",
        ROW_KEY,
        canonical["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical[ROW_KEY] == col(ROW_KEY)).alias("is_first"),
    )


def deduplicate_by_class(
    documents: DataFrame,
    classes: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``documents``, keeping the single lowest-ID row of each class found by :func:`jaccard_join`."""
    key = row_key(id_column, text_column)
    key_name = unique_column_name(documents, ROW_KEY)
    duplicates = materialize(
        classes.filter("class_size > 1").select(ROW_KEY, "is_first"), "grouped"
    ).rows
    canonical_docs = KeySet(duplicates.filter("is_first")).only(documents, key)
    return (
        KeySet(duplicates)
        .others(documents, key)
        .union(
            canonical_docs.withColumn(key_name, key)
            .dropDuplicates([key_name])
            .drop(key_name)
        )
    )


def _canonical_order() -> Column:
    return struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", ROW_KEY)


def _add_signatures(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            shingles, offsets = hash_shingles(batch["text"], similarity.shingle_words)
            bands, sketches = compute_signatures(shingles, offsets, similarity)
            has_shingles = np.diff(offsets) > 0
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", ROW_KEY, "digest")},
                    "shingles": np.diff(offsets),
                    "bands": pa.ListArray.from_arrays(
                        lengths_to_offsets(has_shingles * similarity.bands),
                        bands[has_shingles].ravel(),
                    ),
                    "sketch": to_binary_column(
                        sketches, np.arange(len(batch) + 1) * similarity.hashes
                    ),
                }
            )

    with_digest = keyed_docs.withColumn("digest", unhex(md5("text")))
    passthrough_ddl = with_digest.drop("text").schema.toDDL()
    return map_large_rows(
        with_digest,
        compute_batch_signatures,
        f"{passthrough_ddl}, shingles long, bands array<long>, sketch binary",
    )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct text. Node IDs are nondeterministic until the result is materialized."""
    return (
        signatures.groupBy("digest", "shingles", "bands", "sketch")
        .agg(F.min(_canonical_order()).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _join_texts(materialized_df: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    texts = (
        KeySet(materialized_df)
        .only(keyed_docs, col(ROW_KEY))
        .select(ROW_KEY, "text")
        .distinct()
    )
    return lookup_join(materialized_df, texts, [ROW_KEY], "inner")


def _build_neighbourhoods(nodes: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per neighbourhood (identified by ``anchor``) and member node.

    ``owned`` is a bitmask of the bands that map the node to the neighbourhood, ``company`` is the total size of those
    bands' buckets, and ``load`` is the block capacity that the node uses.
    """
    min_load = SHINGLES_PER_BLOCK_DOCUMENT
    load = least(
        greatest("shingles", lit(min_load)), lit(min_load * block_documents)
    ).alias("load")
    node_bands = nodes.select("node", load, posexplode("bands").alias("band", "bucket"))
    buckets = node_bands.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    collisions = lookup_join(
        node_bands, buckets.filter("size > 1"), ["bucket"], "inner"
    )
    return collisions.groupBy("anchor", "node", "load").agg(
        expr("bit_or(shiftleft(1L, band)) AS owned"), F.sum("size").alias("company")
    )


def _block_count(load: Column, block_documents: int) -> Column:
    return ceil(load / (SHINGLES_PER_BLOCK_DOCUMENT * block_documents))


def _select_pivots(
    members: DataFrame, nodes: DataFrame, block_documents: int
) -> DataFrame:
    """Assign each node in a multi-block neighbourhood a ``pivot``: its neighbour with the largest total bucket size."""
    block_counts = members.groupBy("anchor").agg(
        _block_count(F.sum("load"), block_documents).alias("blocks")
    )
    multi_block_members = lookup_join(
        members, block_counts.filter("blocks > 1"), ["anchor"], "inner"
    )
    weighted = multi_block_members.withColumn(
        "company", F.sum("company").over(Window.partitionBy("node"))
    )
    representatives = weighted.groupBy("anchor").agg(
        F.max(struct("company", "node")).alias("typical")
    )
    pivot_candidates = lookup_join(members, representatives, ["anchor"], "inner")
    pivots = pivot_candidates.groupBy("node").agg(
        F.max("typical")["node"].alias("pivot")
    )
    return lookup_join(
        pivots, nodes.select("node", f"first.{ROW_KEY}", "copies"), ["node"], "inner"
    )


def _find_cliques(
    pivots: DataFrame, keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes close enough to their ``pivot`` that any two with the same pivot must meet the threshold."""

    def filter_near_pivot(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            encoded_pivots = batch["pivot_text"].dictionary_encode()
            row_indices = np.arange(len(batch))
            shingles = hash_shingles(
                pa.concat_arrays([batch["text"], encoded_pivots.dictionary]),
                similarity.shingle_words,
            )
            pivot_similarity = exact_jaccard(
                *shingles, row_indices, len(batch) + encoded_pivots.indices.to_numpy()
            )
            yield batch.select(["node", "pivot", "copies"]).filter(
                2 * pivot_similarity >= 1 + similarity.threshold
            )

    assignments, row_count = materialize(pivots, "pivots")
    if not row_count:
        return literal_table(keyed_docs.sparkSession, [], _CLIQUES_SCHEMA)
    node_texts = materialize(
        _join_texts(assignments, keyed_docs).drop(ROW_KEY), "crowds"
    ).rows
    pivot_texts = lookup_join_by(
        assignments.select("pivot").distinct(),
        "pivot",
        node_texts.selectExpr("node", "text AS pivot_text"),
        "node",
        "inner",
    )
    cliques = map_large_rows(
        lookup_join(node_texts, pivot_texts, ["pivot"], "inner"),
        filter_near_pivot,
        _CLIQUES_SCHEMA,
    )
    return materialize(cliques, "cliques").rows


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("pivot").agg(
        F.min("node").alias("lowest"), F.sum("copies").alias("rows")
    )
    return lookup_join(cliques, totals, ["pivot"], "inner").selectExpr(
        "node", "lowest", "rows - copies AS links"
    )


def _assign_tiles(
    members: DataFrame, cliques: DataFrame, nodes: DataFrame, block_documents: int
) -> DataFrame:
    """Replicate each node and its signature to every tile that includes its block.

    The largest clique's blocks (``inner``) are numbered after the remaining blocks (``outer``).
    """
    with_pivot = lookup_join(members, cliques.drop("copies"), ["node"])
    clique_loads = with_pivot.groupBy("anchor", "pivot").agg(
        F.sum("load").alias("load")
    )
    largest_clique = F.max(when(col("pivot").isNotNull(), struct("load", "pivot")))
    inner_load = coalesce(largest_clique["load"], lit(0))
    layouts = clique_loads.groupBy("anchor").agg(
        largest_clique["pivot"].alias("inner_pivot"),
        _block_count(inner_load, block_documents).alias("inner"),
        _block_count(F.sum("load") - inner_load, block_documents).alias("outer"),
    )

    signatures = nodes.select("node", f"first.{ROW_KEY}", "copies", "bands", "sketch")
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = xxhash64("node")
    joined = lookup_join(
        lookup_join(with_pivot, layouts.filter(n_outer > 0), ["anchor"], "inner"),
        signatures,
        ["node"],
        "inner",
    )
    is_inner = col("pivot") == col("inner_pivot")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return joined.select(
        "*", block.alias("block"), explode(paired_blocks).alias("other")
    ).select(
        "anchor",
        least("block", "other").alias("left_block"),
        greatest("block", "other").alias("right_block"),
        "block",
        "owned",
        coalesce("pivot", -1 - col("node")).alias("clique"),
        *signatures.columns,
    )


def _per_tile(
    seats: DataFrame,
    order: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each tile's rows, sorted by block and then by the ``order`` column.

    Most tiles have only two or three rows, so they are streamed in sorted batches rather than sent individually.
    """
    num_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = seats.repartition(num_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", order
    )
    return map_large_rows(
        partitioned,
        lambda batches: coalesce_batches(
            map(work, iter_sorted_groups(batches, _TILE_KEYS))
        ),
        schema,
    )


def _prune_tile(tile: pa.RecordBatch, least_agreements: np.ndarray) -> pa.RecordBatch:
    """Prune a tile's candidate pairs and return the rows that are still part of a pair.

    ``seat`` is the row's index in the tile, and ``partners`` is a bitmap of the higher indices it is paired with.
    """
    block = tile["block"].to_numpy()
    n_rows = len(tile)
    left_rows, right_rows = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in _TILE_KEYS[1:]
    )
    bands = tile["bands"].flatten().to_numpy().reshape(n_rows, -1)
    sketches = flatten_column(tile["sketch"])[0].reshape(n_rows, -1)
    clique_ids = tile["clique"].to_numpy()

    adjacency = np.zeros((n_rows, n_rows), bool)
    for start in range(0, len(left_rows), _ROWS_PER_CHUNK):
        chunk = left_rows[start : start + _ROWS_PER_CHUNK]
        left, right = _owned_candidates(
            bands, tile["owned"].to_numpy(), clique_ids, chunk, right_rows
        )
        retained = prune_candidate_pairs(sketches, left, right, least_agreements)
        adjacency[left[retained], right[retained]] = True
    paired_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    bitmaps = np.packbits(adjacency[paired_rows], axis=1)
    return (
        tile.select([*_TILE_KEYS, "block", "node", ROW_KEY, "copies"])
        .take(paired_rows)
        .append_column("seat", pa.array(paired_rows))
        .append_column(
            "partners",
            to_binary_column(
                bitmaps, np.arange(len(paired_rows) + 1) * bitmaps.shape[1]
            ),
        )
    )


def _owned_candidates(
    bands: np.ndarray,
    owned_bands: np.ndarray,
    clique_ids: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose first shared band belongs to this neighbourhood, excluding pairs within a clique."""
    left_index = left_rows[:, None]
    band_matches = bands[left_index] == bands[right_rows]
    first_band = band_matches.argmax(axis=2)
    is_candidate = np.take_along_axis(band_matches, first_band[:, :, None], axis=2)[
        :, :, 0
    ] & (left_index < right_rows)
    is_owned = (owned_bands[left_index] >> first_band) & 1 == 1
    left, right = np.nonzero(
        is_candidate & is_owned & (clique_ids[left_index] != clique_ids[right_rows])
    )
    return left_rows[left], right_rows[right]


def _verify_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Verify a tile's pairs exactly and return each linked node's link count and minimum connected node in the tile."""
    row_indices, nodes, copies = (
        tile[name].to_numpy() for name in ("seat", "node", "copies")
    )
    adjacency = np.unpackbits(
        flatten_column(tile["partners"])[0].reshape(len(tile), -1), axis=1
    )
    left, right = np.nonzero(adjacency[:, row_indices])
    is_link = (
        exact_jaccard(
            *hash_shingles(tile["text"], similarity.shingle_words), left, right
        )
        >= similarity.threshold
    )
    left, right = left[is_link], right[is_link]

    link_counts = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return pa.record_batch(
        {"node": nodes, "lowest": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _build_duplicate_classes(nodes: DataFrame, verified: DataFrame) -> DataFrame:
    """Group linked or exactly duplicated texts into classes by connected component.

    Returns one row per such text with ``digest``, ``n_links``, ``class_size`` and ``first`` (the class's canonical row).
    """
    forest = (
        verified.filter("lowest < node")
        .selectExpr("node AS high", "lowest AS low")
        .distinct()
    )
    components = find_connected_components(forest).selectExpr(
        "high AS node", "low AS lowest", "0L AS links"
    )
    links_by_node = verified.unionByName(components).groupBy("node")
    node_stats = links_by_node.agg(
        F.min("lowest").alias("root"), F.sum("links").alias("links")
    )
    members = (
        lookup_join(
            nodes.select("node", "digest", "first", "copies"), node_stats, ["node"]
        )
        .filter("links > 0 OR copies > 1")
        .selectExpr(
            "*",
            "coalesce(root, node) AS class",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    classes = members.groupBy("class").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup_join(
        members.select("digest", "class", "n_links"), classes, ["class"], "inner"
    ).drop("class")
