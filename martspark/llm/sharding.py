"""Consistent hashing with bounded loads, based on Mirrokni, Thorup and Zadimoghaddam (2018)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from martspark.llm.rows import ROW_KEY, row_key
from martspark.llm.words import GOLDEN_RATIO_64, mix64
from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

VIRTUAL_NODES = 1024
# Approximate bucket count across all shards. Each shard's candidate rows are numbered per bucket (the "lane" column).
_NUM_BUCKETS = 1 << 14
_LARGE_GROUP_ROWS = 1000


class HashRing:
    """A 64-bit hash ring with ``virtual_nodes`` points per shard, placed independently of the other shards."""

    def __init__(self, shard_ids: Sequence[int], virtual_nodes: int):
        owners = np.repeat(np.array(shard_ids, np.uint64), virtual_nodes)
        points = mix64(
            (owners << 32)
            + np.tile(np.arange(virtual_nodes, dtype=np.uint64), len(shard_ids))
            + GOLDEN_RATIO_64
        )
        order = np.argsort(points.view(np.int64))
        self._points = points.view(np.int64)[order]
        self._owners = owners[order].astype(np.int32)

    def shard_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the shard that owns the first virtual node clockwise from each position."""
        return self._owners[
            np.searchsorted(self._points, positions) % len(self._points)
        ]


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to one of ``num_shards`` shards, each capped at ``1 + slack`` times an even share of the rows.

    A row's ring position is the hash of its text. Each pass maps the pending rows to the next shard clockwise with
    spare capacity and carries any overflow into the next pass. Every pass but the last fills a shard, and only a
    few percent of rows overflow. With no slack, row counts differ by at most one. Adding a shard moves little more
    than that shard's share. Duplicate texts are assigned first, so they stay colocated unless the duplicates alone
    exceed the shard's capacity.

    Returns one row per input row with ``doc_id``, ``row_key``, ``text_bytes``, ``text_crc32``, ``shard``, ``slot``
    (consecutive from 0 within the shard) and ``overflowed``. Null text is treated as empty, null and duplicate IDs
    are assigned like any other, and other columns are ignored. The text is read once and never shuffled.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Give at least one shard and one virtual node, and no negative slack."
        )
    text = coalesce(text_column, lit(""))
    metadata_df = documents.select(
        col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias(ROW_KEY),
        octet_length(text).cast("long").alias("text_bytes"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("position"),
    )
    keys_df, row_count = materialize(
        metadata_df.withColumn("serial", monotonically_increasing_id()), "ring-keys"
    )
    capacities = _shard_capacities(row_count, num_shards, slack)
    loads = np.zeros(num_shards, np.int64)

    pending_df = _assign_buckets(keys_df, max(1, _NUM_BUCKETS // num_shards))
    assigned_dfs = []
    has_overflow = True
    while has_overflow:
        ring = HashRing(np.flatnonzero(loads < capacities), virtual_nodes)
        candidates_df = materialize(
            _assign_candidate_shards(pending_df, ring), "applicants"
        ).rows
        slots_df = materialize(_assign_slots(candidates_df, loads), "slots").rows
        within_capacity = col("slot") < lit(capacities)[col("shard")]
        assigned_dfs.append(
            slots_df.filter(within_capacity).withColumn(
                "overflowed", lit(bool(assigned_dfs))
            )
        )
        pending_df = slots_df.filter(~within_capacity).drop("shard", "slot")
        for shard, candidate_count in candidates_df.groupBy("shard").count().collect():
            loads[shard] += candidate_count
        has_overflow = (loads > capacities).any()
        loads = np.minimum(loads, capacities)
    columns = metadata_df.drop("position").columns
    return reduce(DataFrame.unionByName, assigned_dfs).select(
        *columns, "shard", "slot", "overflowed"
    )


def _shard_capacities(row_count: int, num_shards: int, slack: float) -> np.ndarray:
    balanced_counts = row_count // num_shards + (
        np.arange(num_shards) < row_count % num_shards
    )
    return np.maximum(balanced_counts, math.floor((1 + slack) * row_count / num_shards))


def _assign_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add the ``lane`` bucket that sets assignment priority: small duplicate groups, large ones, then unique texts.

    Exact duplicate rows are interchangeable, so they can safely be salted across buckets by physical position.
    """
    groups_df = df.groupBy("position").agg(
        count("*").alias("copies"),
        (F.min(f"{ROW_KEY}.hash") == F.max(f"{ROW_KEY}.hash")).alias("is_one_row"),
    )
    tier = (
        when(col("copies") <= _LARGE_GROUP_ROWS, 0)
        .when(col("copies") > _LARGE_GROUP_ROWS, 1)
        .otherwise(2)
    )
    bucket_hash = when(col("is_one_row") & (tier == 1), xxhash64("serial")).otherwise(
        col(f"{ROW_KEY}.hash")
    )
    with_counts_df = lookup_join(df, groups_df.filter("copies > 1"), ["position"])
    return with_counts_df.withColumn(
        "lane", tier * num_buckets + pmod(bucket_hash, num_buckets)
    ).drop("copies", "is_one_row", "serial")


def _assign_candidate_shards(pending_df: DataFrame, ring: HashRing) -> DataFrame:
    def add_shard_column(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "shard", pa.array(ring.shard_of(batch["position"].to_numpy()))
            )

    return pending_df.mapInArrow(
        add_shard_column, f"{pending_df.schema.toDDL()}, shard int"
    )


def _assign_slots(candidates_df: DataFrame, loads: np.ndarray) -> DataFrame:
    """Number each shard's candidates starting at its current load, sorting per bucket rather than per shard."""
    bucket_counts_df = candidates_df.groupBy("shard", "lane").count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = bucket_counts_df.select(
        "shard", "lane", (lit(loads)[col("shard")] + preceding_rows).alias("lane_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy(ROW_KEY)
    )
    numbered_df = candidates_df.withColumn("slot", row_number).join(
        broadcast(offsets_df), ["shard", "lane"]
    )
    return numbered_df.withColumn("slot", col("lane_start") + col("slot") - 1).drop(
        "lane_start"
    )
