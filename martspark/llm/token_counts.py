"""Compute document lengths in flat, unindexed token files by scanning for the end-of-document (EOS) token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    raise_error,
    sequence,
    when,
)

from martspark.llm.storage import list_files, open_file
from martspark.runtime import materialize

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    folder: str,
    eos_token_id: int,
    *,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the files under ``folder``, which hold raw token IDs of NumPy type ``dtype``.

    Returns one row per document with ``path``, ``doc_no`` (zero-based within the file), ``start`` (token offset),
    ``n_tokens`` (excluding the EOS token) and ``is_closed``. Blocks are scanned independently regardless of file
    size. A prefix scan over per-block summaries then gives the offset and number of each block's first document.

    Consecutive EOS tokens delimit an empty document. Tokens after a file's last EOS token form a document with
    ``is_closed`` false. Empty files and folders produce no rows. A file truncated mid-token fails the job.
    """
    token_bytes = np.dtype(dtype).itemsize
    truncation_error = raise_error(
        concat("path", lit(f" does not consist of whole {token_bytes}-byte ids."))
    )
    file_tokens = when(
        col("length") % token_bytes == 0, expr(f"length div {token_bytes}")
    ).otherwise(truncation_error)
    files_df = (
        list_files(spark, folder, pattern)
        .filter("length > 0")
        .select("path", file_tokens.alias("file_tokens"))
    )
    block_starts = explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    blocks_df = files_df.withColumn("block_start", block_starts)

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                with open_file(block["path"]) as file:
                    num_tokens = min(
                        block_tokens, block["file_tokens"] - block["block_start"]
                    )
                    token_ids = np.frombuffer(
                        file.read_at(
                            num_tokens * token_bytes, block["block_start"] * token_bytes
                        ),
                        dtype,
                    )
                eos_offsets = (
                    np.flatnonzero(token_ids == eos_token_id) + block["block_start"]
                )
                yield batch.slice(i, 1).append_column(
                    "ends", pa.array([eos_offsets], pa.list_(pa.int64()))
                )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks_df.count() // _BLOCKS_PER_TASK
    )
    partitioned_df = blocks_df.repartition(num_partitions, "path", "block_start")
    schema = "path string, file_tokens long, block_start long, ends array<long>"
    return _merge_block_results(
        materialize(partitioned_df.mapInArrow(scan_blocks, schema), "separators").rows,
        block_tokens,
    )


def _merge_block_results(scanned_df: DataFrame, block_tokens: int) -> DataFrame:
    summaries_df = scanned_df.selectExpr(
        "path", "block_start", "size(ends) AS found", "array_max(ends) AS last_end"
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = summaries_df.select(
        "path",
        "block_start",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    is_unterminated = expr(
        f"block_start + {block_tokens} >= file_tokens AND coalesce(array_max(ends), end_before) < file_tokens - 1"
    )
    end_offsets = when(
        is_unterminated, array_append("ends", col("file_tokens"))
    ).otherwise(col("ends"))
    blocks_df = scanned_df.join(prefix_df, ["path", "block_start"]).withColumn(
        "ends", end_offsets
    )
    bounds = expr(
        "transform(ends, (end, at) -> struct(coalesce(get(ends, at - 1), end_before) + 1 AS start, end))"
    )
    documents_df = blocks_df.select(
        "path",
        "file_tokens",
        "documents_before",
        posexplode(bounds).alias("at", "bounds"),
    )
    return documents_df.selectExpr(
        "path",
        "documents_before + at AS doc_no",
        "bounds.start",
        "bounds.end - bounds.start AS n_tokens",
        "bounds.end < file_tokens AS is_closed",
    )
