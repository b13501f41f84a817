"""Order-preserving sequence packing for training data, with split points chosen by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from martspark.llm.batches import (
    to_binary_column,
    rebatch_by_bytes,
    flatten_column,
    split_batches_by_key,
    map_large_rows,
    concat_ranges,
)
from martspark.llm.tokens import ENCODING_BATCH_BYTES, Encoder, broadcast_vocabulary
from martspark.runtime import materialize

RUN_BYTES = 4 << 20
MAX_RUNS = 100_000
_SAMPLES_PER_RUN = 8
_SOLVER_BATCH_BYTES = 16 << 20
_OUTPUT_BATCH_BYTES = 1 << 20
_SORT_KEY_DTYPE = np.dtype([("order", "i8"), ("tie", "i8")])


@dataclass(frozen=True)
class SplitPenalties:
    """Cost, in padding tokens, of splitting a document at a sentence boundary or inside an oversized sentence."""

    sentence: int = 16
    token: int = 256


def pack_documents(
    documents: DataFrame,
    max_length: int,
    eos_token_id: int,
    *,
    penalties: SplitPenalties = SplitPenalties(),
    tokenizer_path: str | None = None,
    run_bytes: int = RUN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and pack them into sequences of up to ``max_length`` tokens.

    Documents are ordered by their integer IDs and range-partitioned into runs of about ``run_bytes`` of text (larger
    if there would be more than ``MAX_RUNS``). Within a run, split points minimize padding plus ``penalties``.
    A sentence is split only if it exceeds ``max_length``. The result does not depend on the input partitioning.

    Returns one row per document piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` (increasing, not consecutive) and ``offset`` in that
    sequence. Null or empty text yields only the EOS token. Null IDs sort first, ties on ID are broken by text hash,
    duplicate rows are each packed, and other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("A window holds at least one id.")
    text = coalesce(text_column, lit(""))
    texts_df = documents.select(
        col(id_column).alias("doc_id"),
        coalesce(col(id_column).cast("long"), lit(np.iinfo(np.int64).min)).alias(
            "order"
        ),
        xxhash64(text).alias("tie"),
        text.alias("text"),
    )
    spark = documents.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    run_boundaries = spark.sparkContext.broadcast(
        _sample_run_boundaries(texts_df, run_bytes)
    )
    driver_encoder = Encoder(vocabulary.value)
    dtype = driver_encoder.dtype
    is_sentence_end = _sentence_end_mask(driver_encoder.tokenizer, eos_token_id)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in rebatch_by_bytes(batches, "text", ENCODING_BATCH_BYTES):
            run_ids = pa.array(
                np.searchsorted(
                    run_boundaries.value, _extract_sort_keys(batch), "right"
                )
            )
            token_ids = to_binary_column(*encoder.encode(batch["text"], eos_token_id))
            yield batch.drop_columns("text").append_column(
                "run", run_ids
            ).append_column("ids", token_ids)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (run_id,), slices in groupby(
            split_batches_by_key(batches, ["run"]), itemgetter(0)
        ):
            next_sequence_id = run_id << 32
            for batch in rebatch_by_bytes(
                map(itemgetter(1), slices), "ids", _SOLVER_BATCH_BYTES
            ):
                token_ids, offsets = flatten_column(batch["ids"], dtype)
                splits = find_optimal_splits(
                    *find_split_candidates(
                        is_sentence_end[token_ids], offsets, max_length, penalties
                    ),
                    max_length,
                )
                pieces = _build_pieces_batch(
                    batch["doc_id"], token_ids, offsets, splits, next_sequence_id
                )
                yield from rebatch_by_bytes([pieces], "ids", _OUTPUT_BATCH_BYTES)
                next_sequence_id += len(splits) - 1

    tokenized_df = map_large_rows(
        texts_df,
        tokenize,
        f"{texts_df.drop('text').schema.toDDL()}, run long, ids binary",
    )
    piece_schema = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    runs_df = tokenized_df.repartition("run").sortWithinPartitions(
        "run", "order", "tie"
    )
    return map_large_rows(
        runs_df, pack, f"{texts_df.select('doc_id').schema.toDDL()}, {piece_schema}"
    )


def find_split_candidates(
    is_sentence_end: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split positions and their penalties, given a sentence-end mask and the document offsets."""
    split_type = np.zeros(len(is_sentence_end) + 1, np.int8)
    split_type[1:][is_sentence_end] = 2
    split_type[offsets] = 1
    boundaries = np.flatnonzero(split_type)
    oversized = np.flatnonzero(np.diff(boundaries) > max_length)
    split_type[
        concat_ranges(boundaries[oversized] + 1, np.diff(boundaries)[oversized] - 1)
    ] = 3
    positions = np.flatnonzero(split_type)
    return (
        positions,
        np.array([0, 0, penalties.sentence, penalties.token])[split_type[positions]],
    )


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the minimum-cost subset of ``positions`` that includes both ends and has no gap above ``max_length``.

    Total padding for k sequences is ``k * max_length`` minus a constant, so a split costs ``max_length`` plus its
    penalty plus the minimum cost among the splits up to ``max_length`` before it. A monotonic queue computes this
    sliding-window minimum in linear time.
    """
    candidates = positions.tolist()
    split_costs = (penalties + max_length).tolist()
    costs, predecessors, queue = [0], [0], deque([0])
    for i in range(1, len(candidates)):
        window_start = candidates[i] - max_length
        while candidates[queue[0]] < window_start:
            queue.popleft()
        cost = costs[queue[0]] + split_costs[i]
        predecessors.append(queue[0])
        costs.append(cost)
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    selected = [len(candidates) - 1]
    while selected[-1]:
        selected.append(predecessors[selected[-1]])
    return positions[selected[::-1]]


def _sample_run_boundaries(texts_df: DataFrame, run_bytes: int) -> np.ndarray:
    """Return run boundaries by taking every n-th sort key from a size-weighted hash sample of the documents."""
    sizes_df = materialize(
        texts_df.select("order", "tie", (octet_length("text") + 1).alias("size")),
        "sizes",
    ).rows
    [(total_bytes,)] = sizes_df.agg(coalesce(F.sum("size"), lit(0))).collect()
    bytes_per_sample = max(run_bytes, total_bytes / MAX_RUNS) / _SAMPLES_PER_RUN
    uniform_hash = pmod(xxhash64("order", "tie"), 1 << 53) / (1 << 53)
    sample_df = (
        sizes_df.filter(uniform_hash * bytes_per_sample < col("size"))
        .select(*_SORT_KEY_DTYPE.names)
        .distinct()
    )
    return np.sort(_extract_sort_keys(sample_df.toArrow()))[
        _SAMPLES_PER_RUN::_SAMPLES_PER_RUN
    ]


def _extract_sort_keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        np.column_stack([table[name].to_numpy() for name in _SORT_KEY_DTYPE.names])
        .view(_SORT_KEY_DTYPE)
        .ravel()
    )


def _sentence_end_mask(tokenizer: Tokenizer, eos_token_id: int) -> np.ndarray:
    """Flag the token IDs whose text ends in a newline or sentence-ending punctuation, ignoring closing quotes."""
    token_texts = tokenizer.decode_batch(
        [
            [token_id]
            for token_id in range(max(tokenizer.get_vocab_size(), eos_token_id + 1))
        ]
    )
    return np.array(
        [
            token_text.rstrip(" \"')").endswith(tuple(".!?。！？\n"))
            for token_text in token_texts
        ]
    )


def _build_pieces_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    bounds = np.union1d(offsets, splits)
    doc_index, sequence_index = (
        np.searchsorted(starts, bounds[:-1], "right") - 1
        for starts in (offsets, splits)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": bounds[:-1] - offsets[doc_index],
            "length": np.diff(bounds),
            "ids": to_binary_column(token_ids.astype("<u4"), bounds),
            "doc_tokens": np.diff(offsets)[doc_index],
            "sequence_id": first_sequence_id + sequence_index,
            "offset": bounds[:-1] - splits[sequence_index],
        }
    )
