"""Task-side helpers for Arrow batches: size-bounded rebatching, sorted grouping and NumPy views of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def map_large_rows(
    df: DataFrame, func: BatchTransform, schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` to rows that contain full documents.

    Spark's default batch of up to 64 MB is buffered several times off-heap, and the executor retains those
    buffers. A smaller batch size is therefore set on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, "2m")
    return df.mapInArrow(func, schema)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` item ranges totaling at most ``max_size``, or a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def flatten_column(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-null string or binary column as a flat ``dtype`` array and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of :func:`flatten_column`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes`` of ``column``. An oversized row gets its own batch.

    Output batch boundaries depend only on the rows, not on how the input was batched.
    """
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = flatten_column(batch[column])[1] + 8 * np.arange(len(batch) + 1)
        start = 0
        while start < len(batch):
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1,
                start + (not buffer),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            if stop < len(batch):
                full_batch = _concat_batches(buffer)
                buffer = []
                remaining_bytes = max_bytes
                yield full_batch
            start = stop
    if buffer:
        yield _concat_batches(buffer)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches sorted by the integer columns ``keys`` at each key change, yielding ``(key, slice)`` pairs."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start].tolist()), batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``keys``. The caller must ensure group sizes are bounded."""
    buffer, current_key = [], None
    for key, batch in split_batches_by_key(batches, keys):
        if buffer and key != current_key:
            yield _concat_batches(buffer)
            buffer = []
        buffer.append(batch)
        current_key = key
    if buffer:
        yield _concat_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Merge small batches, since each batch that a task returns to Spark has a fixed overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield _concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
