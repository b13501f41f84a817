"""Runtime helpers for Spark jobs: shared temporary storage, session config and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_local_temp_dir_lock = threading.Lock()
_materialized_paths: ContextVar[list[str] | None] = ContextVar(
    "copies_to_release", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="martspark-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    with _local_temp_dir_lock:
        return f"file:{Path(_get_local_temp_dir().name).as_posix()}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed DataFrame and a row count getter. Call the getter only after writing the DataFrame."""
    observation = Observation()
    return (
        rows.observe(observation, expr("count(*) AS rows")),
        lambda: observation.get["rows"],
    )


class Materialized(NamedTuple):
    rows: DataFrame
    row_count: int


def materialize(
    rows: DataFrame, label: str, parquet_options: Mapping[str, str] | None = None
) -> Materialized:
    """Write a DataFrame to Parquet in the shared directory and read it back for reuse.

    The result has no lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    observed_df, get_row_count = observe_row_count(rows)
    observed_df.write.options(**(parquet_options or {})).parquet(path)
    if (tracked_paths := _materialized_paths.get()) is not None:
        tracked_paths.append(path)
    return Materialized(spark.read.schema(rows.schema).parquet(path), get_row_count())


@contextmanager
def releasing_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files :func:`materialize` wrote in the block. Write all results before leaving it."""
    tracked_paths: list[str] = []
    token = _materialized_paths.set(tracked_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for hadoop_path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), tracked_paths
        ):
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory values, such as a holiday calendar.

    The data is transferred through Arrow, so Spark knows its size and needs no Python worker to read it.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
