"""Read file streams and run streaming queries with a file sink or ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from martspark.runtime import literal_table, releasing_copies
from martspark.sources.files import PARQUET, FileFormat
from martspark.sources.tables import CommitMetadata, Table
from martspark.sources.warehouse import Warehouse

_LAST_BATCH_ID_KEY = "last_batch_id"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: FileFormat = PARQUET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``path`` recursively, reading each file once, oldest first."""
    # By default Spark skips files over a week older than the newest, such as copies that preserve their timestamp.
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        **file_format.read_options,
    }
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return (
        spark.readStream.schema(schema).options(**options).load(path, file_format.name)
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries, storing their checkpoints in the warehouse alongside the output tables.

    By default a query processes the available data and stops. With an ``interval`` such as ``"5 minutes"``
    it keeps running on a processing-time trigger.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append_to_files(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append the stream to the Parquet directory ``name`` exactly once and return the directory's full contents."""
        path = self.warehouse.path(name)
        self._run(name, stream_df.writeStream.format("parquet").option("path", path))
        return self.warehouse.spark.read.schema(stream_df.schema).parquet(path)

    def maintain(
        self,
        table: Table,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Pass each micro-batch and its ID to ``process_batch``, which writes ``table``, and return the table's rows.

        After a crash the last batch is replayed. If no data has arrived yet, an empty batch with ID -1
        is processed to create the table.
        """

        def process_and_release(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_copies(table.spark):
                process_batch(batch_df, batch_id)

        name = table.path.removeprefix(f"{self.warehouse.root}/")
        self._run(name, stream_df.writeStream.foreachBatch(process_and_release))
        if not table.exists():
            process_batch(literal_table(table.spark, [], stream_df.schema), -1)
        return table.read()

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=self.warehouse.path(f"progress/{name}")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch or a later one was committed to the table with :func:`build_batch_metadata`."""
    last_batch_id = table.note(_LAST_BATCH_ID_KEY)
    return last_batch_id is not None and last_batch_id >= batch_id


def build_batch_metadata(batch_id: int) -> CommitMetadata:
    """Build the metadata to commit with a batch's rows so that replays can be detected."""
    return {_LAST_BATCH_ID_KEY: batch_id}
