"""The warehouse: a root directory holding the tables and run log for a set of jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martspark.functions.dates import timestamp_ntz_literal
from martspark.runtime import run_concurrently, new_temp_path
from martspark.sources.files import PARQUET, FileFormat
from martspark.sources.run_log import RunLog, utc_now
from martspark.sources.tables import DailyTable, CommitMetadata, Table


class Warehouse:
    """Tables named by layer, such as ``staging/orders``, under one root folder.

    Without a ``root`` the warehouse is a new, empty one in the session's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_temp_path(spark, "warehouse")).rstrip("/")
        self.log = RunLog(spark, self.path("run_log"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> Table:
        return Table(self.spark, self.path(name), partition_by, file_format)

    def daily_table(self, name: str, day_column: str) -> DailyTable:
        return DailyTable(self.spark, self.path(name), day_column)

    def as_stored(self, name: str) -> Table:
        """Open an existing table with the partitioning recorded in its current version."""
        version = self.table(name).version()
        partition_types = [
            field["type"]
            for field in version.schema["fields"]
            if field["name"] in version.partition_by
        ]
        if partition_types == ["date"]:
            return self.daily_table(name, *version.partition_by)
        return self.table(name, version.partition_by)

    def refresh(
        self, name: str, df: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite a table, log the step with its row count and read the table back."""
        table = self.table(name)
        with self.log.step(f"refresh {name}") as log_entry:
            log_entry.rows_loaded = table.replace(df, notes=notes).rows_written
        return table.read()

    def refresh_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.refresh, *table) for table in tables.items())
        )

    def save_as_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` in the session catalog, overwriting any table of that name, and read it back."""
        location = self.path(f"catalog/{name}/{uuid.uuid4().hex[:8]}")
        df.write.saveAsTable(name, format="parquet", mode="overwrite", path=location)
        return self.spark.table(name)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def add_load_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a ``loaded_at`` column with the load timestamp in UTC."""
    return df.withColumn("loaded_at", timestamp_ntz_literal(loaded_at or utc_now()))


def sanitize_identifier(text: str) -> str:
    """Lowercase ``text`` and replace characters outside ``[a-z0-9_]`` with underscores, for use in a table name."""
    return re.sub("[^a-z0-9_]", "_", text.lower())
