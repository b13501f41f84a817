"""Versioned tables with atomic, manifest-based commits.

Every load is an ordinary Spark write to a new directory. Only after the write completes is a small JSON
manifest committed, listing the directories that make up the new version::

    sales/_load=000000-1f0c9a2e/sales_date=2026-02-01/part-....parquet
    sales/_load=000001-77b04d13/sales_date=2026-02-01/part-....parquet
    sales/_versions/000000.json
    sales/_versions/000001.json

As a result, a job can read the table it overwrites, a failed load leaves the table unchanged, and earlier
versions stay readable. No data is deleted. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martspark.runtime import observe_row_count, literal_table
from martspark.sources.files import PARQUET, FileFormat, write_files
from martspark.sources.folders import Folder

Day = date | str
CommitMetadata = Mapping[str, Any]

# Spark's partition directory value for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPACT = "compact"
_OLDEST_READABLE_VERSION_KEY = "oldest_readable_version"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds commit metadata, which carries over to the next version."""

    number: int
    operation: str
    published_at: str
    rows_written: int
    schema: dict[str, Any]
    partition_by: list[str]
    folders: list[str]
    notes: dict[str, Any]

    def followed_by(
        self, operation: str, rows_written: int = 0, **changes: Any
    ) -> Version:
        """Return the next version as a copy of this one with ``changes`` applied."""
        now = datetime.now(UTC).isoformat()
        return replace(
            self,
            number=self.number + 1,
            operation=operation,
            published_at=now,
            rows_written=rows_written,
            **changes,
        )


_EMPTY_VERSION = Version(
    -1, "", "", 0, schema={}, partition_by=[], folders=[], notes={}
)


class Table:
    """A versioned, optionally partitioned table that supports overwrites and appends.

    Each task writes one file per partition value it holds. For more than a few partitions, see :func:`rebalance_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self._versions_seen = 0

    def version_count(self) -> int:
        """Count the versions. Their numbers are contiguous, so an exponential search avoids a directory listing."""
        count = self._versions_seen
        stride = 1
        while stride:
            if self._folder.holds(_version_file_path(count + stride - 1)):
                count += stride
                stride *= 2
            else:
                stride //= 2
        self._versions_seen = count
        return count

    def latest(self) -> Version | None:
        """Return the current version, or ``None`` before the first commit."""
        count = self.version_count()
        return self._read_version(count - 1) if count else None

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        count = self.version_count()
        resolved_number = count - 1 if version_number is None else version_number
        if not 0 <= resolved_number < count:
            raise LookupError(
                f"{self.path} has no version {'yet' if version_number is None else version_number}."
            )
        return self._read_version(resolved_number)

    def history(self) -> list[Version]:
        return [
            self._read_version(version_number)
            for version_number in range(self.version_count())
        ]

    def exists(self) -> bool:
        return self.version_count() > 0

    def has_rows(self) -> bool:
        latest = self.latest()
        return latest is not None and bool(latest.folders)

    def note(self, key: str) -> Any:
        """Return the latest commit metadata value for ``key``, or ``None`` if it is not set."""
        latest = self.latest()
        return None if latest is None else latest.notes.get(key)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the current one."""
        version = (
            self.version() if version_number is None else self._readable(version_number)
        )
        return self._scan(version, version.folders)

    def read_added(self, after_version: int | None) -> DataFrame:
        """Read the directories added since ``after_version``, or the whole table for ``None`` or -1."""
        seen_folders = (
            set()
            if after_version is None or after_version < 0
            else set(self.version(after_version).folders)
        )
        version = self.version()
        return self._scan(
            version,
            [folder for folder in version.folders if folder not in seen_folders],
        )

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, such as ``year=2016/month=1``, without listing other directories."""
        selected = set(partitions)
        version = self.version()
        return self._scan(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition_path(folder) in selected
            ],
        )

    def read_if_exists(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self._scan(latest, latest.folders)

    def replace(
        self,
        df: DataFrame,
        operation: str = "write",
        notes: CommitMetadata | None = None,
        *,
        retire_earlier: bool = False,
    ) -> Version:
        """Overwrite the table with ``df``. With ``retire_earlier``, older versions can no longer be read or restored."""
        if retire_earlier:
            notes = {
                **(notes or {}),
                _OLDEST_READABLE_VERSION_KEY: self.version_count(),
            }
        return self._load(df, operation, notes, keeps=lambda folder: False)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        operation: str,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Atomically drop ``partitions`` and append ``df``. Files in other partitions are left untouched."""
        dropped = set(partitions)
        return self._load(
            df,
            operation,
            notes,
            keeps=lambda folder: _parse_partition_path(folder) not in dropped,
        )

    def append(
        self,
        df: DataFrame,
        operation: str = "append",
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Append ``df`` without rewriting existing data."""
        return self._load(df, operation, notes, keeps=lambda folder: True)

    def restore(self, version_number: int) -> Version:
        """Restore an earlier snapshot as a new version, without copying data or losing history."""
        snapshot = replace(self._readable(version_number), number=self.version().number)
        return self._publish(snapshot.followed_by("restore"))

    def add_columns(
        self, columns_ddl: str, defaults: Mapping[str, str] | None = None
    ) -> Version:
        """Add any columns in ``columns_ddl`` that are missing from the schema, without rewriting data files.

        For existing rows, a new column reads as its SQL literal in ``defaults``, or null if it has none.
        """
        current = self.version()
        schema = StructType.fromJson(current.schema)
        missing_fields = [
            field
            for field in StructType.fromDDL(columns_ddl)
            if field.name not in schema.names
        ]
        if not missing_fields:
            return current
        for field in missing_fields:
            default = (defaults or {}).get(field.name)
            # Same metadata as ALTER TABLE ... DEFAULT sets: Spark uses it for files that lack the column.
            schema.add(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": default} if default else None,
            )
        return self._publish(
            current.followed_by("add_columns", schema=schema.jsonValue())
        )

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """Return the directories referenced only by older versions, for a retention policy to expire."""
        history = self.history()
        retained_folders = {
            folder
            for version in history[-retained_versions:]
            for folder in version.folders
        }
        all_folders = {folder for version in history for folder in version.folders}
        return [
            f"{self.path}/{folder}" for folder in sorted(all_folders - retained_folders)
        ]

    def _readable(self, version_number: int) -> Version:
        version = self.version(version_number)
        if version_number < (self.note(_OLDEST_READABLE_VERSION_KEY) or 0):
            raise LookupError(
                f"Version {version_number} of {self.path} has been retired."
            )
        return version

    def _read_version(self, version_number: int) -> Version:
        return Version(
            **json.loads(self._folder.read_text(_version_file_path(version_number)))
        )

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **self.file_format.read_options
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.load(paths, self.file_format.name).select(schema.names)

    def _load(
        self,
        df: DataFrame,
        operation: str,
        notes: CommitMetadata | None,
        keeps: Callable[[str], bool],
    ) -> Version:
        """Write ``df`` and commit it along with the existing directories that match the ``keeps`` predicate."""
        previous = self.latest() or _EMPTY_VERSION
        retained_folders = list(filter(keeps, previous.folders))
        if retained_folders:
            self._require_same_shape(previous, df)
        schema = StructType.fromJson(previous.schema) if retained_folders else df.schema
        load_folder = f"_load={previous.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        new_folders, row_count = self._write(df.select(schema.names), load_folder)
        version = previous.followed_by(
            operation,
            row_count,
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            folders=retained_folders + new_folders,
            notes={**previous.notes, **(notes or {})},
        )
        return self._publish(version)

    def _require_same_shape(self, version: Version, df: DataFrame) -> None:
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(version.schema)
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} holds {expected_types}, but the new rows have {dict(df.dtypes)}."
            )
        if self.partition_by != version.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {version.partition_by}, not by {self.partition_by}."
            )

    def _write(self, df: DataFrame, load_folder: str) -> tuple[list[str], int]:
        """Write ``df`` under ``load_folder`` and return the data directories and the row count."""
        observed_df, get_row_count = observe_row_count(df)
        write_files(
            observed_df,
            f"{self.path}/{load_folder}",
            self.file_format,
            self.partition_by,
        )
        row_count = get_row_count()
        folders = [load_folder] if row_count else []
        for _ in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names(folder)
                if "=" in name
            ]
        return folders, row_count

    def _publish(self, version: Version) -> Version:
        self._folder.add_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        return version


class DailyTable(Table):
    """A table partitioned by a date column, whose daily partitions can be overwritten individually.

    Days are passed as dates or ISO strings and returned as ISO strings. Rows with a null date go to
    ``NULL_PARTITION``.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str):
        super().__init__(spark, path, partition_by=[day_column])
        self.day_column = day_column

    def days(self) -> list[str]:
        """Return the days that contain data."""
        latest = self.latest()
        return (
            sorted({_parse_partition_day(folder) for folder in latest.folders})
            if latest
            else []
        )

    def days_changed_since(self, version_number: int | None) -> list[str]:
        """Return the days written or dropped since a version, ignoring compaction, or all days for ``None``."""
        if version_number is None:
            return self.days()
        changed_folders: set[str] = set()
        for previous, current in pairwise(
            map(self._read_version, range(version_number, self.version_count()))
        ):
            if current.operation != COMPACT:
                changed_folders |= set(previous.folders) ^ set(current.folders)
        return sorted(set(map(_parse_partition_day, changed_folders)))

    def read_days(self, days: Iterable[Day]) -> DataFrame:
        """Read the partitions for ``days`` without listing other directories."""
        return self.read_partitions(self._partitions(days))

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[Day],
        notes: CommitMetadata | None = None,
        operation: str = "replace_days",
    ) -> Version:
        """Atomically drop ``days`` and append ``df``. A listed day with no rows in ``df`` ends up empty."""
        return self.replace_partitions(df, self._partitions(days), operation, notes)

    def revise_days(
        self, retained_df: DataFrame, new_df: DataFrame, days: Iterable[Day]
    ) -> Version:
        """Overwrite ``days`` with retained and new rows. ``retained_df`` is already split by day and is not shuffled."""
        df = retained_df.unionByName(rebalance_by(new_df, self.day_column))
        table_without_rebalance = Table(self.spark, self.path, self.partition_by)
        return table_without_rebalance.replace_partitions(
            df, self._partitions(days), "replace_days"
        )

    def _partitions(self, days: Iterable[Day]) -> list[str]:
        return [f"{self.day_column}={day}" for day in days]

    def _write(self, df: DataFrame, load_folder: str) -> tuple[list[str], int]:
        return super()._write(rebalance_by(df, self.day_column), load_folder)


def rebalance_by(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by the partition columns so that each partition is written as a few evenly sized files.

    Unlike a repartition, this coalesces small partitions and splits skewed ones across tasks.
    """
    return df.hint("rebalance", *partition_columns)


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:06d}.json"


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
