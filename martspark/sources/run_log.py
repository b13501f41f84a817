"""Append-only audit log of pipeline runs."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from martspark.runtime import literal_table
from martspark.sources.folders import Folder
from martspark.sources.tables import Day, Table

logger = logging.getLogger(__name__)

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"

LOG_SCHEMA = """
    log_id bigint, run_id string, step_name string, logical_date date, attempt_no int, status string,
    rows_received bigint, rows_loaded bigint, message string, source string,
    started_at timestamp_ntz, finished_at timestamp_ntz"""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class LogEntry:
    """The outcome of a single step attempt. Daily steps have one entry per logical date."""

    step_name: str
    logical_date: Day | None = None
    status: str = SUCCESS
    rows_received: int | None = None
    rows_loaded: int = 0
    message: str | None = None
    source: str | None = None
    attempt_no: int = 1
    started_at: datetime = field(default_factory=utc_now)


class RunLog:
    """A run log stored as JSON Lines files and read as one table. Each instance has its own run ID.

    Entries are written without a Spark job, so even cluster failures are recorded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.run_id = str(uuid.uuid4())
        self._entries = Folder(spark, f"{path}/entries")
        self._inherited = Table(spark, f"{path}/inherited")

    def record(self, entries: Iterable[LogEntry]) -> None:
        """Append entries, setting ``finished_at`` to the current time."""
        first_id = time.time_ns()
        run_metadata = {"run_id": self.run_id, "finished_at": utc_now()}
        lines = [
            json.dumps(
                {"log_id": log_id, **run_metadata, **asdict(entry)},
                default=lambda value: value.isoformat(),
            )
            for log_id, entry in enumerate(entries, first_id)
        ]
        for line in lines:
            logger.info(line)
        if lines:
            self._entries.add_text(
                f"{first_id}-{uuid.uuid4().hex[:8]}.jsonl", "\n".join(lines)
            )

    def skip(
        self, step_name: str, message: str, logical_date: Day | None = None
    ) -> None:
        self.record([LogEntry(step_name, logical_date, SKIPPED, message=message)])

    @contextmanager
    def step(
        self, step_name: str, logical_date: Day | None = None, source: str | None = None
    ) -> Iterator[LogEntry]:
        """Log the block as one step. Set ``rows_loaded`` on the yielded entry; exceptions are logged and re-raised."""
        with self.recording([LogEntry(step_name, logical_date, source=source)]) as (
            entry,
        ):
            yield entry

    @contextmanager
    def recording(self, entries: list[LogEntry]) -> Iterator[list[LogEntry]]:
        """Record the entries on exit, marking them all as errors if the block raises."""
        try:
            yield entries
        except BaseException as error:
            for entry in entries:
                entry.status = ERROR
                entry.rows_loaded = 0
                entry.message = f"{type(error).__name__}: {error}"
            raise
        finally:
            self.record(entries)

    def continue_from(self, legacy_log_df: DataFrame) -> None:
        """Import the run history from another system. This is a no-op after the first import."""
        if not self._inherited.exists():
            self._inherited.replace(legacy_log_df)

    def read(self) -> DataFrame:
        """Return the entries of all runs, including any imported history."""
        if self._entries.exists():
            entries_df = self.spark.read.schema(LOG_SCHEMA).json(self._entries.path)
        else:
            entries_df = literal_table(self.spark, [], LOG_SCHEMA)
        legacy_log_df = self._inherited.read_if_exists()
        return (
            entries_df
            if legacy_log_df is None
            else entries_df.unionByName(legacy_log_df, allowMissingColumns=True)
        )
