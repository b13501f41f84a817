"""Test helpers for inspecting results, query plans and jobs."""

from __future__ import annotations

import contextlib
import inspect
import io
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

from martspark.catalog import Job, get_all_jobs


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises when a row is evaluated, to simulate a job failure."""
    return df.filter(assert_true(rand() > 1, "broken on purpose").isNull())


def get_standalone_jobs() -> set[str]:
    """Return the names of jobs whose only required parameters are ``spark`` and ``data_dir``."""

    def get_required_params(job: Job) -> list[str]:
        return [
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]

    return {
        name
        for name, job in get_all_jobs().items()
        if get_required_params(job) == ["spark", "data_dir"]
    }


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write, according to Spark's task metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A long-running session evicts skipped stages immediately, so ignore stages that have no info.
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )
