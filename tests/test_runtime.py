import threading
from types import SimpleNamespace

import pytest

from martspark import runtime
from tests.helpers import get_physical_plan


def make_stub_session(master):
    """Return a minimal SparkSession stub with no shared directory configured."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_materialize_writes_to_shared_directory_and_truncates_lineage(spark):
    df, row_count = runtime.materialize(spark.range(3), "numbers")
    assert row_count == 3
    assert all(
        spark.conf.get(runtime.SHARED_DIR_SETTING) in file for file in df.inputFiles()
    )
    assert "Range" not in get_physical_plan(df)


def test_shared_directory_is_optional_only_in_local_mode():
    assert runtime.shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_stub_session("yarn"))


def test_steps_run_concurrently_and_inherit_caller_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    spark_context = spark.sparkContext

    def step():
        start_barrier.wait()
        return spark_context.getLocalProperty("spark.jobGroup.id")

    spark_context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert runtime.run_concurrently(spark, step, step) == ["nightly", "nightly"]
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)


def test_failing_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]


def test_cleanup_deletes_only_data_materialized_inside_context(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "shared_folder", lambda session: str(tmp_path))
    retained_df = runtime.materialize(spark.range(2), "kept").rows
    with runtime.releasing_copies(spark):
        runtime.run_concurrently(
            spark, lambda: runtime.materialize(retained_df, "released")
        )
        assert len(list(tmp_path.iterdir())) == 2
    assert [folder.name[:4] for folder in tmp_path.iterdir()] == [
        "kept"
    ] and retained_df.count() == 2
