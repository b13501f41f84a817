from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from martspark.sources.folders import Folder
from martspark.sources.tables import rebalance_by
from martspark.sources.warehouse import Warehouse, sanitize_identifier
from tests.helpers import inject_failure, collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (2, 3, 4))


def test_table_can_be_overwritten_while_reading_from_itself(warehouse, spark):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"), "update")
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]
    assert collect_sorted_rows(table.read(0)) == [(0,), (1,)]


@pytest.mark.parametrize("load", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(warehouse, spark, load):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        getattr(table, load)(inject_failure(spark.range(5)))
    assert table.version_count() == 1
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_restore_adds_version_and_preserves_history(warehouse, spark):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    table.append(spark.range(5, 6))
    table.restore(0)
    assert [version.operation for version in table.history()] == [
        "write",
        "append",
        "restore",
    ]
    assert [
        collect_sorted_rows(table.read(version_number)) for version_number in (1, 2)
    ] == [[(0,), (5,)], [(0,)]]


def test_new_and_existing_readers_see_latest_version(warehouse, spark):
    writer = warehouse.table("numbers")
    reader = warehouse.table("numbers")
    writer.replace(spark.range(1))
    for expected_version in range(1, 20):
        writer.restore(0)
        assert (
            warehouse.table("numbers").version().number
            == reader.version().number
            == expected_version
        )


def test_reading_missing_table_or_version_raises(warehouse, spark):
    table = warehouse.table("numbers")
    with pytest.raises(LookupError, match="no version yet"):
        table.read()
    table.replace(spark.range(0))
    assert table.exists() and not table.has_rows()
    assert table.read().dtypes == [("id", "bigint")]
    with pytest.raises(LookupError, match="no version 3"):
        table.read(3)


def test_add_columns_applies_defaults_only_to_existing_rows_without_rewriting_files(
    warehouse, frame
):
    table = warehouse.table("users")
    table.replace(frame([(1,)], "id int"))
    old_files = set(table.read().inputFiles())
    for _ in range(2):
        table.add_columns(
            "phone string, company string", defaults={"company": "'Unknown'"}
        )
    table.append(frame([(None, "12", 2)], "company string, phone string, id int"))
    assert collect_sorted_rows(table.read()) == [(1, None, "Unknown"), (2, "12", None)]
    assert collect_sorted_rows(table.read().filter("company = 'Unknown'"), "id") == [
        (1,)
    ]
    assert [version.operation for version in table.history()] == [
        "write",
        "add_columns",
        "append",
    ]
    assert old_files < set(table.read().inputFiles())
    assert table.read(0).columns == ["id"]


def test_append_rejects_schema_or_partitioning_mismatch(warehouse, frame):
    table = warehouse.table("users")
    table.replace(frame([(1,)], "id int"))
    with pytest.raises(ValueError, match="new rows have"):
        table.append(frame([("1",)], "id string"))
    with pytest.raises(ValueError, match="is partitioned by"):
        warehouse.table("users", partition_by=["id"]).append(frame([(2,)], "id int"))


def test_replace_days_drops_emptied_partitions_and_preserves_others(warehouse, frame):
    table = warehouse.daily_table("sales", "day")
    schema = "day date, amount int"
    table.replace(
        frame([(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], schema), notes={"mark": 7}
    )
    monday_files = table.read_days([MONDAY]).inputFiles()
    table.replace_days(frame([(TUESDAY, 20)], schema), [TUESDAY, WEDNESDAY])
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 20)]
    assert table.read_days([MONDAY]).inputFiles() == monday_files
    assert table.note("mark") == 7
    assert [folder[-10:] for folder in table.unused_folders()] == [
        str(TUESDAY),
        str(WEDNESDAY),
    ]


def test_rebalance_writes_one_file_per_small_partition(warehouse, spark):
    table = warehouse.table("numbers", partition_by=["part"])
    table.replace(
        rebalance_by(
            spark.range(90, numPartitions=6).selectExpr(
                "id", "nullif(id % 3, 0) AS part"
            ),
            "part",
        )
    )
    assert len(table.read().inputFiles()) == 3
    assert collect_sorted_rows(table.read().groupBy("part").count()) == [
        (None, 30),
        (1, 30),
        (2, 30),
    ]


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("note.json", "first ž")
    with pytest.raises(FileExistsError):
        folder.add_text("note.json", "second")
    assert (folder.names(), folder.read_text("note.json")) == (["note.json"], "first ž")


def test_run_log_records_successes_and_failures_across_runs(warehouse, spark):
    warehouse.refresh("numbers", spark.range(3))
    next_run = Warehouse(spark, warehouse.root)
    with pytest.raises(SparkRuntimeException):
        next_run.refresh("numbers", inject_failure(spark.range(3)))
    success_entry, error_entry = next_run.log.read().orderBy("log_id").collect()
    assert (success_entry.run_id, success_entry.status, success_entry.rows_loaded) == (
        warehouse.log.run_id,
        "success",
        3,
    )
    assert (error_entry.run_id, error_entry.status, error_entry.rows_loaded) == (
        next_run.log.run_id,
        "error",
        0,
    )
    assert "broken on purpose" in error_entry.message
    assert (
        success_entry.started_at < success_entry.finished_at <= error_entry.started_at
    )


def test_save_as_table_overwrites_catalog_table(warehouse, spark):
    table_name = f"summary_{sanitize_identifier('Ann.Lee@x-1')}"
    for row_count in (5, 2):
        warehouse.save_as_table(table_name, spark.range(row_count))
    assert spark.sql("SELECT count(*) FROM summary_ann_lee_x_1").first()[0] == 2
