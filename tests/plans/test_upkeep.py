from functools import partial

import pytest
from pyspark.sql.functions import input_file_name

from martspark.plans.monitoring.reports import warehouse_step_health
from martspark.plans.upkeep import tables
from martspark.runtime import session_setting
from martspark.sources.inputs import SCHEMAS, SINGLE_LINE_SETTING, read_input
from martspark.sources.tables import NULL_PARTITION
from tests.helpers import collect_sorted_rows


def test_daily_table_can_be_read_and_restored_by_name(spark, warehouse):
    sales_df = spark.range(3).selectExpr(
        "id", "date_add(DATE '2026-03-01', int(id)) AS day"
    )
    sales_table = warehouse.daily_table("sales", "day")
    sales_table.replace(sales_df)
    sales_table.replace_days(sales_df.limit(0), ["2026-03-02"])
    assert collect_sorted_rows(
        tables.table_rows(spark, warehouse.root, table="sales"), "id"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        tables.table_restore(spark, warehouse.root, table="sales", version=0)
    ) == collect_sorted_rows(sales_df)
    assert sales_table.days_changed_since(1) == ["2026-03-02"]
    versions_df = tables.table_versions(spark, warehouse.root, table="sales")
    assert collect_sorted_rows(versions_df, "version_no", "operation") == [
        (0, "write"),
        (1, "replace_days"),
        (2, "restore"),
    ]


def test_health_report_includes_successful_and_failed_compactions(spark, warehouse):
    warehouse.table("flat").append(spark.range(40, numPartitions=8))
    assert (
        len(
            tables.table_compaction(
                spark, warehouse.root, table="flat", cluster_by=["id"]
            ).inputFiles()
        )
        == 1
    )
    with pytest.raises(LookupError, match="no version"):
        tables.table_compaction(spark, warehouse.root, table="gone", cluster_by=["id"])
    health_rows = collect_sorted_rows(
        warehouse_step_health(spark, warehouse.root),
        "step_name",
        "last_status",
        "last_rows_loaded",
    )
    assert health_rows == [
        ("compact flat", "success", 40),
        ("compact gone", "error", 0),
    ]
    assert ("Files before: 8; after: 1.",) in collect_sorted_rows(
        warehouse.log.read(), "message"
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows_and_metadata(
    spark, warehouse
):
    table = warehouse.daily_table("days", "day")
    table.append(
        spark.range(1).selectExpr("id", "DATE '2026-03-01' AS day"),
        notes={"bookmark": 7},
    )
    day_expr = "CASE WHEN id = 0 THEN NULL WHEN id = 1 THEN DATE '2026-03-02' ELSE DATE '2026-03-03' END AS day"
    for _ in range(3):
        table.append(spark.range(14).selectExpr("id", day_expr))
    expected_rows = collect_sorted_rows(table.read())
    unaffected_files = table.read_days(["2026-03-01"]).inputFiles()
    for _ in range(2):
        assert (
            collect_sorted_rows(
                tables.table_compaction(
                    spark, warehouse.root, table="days", rows_per_file=10
                )
            )
            == expected_rows
        )
    assert (
        table.version().number == 4
        and table.note("bookmark") == 7
        and table.days_changed_since(3) == []
    )
    assert table.read_days(["2026-03-01"]).inputFiles() == unaffected_files
    file_counts = {
        day: len(table.read_days([day]).inputFiles()) for day in table.days()
    }
    assert (
        file_counts["2026-03-02"] == file_counts[NULL_PARTITION] == 1
        and 4 <= file_counts["2026-03-03"] <= 8
    )
    assert max(
        collect_sorted_rows(table.read().groupBy(input_file_name()).count(), "count")
    ) <= (10,)


def test_compaction_handles_two_partition_columns_with_nulls_and_special_characters(
    spark, warehouse
):
    df = spark.range(24, numPartitions=3).selectExpr(
        "id", "id % 2 AS part", "if(id % 4 < 2, 'a+b c/%', NULL) AS tag"
    )
    warehouse.table("split", partition_by=["part", "tag"]).append(df)
    compacted_df = tables.table_compaction(spark, warehouse.root, table="split")
    assert (
        collect_sorted_rows(compacted_df) == collect_sorted_rows(df)
        and len(compacted_df.inputFiles()) == 4
    )


def test_large_csv_is_split_across_tasks_only_in_single_line_mode(
    spark, warehouse, tmp_path
):
    (tmp_path / "region.csv").write_text(
        "r_regionkey,r_name\n" + "".join(f"{key},Zone\n" for key in range(2000))
    )
    load_csv = partial(
        tables.csv_load,
        spark,
        warehouse.root,
        source=f"{tmp_path}/region.csv",
        schema=SCHEMAS["region"],
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        unsplit_df = load_csv(table="whole")
        split_df = load_csv(table="split", single_line=True)
        with session_setting(spark, SINGLE_LINE_SETTING, "true"):
            assert (
                read_input(spark, str(tmp_path), "region").rdd.getNumPartitions() == 5
            )
    assert (len(unsplit_df.inputFiles()), len(split_df.inputFiles())) == (
        1,
        5,
    ) and collect_sorted_rows(unsplit_df) == collect_sorted_rows(split_df)
