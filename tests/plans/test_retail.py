from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martspark.operators.quality import DataQualityError
from martspark.plans.retail import access, normalized, quality, reports, sql, stars
from martspark.plans.retail.export import STORE, read_export
from martspark.sources.files import CSV, write_files
from tests.comparison import assert_matches_sql, connect
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_star_schema_loads_from_csv_and_logs_row_count_per_table(
    spark, awkward_dir, tmp_path, warehouse
):
    write_files(
        read_export(spark, awkward_dir), str(tmp_path / "retail_export.csv"), CSV
    )
    facts_df = stars.retail_star_load(spark, str(tmp_path), warehouse.root)
    assert_matches_sql(facts_df, sql.SALES_FACTS, awkward_dir)
    row_counts = dict(
        collect_sorted_rows(warehouse.log.read(), "step_name", "rows_loaded")
    )
    assert len(row_counts) == 6
    assert (
        row_counts["refresh sales_star/dim_date"],
        row_counts["refresh sales_star/fact_sales"],
    ) == (730, facts_df.count())


def test_facts_pin_dimension_versions_and_verify_detects_missing_keys(
    spark, awkward_dir, warehouse
):
    star = stars.load_sales_star(warehouse, read_export(spark, awkward_dir))
    expected_line_stores = collect_sorted_rows(
        star.read(STORE), "line_no", "store_name"
    )
    star.store(
        "dim_store",
        star.dimension("store").read().withColumn("store_key", col("store_key") + 1),
    )
    assert (
        collect_sorted_rows(star.read(STORE), "line_no", "store_name")
        == expected_line_stores
    )
    star.load_facts(star.facts.read())
    with pytest.raises(DataQualityError, match="'store'.*'missing_keys': 1"):
        star.verify("line_no")


def test_order_database_derives_base_prices_and_reconciles_payments(
    spark, awkward_dir, warehouse
):
    export_df = read_export(spark, awkward_dir)
    tables = normalized.load_order_database(warehouse, export_df)
    order_lines_df = normalized.filter_order_lines(export_df)
    min_prices = collect_sorted_rows(
        order_lines_df.groupBy("product_name").agg(F.min("unit_price"))
    )
    assert (
        collect_sorted_rows(tables["product"], "product_name", "base_price")
        == min_prices
    )
    assert collect_sorted_rows(tables["product"], "sku", "product_name")[0] == (
        "SKU-0001",
        min_prices[0][0],
    )
    total_paid = collect_sorted_rows(tables["order_payment"].agg(F.sum("amount")))
    assert total_paid == collect_sorted_rows(
        tables["order_line"].agg(F.sum("total_amount"))
    )


def test_orders_are_assigned_first_cashier_of_their_store(frame):
    rows = [(1, 7, "b"), (2, 7, "a"), (3, 8, None), (4, None, "a")]
    export_df = frame(rows, "line_no long, order_id long, store_name string")
    staff_df = normalized.build_store_staff(
        export_df, ["manager", "cashier", "cashier"]
    )
    assert collect_sorted_rows(normalized.assign_cashiers(export_df, staff_df)) == [
        (7, "b", 5),
        (8, None, None),
    ]


def test_quarantine_preserves_all_input_rows(spark, awkward_dir, warehouse):
    quality.retail_quarantine(spark, awkward_dir, warehouse.root)
    export_df = read_export(spark, awkward_dir)
    checked_df = warehouse.table("staging/checked_lines").read()
    assert collect_sorted_rows(checked_df, *export_df.columns) == collect_sorted_rows(
        export_df
    )


def test_grain_check_handles_quoted_multiline_csv_fields(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'order_id,note,total_amount\n1,"a,""b""\n2,c,3",1.10\n1,,2.20\n2,,\n,,1\n,,1\n'
    )
    assert collect_sorted_rows(
        quality.repeated_orders_in_csv(spark, str(tmp_path))
    ) == [(1, 2, Decimal("3.30"))]


def test_role_extract_applies_entitlements_file(spark, inputs):
    data_dir = inputs(
        retail_export=[
            {"line_no": 1, "store_region": "North"},
            {"line_no": 2, "store_region": "South"},
        ],
        entitlements=[
            {
                "role_name": "auditor",
                "scope": "North",
                "hidden_columns": ["customer_name"],
            }
        ],
    )
    entitlements_path = f"{data_dir}/entitlements.parquet"
    extract_df = access.sales_extract_for_role(
        spark, data_dir, entitlements=entitlements_path, role="auditor"
    )
    assert collect_sorted_rows(extract_df, "line_no") == [(1,)]
    assert set(access.EXTRACT_COLUMNS) - set(extract_df.columns) == {"customer_name"}


def assert_reach_within_tolerance(spark, data_dir):
    with connect(data_dir) as connection:
        exact_counts = {
            row[:3]: row[3]
            for row in connection.sql(sql.EXACT_CUSTOMER_REACH).fetchall()
        }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(reports.approx_customer_reach(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[group] - count) <= max(3, 0.05 * count)
        for group, count in exact_counts.items()
    )


def test_approx_customer_reach_is_within_tolerance_on_edge_case_and_large_inputs(
    spark, awkward_dir, data_root
):
    assert_reach_within_tolerance(spark, awkward_dir)
    assert_reach_within_tolerance(spark, str(data_root / "sf0.1"))


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, full_plans
):
    plan = get_physical_plan(reports.store_day_part_sales(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(order_date,2025-01-01)"
        in plan.partition("PushedFilters")[2]
    )
    assert "customer_name" not in plan.partition("ReadSchema")[2]


def test_joining_small_dimensions_does_not_shuffle_sales_lines(spark, sample_dir):
    assert "hashpartitioning" not in get_physical_plan(
        stars.star_readable_lines(spark, sample_dir)
    )
