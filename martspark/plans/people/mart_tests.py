"""Data quality tests for the key columns of the stored user and post marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martspark.operators.model_tests import ColumnTest, run_column_tests
from martspark.plans.people.activity import (
    USER_SUMMARY,
    read_user_summary,
    user_post_summary_incremental,
)
from martspark.plans.people.posts import (
    KEY_TESTS,
    POST_FACTS,
    USER_DIMENSION,
    post_marts_build,
)
from martspark.sources.warehouse import Warehouse, publish_view


def post_mart_key_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    tests: Sequence[ColumnTest] = KEY_TESTS,
) -> DataFrame:
    """Run key tests against the stored user dimension, post fact table and user summary.

    Missing marts are built first. Each test's violations are published as the view ``failed_<model>_<column>_<test>``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dimension, facts, summary = map(
        warehouse.table, (USER_DIMENSION, POST_FACTS, USER_SUMMARY)
    )
    if not (dimension.exists() and facts.exists()):
        post_marts_build(spark, data_dir, warehouse.root)
    if not summary.exists():
        user_post_summary_incremental(spark, data_dir, warehouse.root)
    marts = {
        "user_dimension": dimension.read(),
        "post_facts": facts.read(),
        "user_summary": read_user_summary(summary),
    }
    for test in tests:
        check = test.as_check()
        publish_view(f"failed_{check.name}", check.violations(marts[test.model]))
    return run_column_tests(marts, tests)
