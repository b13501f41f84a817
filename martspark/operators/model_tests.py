"""Run the data quality checks of several models as a single test suite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martspark.operators.quality import Check, Unique, count_violations, not_null
from martspark.operators.sets import union_all
from martspark.sources.run_log import ERROR, SUCCESS, LogEntry, RunLog


@dataclass(frozen=True, eq=False)
class ModelTests:
    rows: DataFrame
    checks: Sequence[Check]

    def violating_rows(self) -> dict[str, DataFrame]:
        return {check.name: check.violations(self.rows) for check in self.checks}


def run_tests(models: Sequence[ModelTests]) -> DataFrame:
    """Return ``test_name``, ``failures`` and ``passed`` for each check. All checks run even if some fail."""
    violation_counts = union_all(
        count_violations(model.rows, model.checks) for model in models
    )
    return violation_counts.selectExpr(
        "rule_name AS test_name", "violations AS failures", "violations = 0 AS passed"
    )


def report_tests(log: RunLog, models: Sequence[ModelTests]) -> dict[str, int]:
    """Run the checks, log each as a step ``test <name>``, and return failure counts. Failed checks do not raise."""
    failure_counts = {
        test.test_name: test.failures for test in run_tests(models).collect()
    }
    log.record(
        LogEntry(
            f"test {name}",
            status=ERROR if count else SUCCESS,
            message=f"Failures: {count}.",
        )
        for name, count in failure_counts.items()
    )
    return failure_counts


class ColumnTest(NamedTuple):
    model: str
    column: str
    test: Literal["unique", "not_null"]

    def as_check(self) -> Check:
        name = "_".join(self)
        return (
            Unique(name, [self.column])
            if self.test == "unique"
            else not_null(name, self.column)
        )


def run_column_tests(
    models: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return the row count and failure count for each test. Tests on the same column share one aggregation.

    ``not_null`` counts one failure per null row, and ``unique`` counts one per duplicated value.
    """
    failure_exprs = {
        "not_null": "coalesce(sum(if(value IS NULL, count, 0)), 0)",
        "unique": "count_if(value IS NOT NULL AND count > 1)",
    }

    def build_column_report(model: str, column: str) -> DataFrame:
        test_names = [test.test for test in tests if test[:2] == (model, column)]
        value_counts = models[model].groupBy(col(column).alias("value")).count()
        agg_exprs = [f"{failure_exprs[test]} AS `{test}`" for test in test_names]
        counts = value_counts.selectExpr("coalesce(sum(count), 0) AS rows", *agg_exprs)
        return counts.unpivot("rows", test_names, "test_name", "failures").select(
            lit(model).alias("model_name"),
            lit(column).alias("column_name"),
            "test_name",
            col("rows").alias("rows_checked"),
            "failures",
            (col("failures") == 0).alias("passed"),
        )

    return union_all(
        build_column_report(*target)
        for target in dict.fromkeys(test[:2] for test in tests)
    )
