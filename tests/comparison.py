"""Compare a Spark DataFrame with a DuckDB query result by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet input in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value: Any) -> Any:
    """Round doubles to 12 significant digits, since floating-point sums depend on summation order."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def _row_counts(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = _row_counts(relation.to_arrow_table())
    actual = _row_counts(df.toArrow())
    missing = expected - actual
    unexpected = actual - expected
    if missing or unexpected:
        raise AssertionError(
            f"{missing.total()} rows are missing, such as {list(missing)[:3]};\n"
            f"{unexpected.total()} rows are surplus, such as {list(unexpected)[:3]}"
        )
