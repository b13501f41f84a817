"""Jobs on one table of a warehouse, which is named like ``staging/orders``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martspark.operators.transfer import compact
from martspark.runtime import literal_table
from martspark.sources.files import (
    csv_format,
    allow_legacy_encodings,
    read_files,
    read_json_documents,
)
from martspark.sources.warehouse import Warehouse

ROWS_PER_FILE = 500_000


def csv_load(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    source: str,
    table: str,
    schema: str,
    separator: str = ",",
    encoding: str = "UTF-8",
    single_line: bool = False,
) -> DataFrame:
    """Overwrite a table from CSV files using ``schema``. Any malformed row fails the load and leaves the table unchanged.

    Set ``single_line`` if no value contains a line break, so that a large file can be split across tasks.
    """
    with allow_legacy_encodings(spark):
        df = read_files(
            spark,
            source,
            schema,
            csv_format(separator, encoding, line_breaks=not single_line),
        )
        return Warehouse(spark, warehouse_dir).refresh(table, df)


def json_load(
    spark: SparkSession, warehouse_dir: str, *, source: str, table: str, schema: str
) -> DataFrame:
    """Overwrite a table from a directory of JSON files, each containing an array of records, one record or ``null``."""
    return Warehouse(spark, warehouse_dir).refresh(
        table, read_json_documents(spark, source, schema)
    )


def table_rows(
    spark: SparkSession, warehouse_dir: str, *, table: str, version: int | None = None
) -> DataFrame:
    """Read the current version of a table, or time travel to ``version``."""
    return Warehouse(spark, warehouse_dir).table(table).read(version)


def table_versions(spark: SparkSession, warehouse_dir: str, *, table: str) -> DataFrame:
    """Return a table's version history with the operation, UTC timestamp and rows written for each version."""
    history = Warehouse(spark, warehouse_dir).table(table).history()
    return literal_table(
        spark,
        [
            (
                version.number,
                version.operation,
                version.published_at,
                version.rows_written,
            )
            for version in history
        ],
        "version_no int, operation string, published_at string, rows_written bigint",
    )


def table_restore(
    spark: SparkSession, warehouse_dir: str, *, table: str, version: int
) -> DataFrame:
    """Restore a table to an earlier version, preserving the intermediate versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.log.step(f"restore {table}") as entry:
        warehouse.table(table).restore(version)
        entry.message = f"Restored version {version}."
    return warehouse.table(table).read()


def table_compaction(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    table: str,
    cluster_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact a table's small files, per partition if it is partitioned, and log the file counts before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.log.step(f"compact {table}") as entry:
        result = compact(warehouse.table(table), rows_per_file, cluster_by)
        entry.rows_loaded = result.rows
        entry.message = (
            f"Files before: {result.files_before}; after: {result.files_after}."
        )
    return warehouse.table(table).read()
