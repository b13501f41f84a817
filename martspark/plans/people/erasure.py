"""Apply user erasure requests to the raw user tables in the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martspark.functions.text import email_key
from martspark.operators.joins import lookup_join_by
from martspark.operators.quality import DataQualityError
from martspark.runtime import run_concurrently, literal_table, materialize
from martspark.sources.inputs import read_input_file
from martspark.sources.warehouse import Warehouse

EMAIL_KEYED_TABLES = ("account_states", "contact_prefs", "loyalty_snapshot")
USER_TABLES = (*EMAIL_KEYED_TABLES, "post_feed", "user_pulls")


def erase_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the requested ``user_id`` values from the five ``raw`` user tables and return row counts per table.

    Rows in email-keyed tables are deleted if they match any email a requester has ever used, even one shared with
    other users. Those emails come from ``user_pulls``, so it is erased last and an interrupted run is safe to retry.

    Earlier table versions are retired and can no longer be read or restored. Their files remain until the folders
    listed by ``Table.unused_folders`` are expired, which is also required for a legally compliant erasure.
    """
    user_ids = materialize(
        requests.select(col("user_id").alias("erased")).distinct(), "erasure-requests"
    ).rows
    requester_pulls = lookup_join_by(
        warehouse.table("raw/user_pulls").read(),
        "user_id",
        user_ids,
        "erased",
        "left_semi",
    )
    emails = requester_pulls.select(email_key("email").alias("erased")).distinct()

    row_counts = run_concurrently(
        warehouse.spark,
        *(
            partial(_erase_from_table, warehouse, name, email_key("email"), emails)
            for name in EMAIL_KEYED_TABLES
        ),
        partial(_erase_from_table, warehouse, "post_feed", col("user_id"), user_ids),
    )
    row_counts.append(
        _erase_from_table(warehouse, "user_pulls", col("user_id"), user_ids)
    )
    schema = (
        "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
    )
    return literal_table(warehouse.spark, row_counts, schema)


def user_erasure(
    spark: SparkSession, warehouse_dir: str, *, requests: str
) -> DataFrame:
    """Erase the users listed in a file of ``user_id`` values from the raw user tables."""
    return erase_users(
        Warehouse(spark, warehouse_dir),
        read_input_file(spark, requests, "erasure_requests"),
    )


def _erase_from_table(
    warehouse: Warehouse, name: str, key: Column, erased: DataFrame
) -> tuple[str, int, int, int]:
    table = warehouse.table(f"raw/{name}")
    with warehouse.log.step(f"erase {name}") as log_entry:
        rows_before = log_entry.rows_received = table.read().count()
        retained_df = lookup_join_by(table.read(), key, erased, "erased", "left_anti")
        rows_after = log_entry.rows_loaded = table.replace(
            retained_df, "erase", retire_earlier=True
        ).rows_written
        if not lookup_join_by(
            table.read(), key, erased, "erased", "left_semi"
        ).isEmpty():
            raise DataQualityError(f"{name} still holds rows that were to be erased.")
        log_entry.message = f"Rows erased: {rows_before - rows_after}."
    return name, rows_before, rows_before - rows_after, rows_after
