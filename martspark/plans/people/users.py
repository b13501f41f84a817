"""User pipelines: flatten raw pulls, maintain current records and address history, and link duplicate accounts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, trim, when

from martspark.functions.columns import alias_columns
from martspark.functions.dates import parse_iso_instant
from martspark.functions.text import (
    join_with_space,
    normalize_key,
    phone_key,
    normalize_name,
)
from martspark.operators.dedup import last_per_key
from martspark.operators.history import (
    OutdatedCallback,
    apply_scd2_snapshots,
    logged_history_load,
)
from martspark.operators.linking import link_records
from martspark.operators.loading import filter_period, upsert_into
from martspark.sources.inputs import read_input
from martspark.sources.tables import Table
from martspark.sources.warehouse import Warehouse

STAGED_USERS_TABLE = "staging/users"
ADDRESS_FIELDS = ["house_no", "street_name", "city", "state", "country"]


def read_user_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_user_pulls(read_input(spark, data_dir, "user_pulls"))


def flatten_user_pulls(records: DataFrame) -> DataFrame:
    """Flatten the nested fields of raw user records into top-level columns."""
    return records.selectExpr(
        "user_id",
        "loaded_at",
        "login.*",
        "person.*",
        "email",
        "phone",
        "address.street.*",
        "address.city",
        "address.state",
        "address.country",
        "address.postcode",
        "company_name",
        "registered",
    )


def get_current_users(pulls: DataFrame) -> DataFrame:
    """Return the latest record for each user."""
    return last_per_key(pulls, ["user_id"], ["loaded_at"])


def clean_users(users: DataFrame) -> DataFrame:
    """Build the user dimension: drop users without a uuid, title-case names and normalize the other text fields."""
    standardized = {
        "user_key": "uuid",
        "first_name": normalize_name("first_name"),
        "last_name": normalize_name("last_name"),
        "email": normalize_key("email"),
        "city": trim("city"),
        "country": trim("country"),
    }
    cleaned = users.filter("uuid IS NOT NULL").select(
        "user_id", *alias_columns(standardized)
    )
    full_name = join_with_space("first_name", "last_name").alias("full_name")
    return cleaned.select(
        "user_id",
        "user_key",
        "first_name",
        "last_name",
        full_name,
        "email",
        "city",
        "country",
    )


def build_address_history(
    pulls: DataFrame,
    existing: DataFrame | None = None,
    on_outdated: OutdatedCallback = None,
) -> DataFrame:
    """Build the SCD Type 2 address history for each user, extending the ``existing`` history if given."""
    snapshots = pulls.select("user_id", "loaded_at", "email", *ADDRESS_FIELDS)
    return apply_scd2_snapshots(
        existing, snapshots, "user_id", "loaded_at", ADDRESS_FIELDS, on_outdated
    )


def ingest_users(
    warehouse: Warehouse, source: str, read_pulls: Callable[[], DataFrame]
) -> None:
    """Upsert user records into ``staging/users`` and log the outcome, even if the source cannot be read."""
    with warehouse.log.step("load_users", source=source) as log_entry:
        batch = read_pulls().select(
            "user_id",
            "uuid",
            "first_name",
            "last_name",
            "email",
            join_with_space(col("house_no").cast("string"), "street_name").alias(
                "street"
            ),
            "city",
            "state",
            "country",
            "postcode",
            parse_iso_instant("registered").alias("registered_date"),
            "loaded_at",
        )
        log_entry.rows_loaded = upsert_into(
            warehouse.table(STAGED_USERS_TABLE), batch, ["user_id"], ["loaded_at"]
        ).rows_written


def append_contacts(contacts: Table, pulls: DataFrame) -> None:
    """Append pulls to a contact table, first adding the phone and company columns if its schema lacks them.

    Rows written before the schema change have a null phone and the default company ``Unknown``.
    """
    contacts.add_columns(
        "phone string, company_name string", defaults={"company_name": "'Unknown'"}
    )
    contacts.append(
        pulls.select("user_id", "loaded_at", "email", "phone", "company_name")
    )


def users_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Upsert the pulls, optionally filtered to a period, and return the staging table with one row per user."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_users(
        warehouse,
        f"{data_dir}/user_pulls",
        lambda: filter_period(
            read_user_pulls(spark, data_dir), "loaded_at", since, before
        ),
    )
    return warehouse.table(STAGED_USERS_TABLE).read()


def user_dimension_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current users with standardized names, emails and locations."""
    return clean_users(get_current_users(read_user_pulls(spark, data_dir)))


def user_address_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Apply the pulls, optionally filtered to a period, to the SCD Type 2 address history table."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table("snapshots/user_addresses")
    with logged_history_load(warehouse.log, "snapshot_addresses") as (
        log_entry,
        on_outdated,
    ):
        pulls = filter_period(
            read_user_pulls(spark, data_dir), "loaded_at", since, before
        )
        versions = build_address_history(pulls, history.read_if_exists(), on_outdated)
        log_entry.rows_loaded = history.replace(versions, "snapshot").rows_written
    return history.read()


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address or phone number, directly or transitively.

    Groups with multiple accounts show where email is not a safe join key for combining sources.
    """
    # Email keys contain an "@" and phone keys contain only digits, so they cannot collide.
    email_key = when(col("email").contains("@"), normalize_key("email"))
    contact = explode(array(email_key, phone_key("phone"))).alias("contact")
    return link_records(
        read_user_pulls(spark, data_dir).select("user_id", contact),
        "user_id",
        "contact",
    )
