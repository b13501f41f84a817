"""Join users to enrichment sources whose only join key is an inconsistently formatted email address."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, struct

from martspark.functions.columns import any_of
from martspark.functions.text import collapse_white_space, email_key, normalize_key
from martspark.operators.joins import lookup_first_match
from martspark.operators.sets import MATCH_STATES, reconcile_keys
from martspark.plans.people.users import get_current_users, read_user_pulls
from martspark.sources.inputs import read_input, read_input_file
from martspark.sources.run_log import LogEntry
from martspark.sources.warehouse import Warehouse, publish_view, add_load_timestamp

USER_PROFILES_TABLE = "analytics/user_profile"

# For each source: the date column to order by, then the enrichment columns, which also act as tiebreakers.
ENRICHMENT_SOURCES = {
    "account_states": ("updated_at", "account_status", "source_system"),
    "contact_prefs": ("updated_at", "newsletter_opt_in", "preferred_channel"),
    "loyalty_snapshot": ("snapshot_date", "loyalty_tier", "risk_level"),
}
DEFAULT_ENRICHMENT_SOURCES = ("account_states", "contact_prefs")


def read_enrichment_sources(
    spark: SparkSession, data_dir: str, side_files: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the default enrichment sources. CSV, JSON or Parquet paths in ``side_files`` override or add to them."""
    overrides = {
        name: read_input_file(spark, path, name)
        for name, path in (side_files or {}).items()
    }
    return {
        name: (
            overrides[name] if name in overrides else read_input(spark, data_dir, name)
        )
        for name in ENRICHMENT_SOURCES
        if name in overrides or name in DEFAULT_ENRICHMENT_SOURCES
    }


def join_enrichment_sources(
    users: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each source's latest record per user as a struct column named after the source, or null if unmatched."""
    for name, source_df in sources.items():
        record_struct = struct(*ENRICHMENT_SOURCES[name]).alias(name)
        lookup_df = source_df.select(email_key("email").alias("_email"), record_struct)
        users = lookup_first_match(
            users, email_key("email"), lookup_df, "_email", [desc(name)]
        )
    return users


def user_profile_integration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    side_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage the users and enrichment sources, then join them and publish one profile per user."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = read_enrichment_sources(spark, data_dir, side_files)
    full_name = collapse_white_space(concat_ws(" ", "first_name", "last_name")).alias(
        "full_name"
    )
    api_users = get_current_users(read_user_pulls(spark, data_dir)).select(
        "user_id",
        full_name,
        "username",
        normalize_key("email").alias("email"),
        "city",
        "company_name",
    )
    inputs = {"api_users": api_users, **sources}
    users, *staged_sources = warehouse.refresh_all(
        {f"staging/{name}": df for name, df in inputs.items()}
    )
    enrichment_columns = [
        f"{name}.{column}"
        for name in sources
        for column in ENRICHMENT_SOURCES[name][1:]
    ]
    profiles = join_enrichment_sources(
        users, dict(zip(sources, staged_sources))
    ).select(*users.columns, *enrichment_columns)
    return warehouse.refresh(USER_PROFILES_TABLE, add_load_timestamp(profiles)).drop(
        "loaded_at"
    )


def user_loyalty_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich the stored profiles with the latest loyalty tier and risk level, building the profiles first if missing.

    The snapshot is published as the view ``loyalty_snapshot`` rather than copied. Its row count and the number of
    matched users are written to the run log.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(USER_PROFILES_TABLE).exists():
        user_profile_integration(spark, data_dir, warehouse.root)
    profiles = (
        warehouse.table(USER_PROFILES_TABLE)
        .read()
        .select("user_id", "full_name", "email", "account_status")
    )
    source_name = "loyalty_snapshot"
    table = warehouse.table("analytics/user_loyalty")
    with warehouse.log.step(
        "match_loyalty", source=f"{data_dir}/{source_name}"
    ) as log_entry:
        snapshot = publish_view(source_name, read_input(spark, data_dir, source_name))
        log_entry.rows_loaded = table.replace(
            join_enrichment_sources(profiles, {source_name: snapshot})
        ).rows_written
        log_entry.rows_received = snapshot.count()
        log_entry.message = f"Users with a loyalty entry: {table.read().filter(col(source_name).isNotNull()).count()}."
    loyalty_columns = [
        f"{source_name}.{column}"
        for column in ("loyalty_tier", "risk_level", "snapshot_date")
    ]
    return table.read().select(*profiles.columns, *loyalty_columns)


def profile_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by account status, preferred channel and whether they are missing from any enrichment source."""
    sources = read_enrichment_sources(spark, data_dir)
    enriched_users = join_enrichment_sources(
        get_current_users(read_user_pulls(spark, data_dir)), sources
    )
    is_missing = any_of(col(name).isNull() for name in sources).alias(
        "has_missing_additional_data"
    )
    grouped = enriched_users.groupBy(
        "account_states.account_status", "contact_prefs.preferred_channel", is_missing
    )
    return grouped.agg(F.count("*").alias("user_count"))


def email_key_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile email keys between the users and each enrichment source as matched, left-only or right-only.

    The count for each source and match state is written to the run log.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = read_enrichment_sources(spark, data_dir)
    reconciled = reconcile_keys(
        get_current_users(read_user_pulls(spark, data_dir)),
        sources,
        email_key("email"),
        "email_key",
    )
    email_keys = warehouse.refresh("analytics/email_keys", reconciled)
    counts_df = email_keys.groupBy("source_name", "match_state").count()
    counts = {(source, state): count for source, state, count in counts_df.collect()}
    warehouse.log.record(
        LogEntry(
            f"reconcile {name}",
            message=str(
                {state: counts.get((name, state), 0) for state in MATCH_STATES}
            ),
        )
        for name in sources
    )
    return email_keys
