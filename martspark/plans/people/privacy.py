"""Scan user and post data for PII and publish a masked view of users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martspark.functions.masking import keep_domain, keep_first, keep_last
from martspark.operators.privacy import MaskingPolicy, mask_columns, scan_pii, unmasked
from martspark.operators.sets import union_sources
from martspark.plans.people.users import get_current_users, read_user_pulls
from martspark.sources.inputs import read_input
from martspark.sources.warehouse import publish_view

PII_SCAN_COLUMNS = {
    "user_pulls": ["email", "phone", "company_name"],
    "post_feed": ["title", "body"],
}

USER_MASKING_POLICIES: Mapping[str, MaskingPolicy] = {
    "user_id": unmasked,
    "first_name": keep_first,
    "last_name": keep_first,
    "email": keep_domain,
    "phone": keep_last,
    "city": unmasked,
    "country": unmasked,
}


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values containing an email address or phone number in each free-text column, without exposing them."""
    findings = {
        table: scan_pii(read_input(spark, data_dir, table), columns)
        for table, columns in PII_SCAN_COLUMNS.items()
    }
    return union_sources(findings, "table_name")


def masked_user_view(
    spark: SparkSession,
    data_dir: str,
    *,
    policies: Mapping[str, MaskingPolicy] = USER_MASKING_POLICIES,
) -> DataFrame:
    """Publish the current users as the view ``masked_users``, dropping columns that have no masking policy."""
    return publish_view(
        "masked_users",
        mask_columns(get_current_users(read_user_pulls(spark, data_dir)), policies),
    )
