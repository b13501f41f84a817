"""Detect orders deleted at the source by comparing its full listings, since upserts do not capture deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    least,
    max_by,
    struct,
    transform,
    when,
)

from martspark.functions.documents import variant_string
from martspark.operators.cleaning import parse_json_column
from martspark.operators.joins import lookup_join
from martspark.operators.loading import collect_distinct_days, filter_period
from martspark.operators.ordered import GroupOrder
from martspark.plans.shop.extract import (
    ORDERS_RESPONSE_SCHEMA,
    REQUEST_KEY_COLUMNS,
    order_field,
)
from martspark.runtime import materialize
from martspark.sources.inputs import read_input
from martspark.sources.tables import DailyTable, Version
from martspark.sources.warehouse import Warehouse

LISTED_ORDERS_TABLE = "staging/listed_orders"
_LISTING_SORT_COLUMNS = ["fetched_at", "response_id"]


def parse_listings(responses: DataFrame) -> DataFrame:
    """Extract ``order_ids`` from each successful API response that contains an ``orders`` array."""
    parsed_df = parse_json_column(
        responses.filter("http_status < 400"), "body", ORDERS_RESPONSE_SCHEMA, "answer"
    )
    order_ids = transform(
        "answer.orders", lambda order: variant_string(order_field(order, "order_id"))
    )
    listings = parsed_df.filter("answer.orders IS NOT NULL")
    return listings.select(
        *REQUEST_KEY_COLUMNS,
        *_LISTING_SORT_COLUMNS,
        array_compact(order_ids).alias("order_ids"),
    )


def merge_listings(table: DailyTable, listings: DataFrame) -> Version:
    """Merge listings into the table, rewriting only their partitions. Loads may overlap but must not leave gaps.

    Each order stores the sort keys of the last listing that contained it and of the next listing, which
    avoids a row-by-row diff between listings.
    """
    listings = materialize(listings, "listings").rows
    sort_key = struct(*_LISTING_SORT_COLUMNS)
    with_next_df = GroupOrder.measured(
        listings, REQUEST_KEY_COLUMNS, _LISTING_SORT_COLUMNS
    ).following(listings, sort_key, "withdrawn")
    listed_orders_df = with_next_df.select(
        *REQUEST_KEY_COLUMNS,
        explode("order_ids").alias("order_id"),
        col("fetched_at").alias("first_seen_at"),
        sort_key.alias("last_seen"),
        "withdrawn",
    )
    days = collect_distinct_days(listings, "logical_date") if table.has_rows() else []
    if days:
        existing_df = lookup_join(
            table.read_days(days),
            listings.groupBy(*REQUEST_KEY_COLUMNS).agg(F.min(sort_key).alias("next")),
            REQUEST_KEY_COLUMNS,
        )
        withdrawn = least(
            "withdrawn", when(col("next") > col("last_seen"), col("next"))
        )
        listed_orders_df = listed_orders_df.unionByName(
            existing_df.withColumn("withdrawn", withdrawn).drop("next")
        )
    merged_df = listed_orders_df.groupBy(*REQUEST_KEY_COLUMNS, "order_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen").alias("last_seen"),
        max_by("withdrawn", struct("last_seen", col("withdrawn").isNotNull())).alias(
            "withdrawn"
        ),
    )
    return table.replace_days(merged_df, days)


def withdrawn_orders_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Record when each order was first and last listed by the order API, and when it was withdrawn.

    ``since`` and ``before`` filter the API responses by ``fetched_at``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.daily_table(LISTED_ORDERS_TABLE, "logical_date")
    with warehouse.log.step(
        "sync_withdrawn_orders", source=f"{data_dir}/order_api_answers"
    ) as entry:
        responses = filter_period(
            read_input(spark, data_dir, "order_api_answers"),
            "fetched_at",
            since,
            before,
        )
        entry.rows_loaded = merge_listings(
            table, parse_listings(responses)
        ).rows_written
    return table.read().selectExpr(
        *REQUEST_KEY_COLUMNS,
        "order_id",
        "first_seen_at",
        "last_seen.fetched_at AS last_seen_at",
        "withdrawn.fetched_at AS withdrawn_at",
    )
