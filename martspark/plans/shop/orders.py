"""Order validation, deduplication, master data enrichment and sales aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from martspark.functions.columns import all_not_null, alias_columns
from martspark.functions.dates import parse_iso_instant
from martspark.functions.text import normalize_key
from martspark.operators.dedup import last_per_key, hash_prefixed_keys
from martspark.operators.joins import lookup_join_by
from martspark.operators.quality import ForeignKey

ORDER_FIELDS = ["order_date", "store_id", "product_id", "quantity", "unit_price_eur"]
REQUIRED_FIELDS = [
    "delivery_id",
    "fetched_at",
    "order_id",
    *ORDER_FIELDS,
    "source_updated_at",
]
MASTER_ATTRIBUTES = {
    "store_id": ["store_name", "store_city", "store_region"],
    "product_id": ["product_name", "category"],
}

# Defaults for the sales table when the master lookup has no match or the attribute is null.
FALLBACK_LABELS = {
    "store_name": "Unknown store",
    "region": "Unknown region",
    "product_name": "Unknown product",
    "category": "Unassigned",
}

SALES_COLUMNS = [
    "sales_date",
    "store_id",
    "store_name",
    "region",
    "product_id",
    "product_name",
    "category",
    "order_count",
    "total_quantity",
    "gross_sales_eur",
]
MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_complete() -> Column:
    """Return a condition that is true when all of a delivery's required fields are non-null."""
    return all_not_null(REQUIRED_FIELDS)


def order_amount() -> Column:
    return col("quantity") * col("unit_price_eur")


def order_aggregates() -> list[Column]:
    """Return the aggregate expressions shared by all sales tables."""
    return [
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(order_amount()).cast(MONEY_TOTAL_TYPE).alias("gross_sales_eur"),
    ]


def get_current_orders(deliveries: DataFrame) -> DataFrame:
    """Return the latest complete delivery for each order."""
    return last_per_key(deliveries.filter(is_complete()), ["order_id"], ["delivery_id"])


def as_staged(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to the staging table schema."""
    return deliveries.select(
        "order_id",
        *ORDER_FIELDS,
        parse_iso_instant("source_updated_at").alias("source_updated_at"),
        col("fetched_at").alias("loaded_at"),
        "delivery_id",
    )


def build_daily_batches(deliveries: DataFrame) -> DataFrame:
    """Count the distinct ``deliveries``, ``incomplete`` deliveries and ``orders`` per order date."""
    distinct_df = deliveries.select(
        "order_date", "order_id", "delivery_id", is_complete().alias("complete")
    ).distinct()
    return distinct_df.groupBy("order_date").agg(
        count("*").alias("deliveries"),
        count_if(~col("complete")).alias("incomplete"),
        count_distinct("order_id").alias("orders"),
    )


def build_master_lookup(master_df: DataFrame, id_column: str) -> DataFrame:
    """Build a lookup of master attributes keyed by ``member``, the trimmed and case-normalized ID.

    Duplicate keys are resolved by the latest ``loaded_at``, then the highest ``line_no``.
    """
    keyed_df = master_df.withColumn("member", normalize_key(id_column)).filter(
        all_not_null(["member"])
    )
    sort_columns = [
        column for column in ("loaded_at", "line_no") if column in master_df.columns
    ]
    return last_per_key(keyed_df, ["member"], sort_columns).select(
        "member", *MASTER_ATTRIBUTES[id_column]
    )


def build_master_lookups(
    products: DataFrame, stores: DataFrame
) -> dict[str, DataFrame]:
    """Return the :func:`build_master_lookup` results for stores and products, keyed by foreign key column."""
    return {
        "store_id": build_master_lookup(stores, "store_id"),
        "product_id": build_master_lookup(products, "product_id"),
    }


def join_master_data(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Join the store and product attributes from :func:`build_master_lookups`."""
    for id_column, lookup_df in lookups.items():
        df = lookup_join_by(df, normalize_key(id_column), lookup_df, "member")
    return df


def enrich_orders(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Add master attributes and ``total_amount_eur`` to batch or streaming orders."""
    return join_master_data(orders, lookups).withColumn(
        "total_amount_eur", order_amount()
    )


def daily_product_sales(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate sales by day, store and product. Master attributes are joined after the aggregation."""
    sales_date = col("order_date").alias("sales_date")
    totals_df = orders.groupBy(sales_date, "store_id", "product_id").agg(
        *order_aggregates()
    )
    enriched_df = join_master_data(
        totals_df, build_master_lookups(products, stores)
    ).withColumnRenamed("store_region", "region")
    return enriched_df.fillna(FALLBACK_LABELS).select(SALES_COLUMNS)


def build_master_data_checks(
    products: DataFrame, stores: DataFrame
) -> list[ForeignKey]:
    """Build foreign key checks for an order's store and product, each named after the column it validates."""
    master_dfs = {"store_id": stores, "product_id": products}
    return [
        ForeignKey(key, normalize_key(key), master_df, normalize_key(key))
        for key, master_df in master_dfs.items()
    ]


def compute_sales_changes(deliveries: DataFrame, was_published: Column) -> DataFrame:
    """Compute the daily deltas between sales from all deliveries and sales from the published ones.

    One aggregation finds each order's published and current state. Only changed orders are processed
    further, each as a retraction of the old state and an insertion of the new one.
    """
    order_state = struct(*ORDER_FIELDS)
    states_df = (
        deliveries.filter(is_complete())
        .groupBy(*hash_prefixed_keys(["order_id"]))
        .agg(
            max_by(order_state, when(was_published, col("delivery_id"))).alias(
                "published"
            ),
            max_by(order_state, "delivery_id").alias("current"),
        )
    )
    changelog_df = (
        states_df.filter("NOT published <=> current")
        .selectExpr("stack(2, -1, published, 1, current) AS (sign, state)")
        .filter("state IS NOT NULL")
        .select("sign", "state.*")
    )
    sign = col("sign")
    deltas = {
        "orders": sign,
        "quantity": sign * col("quantity").cast("bigint"),
        "gross": sign * order_amount(),
    }
    changed_df = (
        changelog_df.groupBy("order_date", "store_id", "product_id")
        .agg(*alias_columns({name: F.sum(delta) for name, delta in deltas.items()}))
        .filter("orders <> 0 OR quantity <> 0 OR gross <> 0")
    )
    return changed_df.groupBy(col("order_date").alias("sales_date")).agg(
        count("*").alias("changed_rows"),
        F.sum("orders").alias("order_delta"),
        F.sum("gross").cast(MONEY_TOTAL_TYPE).alias("gross_delta_eur"),
    )
