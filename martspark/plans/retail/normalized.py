"""Normalize the export into lookup, order header, order line and payment tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct, when

from martspark.functions.codes import md5_code, padded_code
from martspark.functions.columns import all_not_null, alias_columns
from martspark.functions.numbers import coalesce_zero
from martspark.operators.dedup import first_per_key
from martspark.operators.dimensions import (
    Dimension,
    assign_surrogate_keys,
    resolve_surrogate_keys,
    snowflake_dimension,
)
from martspark.operators.integrity import KeyedTable, validate_keys
from martspark.operators.joins import expand_rows, lookup_first_match, star_join
from martspark.operators.sets import union_sources
from martspark.plans.retail.export import (
    CATEGORY,
    CUSTOMER,
    PAYMENT,
    PRODUCT,
    REVENUE_TYPE,
    STORE,
    line_count,
    extract_dimension_members,
    read_export,
    revenue,
    sales_month,
    with_split_name,
)
from martspark.runtime import run_concurrently, materialize
from martspark.sources.warehouse import Warehouse

AUTHORIZED_PAYMENT_TYPES = ("card", "gift card")

_PRODUCT_BY_NAME = replace(PRODUCT, sort_by=())


def filter_order_lines(export: DataFrame) -> DataFrame:
    """Return the lines valid for the order database: required columns non-null and quantity positive."""
    required = [
        "order_id",
        "order_date",
        "customer_id",
        "store_name",
        "product_name",
        "payment_type",
        "unit_price",
        "total_amount",
    ]
    return export.filter(all_not_null(required) & (col("quantity") > 0))


def build_order_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per order with ``columns`` from its first line, plus ``line_count`` and ``revenue``."""
    header = min_by(struct(*columns), "line_no").alias("header")
    orders = lines.groupBy("order_id").agg(header, line_count(), revenue())
    return orders.select("order_id", "header.*", "line_count", "revenue")


def load_order_database(
    warehouse: Warehouse, export: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the eight ``orders_db`` tables, validate their primary and foreign keys, and return them by name."""
    lines = filter_order_lines(export)
    spark = warehouse.spark

    def load_lookup(dimension: Dimension, members: DataFrame) -> DataFrame:
        return warehouse.refresh(
            f"orders_db/{dimension.name}", dimension.with_keys(members)
        )

    def load_product_catalog() -> tuple[DataFrame, DataFrame]:
        prices = lines.groupBy("product_name").agg(
            F.min("unit_price").alias("base_price")
        )
        priced_products = _PRODUCT_BY_NAME.with_keys(
            extract_dimension_members(PRODUCT, lines).join(prices, "product_name")
        )
        categories = load_lookup(CATEGORY, CATEGORY.members(priced_products))
        products_with_sku = snowflake_dimension(
            priced_products, {CATEGORY: categories}
        ).withColumn("sku", padded_code("SKU-", PRODUCT.key, 4))
        return categories, warehouse.refresh("orders_db/product", products_with_sku)

    headers = build_order_headers(
        lines, ["order_date", "customer_id", "store_name", "payment_type"]
    )
    (categories, products), customers, stores, payment_methods, (orders, _) = (
        run_concurrently(
            spark,
            load_product_catalog,
            partial(
                load_lookup,
                CUSTOMER,
                with_split_name(extract_dimension_members(CUSTOMER, lines)).drop(
                    "customer_name"
                ),
            ),
            partial(load_lookup, STORE, extract_dimension_members(STORE, lines)),
            partial(load_lookup, PAYMENT, extract_dimension_members(PAYMENT, lines)),
            partial(materialize, headers, "orders"),
        )
    )
    orders = resolve_surrogate_keys(
        orders, {CUSTOMER: customers, STORE: stores, PAYMENT: payment_methods}
    )
    order_number = padded_code("ORD-", "order_id", 6).alias("order_number")
    is_authorized = col("payment_type").isin(*AUTHORIZED_PAYMENT_TYPES)
    authorization_code = when(
        is_authorized, md5_code("order_id", "payment_type")
    ).alias("authorization_code")
    header_table, line_table, payment_table = warehouse.refresh_all(
        {
            "orders_db/order_header": orders.select(
                "order_id",
                order_number,
                "order_date",
                CUSTOMER.key,
                STORE.key,
                "line_count",
            ),
            "orders_db/order_line": resolve_surrogate_keys(
                lines, {PRODUCT: products}
            ).select(
                "line_no",
                "order_id",
                PRODUCT.key,
                "quantity",
                "unit_price",
                "total_amount",
            ),
            "orders_db/order_payment": orders.select(
                "order_id",
                PAYMENT.key,
                col("revenue").alias("amount"),
                authorization_code,
            ),
        }
    )
    tables = {
        "category": KeyedTable(categories, CATEGORY.key),
        "product": KeyedTable(products, PRODUCT.key, {CATEGORY.key: "category"}),
        "customer": KeyedTable(customers, CUSTOMER.key),
        "store": KeyedTable(stores, STORE.key),
        "payment": KeyedTable(payment_methods, PAYMENT.key),
        "order_header": KeyedTable(
            header_table, "order_id", {CUSTOMER.key: "customer", STORE.key: "store"}
        ),
        "order_line": KeyedTable(
            line_table, "line_no", {"order_id": "order_header", PRODUCT.key: "product"}
        ),
        "order_payment": KeyedTable(
            payment_table,
            "order_id",
            {"order_id": "order_header", PAYMENT.key: "payment"},
        ),
    }
    validate_keys(tables)
    return {name: table.rows for name, table in tables.items()}


def retail_normalized_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the export into normalized tables and return each order joined to its payment."""
    tables = load_order_database(
        Warehouse(spark, warehouse_dir), read_export(spark, data_dir)
    )
    lookups = {
        dimension.key: tables[dimension.name]
        for dimension in (CUSTOMER, STORE, PAYMENT)
    }
    return star_join(
        tables["order_header"].join(tables["order_payment"], "order_id"), lookups
    ).select(
        "order_id",
        "order_number",
        "order_date",
        "customer_id",
        "store_name",
        "payment_type",
        "line_count",
        "amount",
        "authorization_code",
    )


def star_route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line-level sales totals against order header totals by month, store and payment type.

    The totals differ when an order's lines have conflicting values, for example two payment types.
    """
    grain = ["sales_month", "store_name", "payment_type"]
    lines = filter_order_lines(read_export(spark, data_dir)).select("*", sales_month())
    sources = {
        "flat": lines.select(
            *grain, lit(1).alias("line_count"), col("total_amount").alias("revenue")
        ),
        "normalized": build_order_headers(lines, grain),
    }

    def sum_for_source(source: str, measure: str, data_type: str) -> Column:
        return coalesce_zero(
            F.sum(when(col("route") == source, col(measure))), data_type
        )

    totals = {
        f"{source}_lines": sum_for_source(source, "line_count", "bigint")
        for source in sources
    }
    totals |= {
        f"{source}_revenue": sum_for_source(source, "revenue", REVENUE_TYPE)
        for source in sources
    }
    comparison = (
        union_sources(sources, "route").groupBy(*grain).agg(*alias_columns(totals))
    )
    return comparison.withColumn(
        "agrees",
        expr("flat_lines = normalized_lines AND flat_revenue = normalized_revenue"),
    )


def build_store_staff(export: DataFrame, positions: Sequence[str]) -> DataFrame:
    """Generate one employee per store and ``positions`` entry, with IDs ordered by store name, then ``post_no``."""
    template = [
        {"post_no": position_no, "position": position}
        for position_no, position in enumerate(positions, 1)
    ]
    store_positions = expand_rows(STORE.narrowed_to().members(export), template)
    return assign_surrogate_keys(
        store_positions, "employee_id", ["store_name", "post_no"]
    )


def assign_cashiers(export: DataFrame, staff: DataFrame) -> DataFrame:
    """Assign each order to the store on its first line and to that store's cashier with the lowest ID."""
    orders = first_per_key(
        export.filter(all_not_null(["order_id"])), ["order_id"], ["line_no"]
    )
    cashiers = staff.filter(col("position") == "cashier").select(
        "store_name", "employee_id"
    )
    return lookup_first_match(
        orders.select("order_id", "store_name"),
        "store_name",
        cashiers,
        "store_name",
        ["employee_id"],
    )
