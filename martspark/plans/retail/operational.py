"""Sales models sourced from a normalized operational database instead of the flat export.

Source suppliers map to stores, parts to products and order priority to payment type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.functions.columns import all_not_null
from martspark.functions.dates import date_key
from martspark.operators.calendars import generate_date_spine
from martspark.operators.dimensions import Dimension, resolve_surrogate_keys
from martspark.operators.joins import star_join
from martspark.plans.retail.export import PAYMENT
from martspark.plans.retail.star import StarSchema
from martspark.sources.inputs import read_input
from martspark.sources.warehouse import Warehouse

STORE = Dimension("store", "store_key", ("store_id",), sort_by=("store_name",))
PRODUCT = Dimension(
    "product", "product_key", ("product_id",), sort_by=("category", "product_name")
)
CUSTOMER = Dimension("customer", "customer_key", ("customer_id",))

# Source-to-warehouse column mappings for each operational table.
_SOURCE_COLUMNS = {
    "lineitem": [
        "l_orderkey AS order_id",
        "l_linenumber AS line_number",
        "l_partkey AS product_id",
        "l_suppkey AS store_id",
        "l_quantity AS quantity",
        "l_extendedprice AS total_amount",
    ],
    "orders": [
        "o_orderkey AS order_id",
        "o_custkey AS customer_id",
        "CAST(o_orderdate AS DATE) AS order_date",
        "o_orderpriority AS payment_type",
    ],
    "customer": [
        "c_custkey AS customer_id",
        "c_name AS customer_name",
        "c_mktsegment AS segment",
        "c_nationkey AS city_id",
    ],
    "part": [
        "p_partkey AS product_id",
        "p_name AS product_name",
        "p_type AS category",
        "p_brand AS brand",
    ],
    "supplier": [
        "s_suppkey AS store_id",
        "s_name AS store_name",
        "s_nationkey AS city_id",
    ],
    "nation": ["n_nationkey AS city_id", "n_name AS city", "n_regionkey AS region_id"],
    "region": ["r_regionkey AS region_id", "r_name AS store_region"],
}


def _read_source_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table).selectExpr(*_SOURCE_COLUMNS[table])
        for table in tables
    ]


def star_from_normalized_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema from the operational tables and return its facts with customer city and store region."""
    star = StarSchema(Warehouse(spark, warehouse_dir), "operational_star")
    lines, orders, customers, products, stores, cities, regions = _read_source_tables(
        spark, data_dir, *_SOURCE_COLUMNS
    )
    stores_with_location = star_join(
        stores, {"city_id": cities, "region_id": regions}, "left"
    )
    customers_with_location = star_join(customers, {"city_id": cities}, "left")
    members = {
        STORE: stores_with_location.selectExpr(
            "store_id", "store_name", "city AS store_city", "store_region"
        ),
        PRODUCT: products,
        CUSTOMER: customers_with_location.selectExpr(
            "customer_id", "customer_name", "segment", "city AS customer_city"
        ),
        PAYMENT: PAYMENT.members(orders),
    }
    dimensions = star.load_dimensions(
        members, generate_date_spine(orders, "order_date")
    )

    # Resolve order-level surrogate keys before joining the lines, so each lookup runs once per order.
    order_dimensions = {
        dimension: dimensions[dimension] for dimension in (CUSTOMER, PAYMENT)
    }
    line_dimensions = {
        dimension: dimensions[dimension] for dimension in (STORE, PRODUCT)
    }
    keyed_orders = resolve_surrogate_keys(
        orders.filter(all_not_null(["order_date"])), order_dimensions
    ).select(
        "order_id", date_key("order_date").alias("date_key"), CUSTOMER.key, PAYMENT.key
    )
    facts = resolve_surrogate_keys(
        star_join(lines, {"order_id": keyed_orders}), line_dimensions
    ).select(
        "order_id",
        "date_key",
        *(dimension.key for dimension in dimensions),
        "quantity",
        "total_amount",
    )
    star.load_facts(facts)
    return star.read(CUSTOMER, STORE).select(
        *facts.columns, "customer_city", "store_region"
    )


def order_lines_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per order line with customer, product, store and payment details."""
    tables = _read_source_tables(
        spark, data_dir, "lineitem", "orders", "customer", "part", "supplier"
    )
    lines, orders, customers, products, stores = tables
    customer_orders = star_join(orders, {"customer_id": customers})
    return star_join(
        lines, {"order_id": customer_orders, "product_id": products, "store_id": stores}
    ).selectExpr(
        "order_id",
        "line_number",
        "order_date",
        "customer_name",
        "product_name",
        "category",
        "store_name",
        "payment_type AS payment_method",
        "quantity",
        "total_amount AS line_total",
    )
