"""Poll the shop's order API and ingest the responses into the raw order feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    try_variant_get,
    when,
    xxhash64,
)

from martspark.functions.columns import alias_columns
from martspark.functions.dates import timestamp_ntz_literal
from martspark.functions.documents import (
    variant_number_text,
    parse_json_object,
    variant_string,
    truncate_to_long,
)
from martspark.operators.calendars import generate_date_range
from martspark.operators.loading import (
    append_with_sequential_ids,
    find_new_rows,
    upsert_into,
)
from martspark.plans.shop.jobs import read_master_data
from martspark.plans.shop.loader import ShopLoader
from martspark.sources.run_log import ERROR, SUCCESS, utc_now
from martspark.sources.warehouse import Warehouse
from martspark.sources.web import FetchPolicy, HttpService, Service, ServiceError, fetch

ORDER_FEED = "raw/order_feed"
ORDER_ATTEMPTS = "raw/order_attempts"
LATEST_ANSWERS = "raw/order_answer_digests"
REQUEST_KEY_COLUMNS = ["logical_date", "store_id"]

# Parse elements as variants so that a non-object element does not affect the rest of the array.
ORDERS_RESPONSE_SCHEMA = "orders: array<variant>"


def order_field(order: Column | str, name: str) -> Column:
    """Extract a field from an element of the ``orders`` array as a variant."""
    return try_variant_get(order, f"$.{name}", "variant")


def fetch_orders(
    warehouse: Warehouse,
    requests_df: DataFrame,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Send one request per ``request_id``, ``logical_date`` and ``store_id``, retrying failures.

    A response without an ``orders`` array counts as a failure, never as a day with no orders. Every attempt is
    logged in ``raw/order_attempts``. Returns the requests with their number of ``attempts`` and a response
    ``body``, which is null if no attempt succeeded.
    """
    key_columns = ["request_id", *REQUEST_KEY_COLUMNS]
    with warehouse.log.step("extract_orders", source=str(service)) as log_entry:
        results_df = fetch(
            requests_df, key_columns, service, replace(policy, required_array="orders")
        )
        results_df = results_df.withColumn("attempts", size("statuses"))
        succeeded = col("body").isNotNull() & (col("at") + 1 == col("attempts"))
        attempt_columns = {
            "run_id": lit(warehouse.log.run_id),
            "attempt_no": col("at") + 1,
            "http_status": "http_status",
            "status": when(succeeded, SUCCESS).otherwise(ERROR),
            "order_count": when(
                succeeded,
                size(parse_json_object("body", ORDERS_RESPONSE_SCHEMA)["orders"]),
            ),
        }
        attempts_df = results_df.select(
            "*", posexplode("statuses").alias("at", "http_status")
        )
        warehouse.table(ORDER_ATTEMPTS).append(
            attempts_df.select(*key_columns, *alias_columns(attempt_columns))
        )
        log_entry.rows_received, log_entry.rows_loaded = results_df.agg(
            count("*"), count("body")
        ).first()
        if log_entry.rows_loaded < log_entry.rows_received:
            log_entry.status, log_entry.message = (
                ERROR,
                f"Unanswered requests: {log_entry.rows_received - log_entry.rows_loaded}.",
            )
    return results_df.select(*key_columns, "attempts", "body")


def append_raw_orders(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Add a row per listed order to ``raw/order_feed``, unless it has that request already; return those rows.

    ``answers`` has ``request_id``, ``fetched_at``, ``logical_date``, ``body`` and ``response_id``, whose order
    the delivery ids follow. A field that is missing, too large or of the wrong kind is null.
    """

    def string_field(name: str) -> Column:
        return variant_string(order_field("order", name))

    def numeric_field(name: str) -> Column:
        return variant_number_text(order_field("order", name), quoted=True)

    feed_table = warehouse.table(ORDER_FEED)
    new_responses_df = find_new_rows(
        feed_table,
        responses_df.filter("body IS NOT NULL"),
        ["request_id"],
        ["response_id"],
    )
    exploded_df = new_responses_df.select(
        "*",
        posexplode(parse_json_object("body", ORDERS_RESPONSE_SCHEMA)["orders"]).alias(
            "at", "order"
        ),
    )
    delivery_columns = {
        "fetched_at": "fetched_at",
        "order_id": string_field("order_id"),
        "order_date": "logical_date",
        "store_id": string_field("store_id"),
        "product_id": string_field("product_id"),
        "quantity": truncate_to_long(numeric_field("quantity")).try_cast("int"),
        "unit_price_eur": numeric_field("unit_price_eur").try_cast("decimal(10,2)"),
        "source_updated_at": string_field("source_updated_at"),
        "request_id": "request_id",
        "item_no": col("at") + 1,
        "arrival": struct("response_id", "at"),
    }
    return append_with_sequential_ids(
        feed_table,
        exploded_df.select(alias_columns(delivery_columns)),
        "delivery_id",
        "arrival",
    )


def poll_orders(
    warehouse: Warehouse,
    request_keys_df: DataFrame,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> int:
    """Fetch orders for each ``logical_date`` and ``store_id`` and ingest responses that changed since the last poll.

    Returns the number of failed requests. Failures do not block the other requests.
    """
    requests_df = request_keys_df.withColumn(
        "request_id", xxhash64(lit(utc_now().isoformat()), *REQUEST_KEY_COLUMNS)
    )
    results_df = fetch_orders(warehouse, requests_df, service, policy)
    responses_df = results_df.filter("body IS NOT NULL").withColumns(
        {
            "fetched_at": timestamp_ntz_literal(utc_now()),
            "response_id": struct(*REQUEST_KEY_COLUMNS),
            "digest": sha2("body", 256),
        }
    )
    digest_table = warehouse.table(LATEST_ANSWERS)
    changed_df = (
        responses_df.join(
            digest_table.read(), [*REQUEST_KEY_COLUMNS, "digest"], "left_anti"
        )
        if digest_table.exists()
        else responses_df
    )
    append_raw_orders(warehouse, changed_df)
    upsert_into(
        digest_table,
        responses_df.select(*REQUEST_KEY_COLUMNS, "digest"),
        REQUEST_KEY_COLUMNS,
        ["digest"],
        batch_wins=True,
    )
    return results_df.filter("body IS NULL").count()


def daily_sales_from_api(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    url: str,
    first_day: date,
    last_day: date | None = None,
    stores: Sequence[str] = ("",),
    first_wait_seconds: float = 2.0,
) -> DataFrame:
    """Poll the order API for one day or a date range, then update the staging and sales tables.

    ``url`` is a template containing ``{logical_date}`` and, if ``stores`` is given, ``{store_id}``. Master data is
    read from ``data_dir``. If any request fails, the successful responses are loaded before the job raises.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dates_df = generate_date_range(spark, first_day, last_day or first_day).toDF(
        "logical_date"
    )
    request_keys_df = dates_df.withColumn("store_id", explode(lit(sorted(set(stores)))))
    failed_count = poll_orders(
        warehouse,
        request_keys_df,
        HttpService(url),
        FetchPolicy(first_wait_seconds=first_wait_seconds),
    )
    loader = ShopLoader(warehouse)
    loader.load_landed(warehouse.table(ORDER_FEED), *read_master_data(spark, data_dir))
    if failed_count:
        raise ServiceError(
            f"Requests for orders that stayed unanswered: {failed_count}. See {ORDER_ATTEMPTS}."
        )
    return loader.sales.read()
