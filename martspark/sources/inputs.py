"""Schemas and readers for the raw warehouse inputs.

Explicit schemas avoid a schema inference pass and make reads fail loudly if a source changes a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.runtime import materialize
from martspark.sources.files import (
    CSV,
    FORMATS_BY_SUFFIX,
    PARQUET,
    FileFormat,
    csv_format,
    infer_file_format,
    read_files,
)
from martspark.sources.folders import Folder

# Set to true if no CSV input contains multiline values, so Spark can split a large file across tasks.
SINGLE_LINE_SETTING = "spark.martspark.csv.singleLine"

USER_RECORD = """
    login struct<uuid: string, username: string>, person struct<first_name: string, last_name: string>,
    email string, phone string,
    address struct<
        street: struct<house_no: int, street_name: string>,
        city: string, state: string, country: string, postcode: string>,
    company_name string, registered string"""

SCHEMAS = {
    "order_feed": """
        delivery_id bigint, fetched_at timestamp_ntz, order_id string, order_date date, store_id string,
        product_id string, quantity int, unit_price_eur decimal(10,2), source_updated_at string""",
    "order_api_answers": """
        response_id bigint, request_id bigint, logical_date date, store_id string, fetched_at timestamp_ntz,
        http_status int, body string""",
    "shop_products": """
        line_no bigint, product_id string, product_name string, category string,
        base_price_eur decimal(10,2)""",
    "shop_stores": """
        line_no bigint, store_id string, store_name string, store_city string, store_region string""",
    "run_log": """
        log_id bigint, run_id string, step_name string, logical_date date, attempt_no int, status string,
        rows_loaded int, message string, started_at timestamp_ntz, finished_at timestamp_ntz""",
    "retail_export": """
        line_no bigint, order_id bigint, order_date date, order_hour int,
        store_name string, store_city string, store_region string,
        product_name string, product_category string, product_brand string,
        customer_id bigint, customer_name string, customer_segment string, customer_city string,
        payment_type string, campaign_name string, campaign_type string, traffic_source string,
        quantity int, unit_price decimal(10,2), total_amount decimal(10,2)""",
    "entitlements": "role_name string, scope string, hidden_columns array<string>",
    "taxi_trips": """
        trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count string, trip_distance double, fare_amount double, total_amount double,
        payment_type string, pickup_zip int, dropoff_zip int""",
    "fare_corrections": "trip_id bigint, fare_amount double",
    "user_pulls": f"user_id bigint, loaded_at timestamp_ntz, {USER_RECORD}",
    "erasure_requests": "user_id bigint",
    "post_feed": "post_id bigint, user_id bigint, title string, body string, loaded_at timestamp_ntz",
    "account_states": "email string, account_status string, source_system string, updated_at date",
    "contact_prefs": "email string, newsletter_opt_in boolean, preferred_channel string, updated_at date",
    "loyalty_snapshot": "email string, loyalty_tier string, risk_level string, snapshot_date date",
    "country_docs": "doc_no bigint, world_region string, payload string",
    "api_responses": """
        response_id bigint, request_id bigint, endpoint string, city_name string, country_code string,
        latitude decimal(7,4), longitude decimal(7,4), fetched_at timestamp_ntz, http_status int,
        body string""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, *, scanned_often: bool = False
) -> DataFrame:
    """Read the file or directory ``<name>.parquet``, falling back to ``.csv``, ``.jsonl`` and then ``.json``.

    With ``scanned_often``, CSV and JSON inputs are materialized as Parquet so they are parsed only once.
    """
    folder = Folder(spark, data_dir)
    for suffix, file_format in FORMATS_BY_SUFFIX.items():
        if folder.holds(f"{name}.{suffix}"):
            df = read_input_file(spark, f"{data_dir}/{name}.{suffix}", name)
            return (
                materialize(df, name).rows
                if scanned_often and file_format is not PARQUET
                else df
            )
    raise FileNotFoundError(f"{data_dir} holds no input named {name}.")


def read_input_file(
    spark: SparkSession, path: str, name: str, file_format: FileFormat | None = None
) -> DataFrame:
    """Read the input ``name`` from CSV, JSON or Parquet at ``path``. By default the extension determines the format."""
    return read_files(
        spark,
        path,
        SCHEMAS[name],
        file_format or resolve_input_format(spark, infer_file_format(path)),
    )


def resolve_input_format(spark: SparkSession, file_format: FileFormat) -> FileFormat:
    """Return ``file_format`` with the session's single-line CSV setting applied."""
    is_single_line = spark.conf.get(SINGLE_LINE_SETTING, "false").lower() == "true"
    return (
        csv_format(line_breaks=False)
        if file_format is CSV and is_single_line
        else file_format
    )
