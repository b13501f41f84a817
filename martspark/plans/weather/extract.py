"""Extract data from the country and weather APIs, in the schemas that the load jobs expect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, posexplode, struct

from martspark.functions.documents import parse_json_object
from martspark.operators.joins import lookup_join
from martspark.operators.loading import append_with_sequential_ids
from martspark.plans.weather.countries import (
    STAGED_COUNTRIES_TABLE,
    parse_countries,
    publish_clean_countries,
    stage_countries,
)
from martspark.plans.weather.daily import COORDINATES, WeatherLoader
from martspark.plans.weather.positions import (
    CURRENT_WEATHER_SCHEMA,
    current_measure_columns,
)
from martspark.runtime import literal_table
from martspark.sources.warehouse import Warehouse
from martspark.sources.web import (
    FetchPolicy,
    HttpService,
    Service,
    fetch_all_or_fail,
    fetch_and_record,
)


def fetch_countries(
    warehouse: Warehouse,
    regions: Sequence[str],
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch the array of countries for each ``world_region``, and return one raw document per country."""
    requests = literal_table(
        warehouse.spark, [(region,) for region in regions], "world_region string"
    )
    responses = fetch_all_or_fail(
        warehouse, "countries", requests, service, replace(policy, answer_type=list)
    )
    payloads = from_json("body", "array<string>")
    documents = responses.select(
        "world_region", posexplode(payloads).alias("at", "payload")
    )
    batch = documents.select(
        "world_region", "payload", struct("world_region", "at").alias("arrival")
    )
    return append_with_sequential_ids(
        warehouse.table("raw/country_docs"), batch, "doc_no", "arrival"
    )


def fetch_daily_weather(
    warehouse: Warehouse,
    cities: DataFrame,
    first_day: date,
    last_day: date,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch each city's weather from ``first_day`` to ``last_day``, and return the responses with sequential IDs."""
    locations = cities.select("country_code", "city_name", *COORDINATES)
    requests = locations.withColumns(
        {"first_day": lit(first_day), "last_day": lit(last_day)}
    )
    responses = fetch_all_or_fail(warehouse, "daily_weather", requests, service, policy)
    batch = responses.withColumn("arrival", struct(*locations.columns))
    return append_with_sequential_ids(
        warehouse.table("raw/daily_answers"), batch, "response_id", "arrival"
    )


def fetch_weather_at(
    warehouse: Warehouse,
    positions: DataFrame,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Enrich positions with current weather, using one request per distinct location. Failed requests yield nulls."""
    responses = fetch_and_record(
        warehouse,
        "current_weather",
        positions.select(COORDINATES).distinct(),
        COORDINATES,
        service,
        policy,
    )
    parsed_df = responses.withColumn(
        "answer", parse_json_object("body", CURRENT_WEATHER_SCHEMA)
    )
    return lookup_join(
        positions,
        parsed_df.select(*COORDINATES, *current_measure_columns()),
        COORDINATES,
    )


def capital_weather_from_api(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    countries_url: str,
    weather_url: str,
    regions: Sequence[str],
    first_day: date,
    last_day: date,
    first_wait_seconds: float = 2.0,
) -> DataFrame:
    """Fetch each country's weather for a date range and load it into the wide table, using the capital as the city name.

    Countries are fetched only if none are staged; ``countries_url`` is a template with a ``{world_region}`` placeholder.
    ``weather_url`` is a template with ``{latitude}``, ``{longitude}``, ``{first_day}`` and ``{last_day}`` placeholders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    policy = FetchPolicy(first_wait_seconds=first_wait_seconds)
    if not warehouse.table(STAGED_COUNTRIES_TABLE).has_rows():
        documents = fetch_countries(
            warehouse, regions, HttpService(countries_url), policy
        )
        stage_countries(warehouse, parse_countries(documents))
    capitals = publish_clean_countries(warehouse).withColumnRenamed(
        "capital", "city_name"
    )
    cities = capitals.dropna(subset=["city_name", *COORDINATES])

    loader = WeatherLoader(warehouse)
    loader.stage(
        fetch_daily_weather(
            warehouse, cities, first_day, last_day, HttpService(weather_url), policy
        )
    )
    loader.build_wide(
        [day for day in loader.staged.days() if str(first_day) <= day <= str(last_day)]
    )
    return loader.wide.read()
