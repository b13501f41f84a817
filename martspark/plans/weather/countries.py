"""Country document jobs: the flattened country table, the density ranking and the metadata for weather joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lit,
    trim,
    try_variant_get,
    upper,
    when,
)

from martspark.functions.columns import alias_columns
from martspark.functions.documents import (
    first_map_entry,
    variant_number_text,
    variant_string,
    truncate_to_long,
    parse_whole_number,
)
from martspark.functions.numbers import coalesce_zero, rounded_ratio
from martspark.functions.text import capitalize, normalize_name
from martspark.operators.cleaning import parse_json_column
from martspark.operators.dimensions import assign_surrogate_keys
from martspark.operators.loading import upsert_into
from martspark.operators.ordered import global_top_n
from martspark.sources.inputs import read_input
from martspark.sources.warehouse import Warehouse, publish_view, add_load_timestamp

COUNTRY_SCHEMA = """
    cca3: variant, name: struct<common: variant>, capital: array<variant>, latlng: array<variant>,
    population: variant, area: variant, currencies: map<string, variant>"""

STAGED_COUNTRIES_TABLE = "staging/country_metadata"
TOP_POPULOUS_COUNT = 5


def parse_countries(raw_documents: DataFrame) -> DataFrame:
    """Parse each payload into a ``country`` struct, keeping only well-formed JSON objects."""
    return parse_json_column(raw_documents, "payload", COUNTRY_SCHEMA, "country")


def country_code() -> Column:
    return variant_string("country.cca3")


def read_country_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_countries(read_input(spark, data_dir, "country_docs"))


def flatten_countries(documents: DataFrame) -> DataFrame:
    """Flatten each document into one row, with defaults for a missing name, population or area."""
    columns = {
        "country_name": coalesce(variant_string("country.name.common"), lit("Unknown")),
        "capital": variant_string(get("country.capital", 0)),
        "population": coalesce_zero(
            parse_whole_number(variant_number_text("country.population"))
        ),
        "area_km2": coalesce_zero(
            truncate_to_long(variant_number_text("country.area"))
        ),
        "continent": capitalize("world_region"),
    }
    return documents.select("doc_no", *alias_columns(columns))


def country_table_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the country table, assigning surrogate keys in descending order of population.

    Also writes two summary tables: the country count per continent and the most populous countries.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    countries = flatten_countries(read_country_documents(spark, data_dir))
    population_desc = -col("population").cast("decimal(20,0)")
    keyed_df = assign_surrogate_keys(
        countries, "country_id", [population_desc, "doc_no"]
    )
    saved_df = warehouse.refresh("countries/countries", add_load_timestamp(keyed_df))

    continent_counts = saved_df.groupBy("continent").agg(
        F.count("*").alias("country_count")
    )
    most_populous = (
        saved_df.orderBy("country_id")
        .limit(TOP_POPULOUS_COUNT)
        .select("country_name", "population")
    )
    warehouse.refresh_all(
        {
            "countries/per_continent": continent_counts,
            "countries/most_populous": most_populous,
        }
    )
    return saved_df.select("doc_no", "country_id", *countries.columns[1:])


def add_population_density(countries: DataFrame) -> DataFrame:
    """Add population density per square kilometre, defaulting to 0 when the area is missing or not positive."""
    density = when(col("area_km2") > 0, rounded_ratio("population", "area_km2", 22, 2))
    return countries.withColumn("density", coalesce_zero(density, "decimal(22,2)"))


def country_density_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 20,
) -> DataFrame:
    """Write the countries of all regions with their population density, and publish the top ``count`` by density."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.log.step("rank_countries") as entry:
        countries = add_population_density(
            flatten_countries(read_country_documents(spark, data_dir))
        )
        saved_df = warehouse.refresh("countries/all_regions", countries)
        ranking_table = warehouse.table("countries/density_ranking")
        ranked_df = global_top_n(
            saved_df, [desc("density"), "doc_no"], count, "density_rank"
        )
        entry.rows_loaded = ranking_table.replace(ranked_df.drop("doc_no")).rows_written
    return ranking_table.read()


def stage_countries(warehouse: Warehouse, documents: DataFrame) -> None:
    """Upsert the documents that have a country code into the metadata table."""
    currency = first_map_entry("country.currencies")
    columns = {
        "country_code": country_code(),
        "country_name": variant_string("country.name.common"),
        "capital": variant_string(get("country.capital", 0)),
        "latitude": variant_number_text(get("country.latlng", 0)).try_cast(
            "decimal(7,4)"
        ),
        "longitude": variant_number_text(get("country.latlng", 1)).try_cast(
            "decimal(7,4)"
        ),
        "population": parse_whole_number(variant_number_text("country.population")),
        "area_km2": variant_number_text("country.area").try_cast("decimal(12,2)"),
        "currency_code": currency["key"],
        "currency_name": variant_string(
            try_variant_get(currency["value"], "$.name", "variant")
        ),
    }
    batch = documents.filter(country_code().isNotNull()).select(
        *alias_columns(columns), "doc_no"
    )
    with warehouse.log.step("load_countries") as entry:
        table = warehouse.table(STAGED_COUNTRIES_TABLE)
        entry.rows_loaded = upsert_into(
            table, batch, ["country_code"], ["doc_no"], batch_wins=True
        ).rows_written


def publish_clean_countries(warehouse: Warehouse) -> DataFrame:
    """Publish the staged metadata as the ``clean_countries`` view, with standardized names and currency codes."""
    standardized_columns = {
        "country_name": normalize_name("country_name"),
        "capital": normalize_name("capital"),
        "currency_code": upper(trim("currency_code")),
        "currency_name": trim("currency_name"),
    }
    countries = (
        warehouse.table(STAGED_COUNTRIES_TABLE)
        .read()
        .drop("doc_no")
        .withColumns(standardized_columns)
    )
    return publish_view(
        "clean_countries", countries.fillna("", ["currency_code", "currency_name"])
    )


def country_metadata_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the country metadata, publish the cleaned view, and write the codes of countries with a null name."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage_countries(warehouse, read_country_documents(spark, data_dir))
    countries = publish_clean_countries(warehouse)
    warehouse.refresh(
        "countries/without_name",
        countries.filter("country_name IS NULL").select("country_code"),
    )
    return countries
