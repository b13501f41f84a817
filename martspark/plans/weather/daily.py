"""Daily weather per city: parse API responses with parallel arrays, stage the readings and build a wide table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from martspark.functions.columns import all_not_null, alias_columns
from martspark.functions.dates import parse_iso_date
from martspark.functions.documents import variant_number_text
from martspark.operators import quality
from martspark.operators.cleaning import parse_json_column, explode_parallel_arrays
from martspark.operators.dedup import last_per_key
from martspark.operators.joins import flag_matches, lookup_join
from martspark.operators.loading import filter_period, merge_into_partitions
from martspark.operators.merging import upsert_columns
from martspark.operators.model_tests import ModelTests, report_tests
from martspark.plans.weather.countries import (
    STAGED_COUNTRIES_TABLE,
    country_code,
    publish_clean_countries,
    read_country_documents,
    stage_countries,
)
from martspark.runtime import run_concurrently
from martspark.sources.inputs import read_input
from martspark.sources.tables import Day
from martspark.sources.warehouse import Warehouse, publish_view

READING_KEY = ["country_code", "city_name", "observation_date"]
READING_ORDER = ["response_id", "position"]
COORDINATES = ["latitude", "longitude"]

# Maps each measure column to its array field in the API response and its warehouse data type.
MEASURES = {
    "temp_max_c": ("temperature_2m_max", "decimal(5,1)"),
    "temp_min_c": ("temperature_2m_min", "decimal(5,1)"),
    "precipitation_mm": ("precipitation_sum", "decimal(7,1)"),
    "wind_speed_max_kmh": ("wind_speed_10m_max", "decimal(5,1)"),
}
DAILY_RESPONSE_SCHEMA = """
    daily: struct<
        time: array<string>, temperature_2m_max: array<variant>, temperature_2m_min: array<variant>,
        precipitation_sum: array<variant>, wind_speed_10m_max: array<variant>>"""


def read_successful_responses(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    """Read the recorded HTTP 200 responses for an endpoint."""
    responses = read_input(spark, data_dir, "api_responses")
    return responses.filter((col("endpoint") == endpoint) & (col("http_status") == 200))


def parse_daily_readings(responses: DataFrame) -> DataFrame:
    """Explode each response into one reading per valid date. Missing, non-numeric or overflowing measures become null."""
    parsed_df = parse_json_column(
        responses.filter(all_not_null(READING_KEY[:2])),
        "body",
        DAILY_RESPONSE_SCHEMA,
        "answer",
    )
    array_paths = {"day": "answer.daily.time"} | {
        name: f"answer.daily.{field}" for name, (field, _) in MEASURES.items()
    }
    typed_measures = {
        name: variant_number_text(name).try_cast(data_type)
        for name, (_, data_type) in MEASURES.items()
    }
    readings = explode_parallel_arrays(parsed_df, array_paths, "position").withColumn(
        "observation_date", parse_iso_date("day")
    )
    valid_df = readings.filter("observation_date IS NOT NULL")
    return valid_df.select(
        *READING_KEY, *COORDINATES, *alias_columns(typed_measures), *READING_ORDER
    )


def clean_weather(staged_df: DataFrame) -> DataFrame:
    """Drop readings without a maximum temperature, and fill null precipitation and wind speed with 0."""
    valid_df = staged_df.filter("temp_max_c IS NOT NULL").select(
        *READING_KEY, *COORDINATES, *MEASURES
    )
    return valid_df.fillna(0, ["precipitation_mm", "wind_speed_max_kmh"])


def build_wide_weather(weather: DataFrame, countries: DataFrame) -> DataFrame:
    """Enrich cleaned weather with the average temperature and country attributes, which are null for unknown countries."""
    attributes = ["country_name", "capital", "population", "currency_code"]
    avg_temp = (
        ((col("temp_max_c") + col("temp_min_c")) / 2)
        .cast("decimal(5,1)")
        .alias("temp_avg_c")
    )
    return lookup_join(
        weather, countries.select("country_code", *attributes), ["country_code"]
    ).select(
        *READING_KEY,
        *attributes,
        "temp_max_c",
        "temp_min_c",
        avg_temp,
        "precipitation_mm",
        "wind_speed_max_kmh",
    )


class WeatherLoader:
    """Loads the staging and wide tables. Both are partitioned by day, and a load rewrites only the affected partitions."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.log = warehouse.log
        self.staged = warehouse.daily_table("staging/daily_weather", "observation_date")
        self.wide = warehouse.daily_table(
            "marts/daily_weather_wide", "observation_date"
        )

    def stage(
        self,
        responses: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Upsert readings into staging, optionally limited to a date range for a backfill.

        Measures come from the latest reading; coordinates are insert-only and keep their first value.
        """
        if first_day and last_day and first_day > last_day:
            raise ValueError(
                f"The range starts on {first_day}, after its end on {last_day}."
            )
        if first_day and last_day:
            # A substring prefilter is far cheaper than parsing. Keep bodies with Unicode escapes, which may encode a date.
            date_prefix = commonprefix([first_day.isoformat(), last_day.isoformat()])
            responses = responses.filter(
                col("body").contains(f'"{date_prefix}') | col("body").contains("\\u")
            )
        readings = parse_daily_readings(responses)
        observation_date = col("observation_date")
        if first_day:
            readings = readings.filter(observation_date >= first_day)
        if last_day:
            readings = readings.filter(observation_date <= last_day)
        merge_fn = partial(
            upsert_columns,
            keys=READING_KEY,
            order_by=READING_ORDER,
            insert_only=COORDINATES,
        )
        with self.log.step("load_weather") as entry:
            entry.rows_loaded = merge_into_partitions(
                self.staged, readings, merge_fn
            ).rows_written

    def stage_countries_once(self, documents: DataFrame) -> None:
        """Stage countries only if none are staged yet, since they rarely change."""
        if self.warehouse.table(STAGED_COUNTRIES_TABLE).has_rows():
            self.log.skip("load_countries", "Already loaded.")
        else:
            stage_countries(self.warehouse, documents)

    def build_wide(self, days: Sequence[Day]) -> dict[str, int]:
        """Rebuild the wide table partitions for ``days``, run quality checks on them, and return each check's failure count."""
        countries = publish_clean_countries(self.warehouse)
        with self.log.step("build_weather") as entry:
            wide_df = build_wide_weather(
                clean_weather(self.staged.read_days(days)), countries
            )
            entry.rows_loaded = self.wide.replace_days(wide_df, days).rows_written
        required_columns = [*READING_KEY, "country_name", "temp_max_c", "temp_min_c"]
        checks = [
            quality.not_null(f"{column}_not_null", column)
            for column in required_columns
        ]
        checks.append(
            quality.ForeignKey(
                "country_is_known", "country_code", countries, "country_code"
            )
        )
        return report_tests(self.log, [ModelTests(self.wide.read_days(days), checks)])

    def publish_clean_weather(self) -> DataFrame:
        return publish_view("clean_weather", clean_weather(self.staged.read()))


def weather_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert weather responses into staging, and return the staging table with one row per city and day.

    ``since`` and ``before`` filter the responses by fetch time.
    ``first_day`` and ``last_day`` limit the load to a backfill of that date range.
    """
    loader = WeatherLoader(Warehouse(spark, warehouse_dir))
    loader.stage(
        filter_period(
            read_successful_responses(spark, data_dir, "daily"),
            "fetched_at",
            since,
            before,
        ),
        first_day,
        last_day,
    )
    return loader.staged.read().select(*READING_KEY, *COORDINATES, *MEASURES)


def daily_weather_wide_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    logical_date: date | None = None,
) -> DataFrame:
    """Load raw responses into the wide daily weather table, for one ``logical_date`` or for all days."""
    loader = WeatherLoader(Warehouse(spark, warehouse_dir))
    run_concurrently(
        spark,
        partial(
            loader.stage,
            read_successful_responses(spark, data_dir, "daily"),
            logical_date,
            logical_date,
        ),
        partial(loader.stage_countries_once, read_country_documents(spark, data_dir)),
    )
    days = [logical_date] if logical_date else loader.staged.days()
    run_concurrently(
        spark, partial(loader.build_wide, days), loader.publish_clean_weather
    )
    return loader.wide.read()


def validate_weather(staged_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return one row of quality counts for staged weather, with status WARNING if any maximum temperature is null."""
    has_max_temp = col("temp_max_c").isNotNull()
    counts = flag_matches(
        staged_df, "country_code", country_codes, "country_code", "is_known"
    ).agg(
        count("*").alias("weather_rows"),
        count_if(~has_max_temp).alias("null_temperatures"),
        count_if(has_max_temp & col("temp_min_c").isNull()).alias(
            "null_min_temperatures"
        ),
        count_if(has_max_temp & ~col("is_known")).alias("unknown_country_rows"),
    )
    country_count = (
        country_codes.agg(count_distinct("country_code"))
        .scalar()
        .alias("countries_rows")
    )
    status = quality.status_from_violations("null_temperatures").alias("status")
    return counts.select("weather_rows", country_count, *counts.columns[1:], status)


def weather_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the weather and country data that would be staged from the raw responses, with an OK or WARNING status."""
    staged_df = last_per_key(
        parse_daily_readings(read_successful_responses(spark, data_dir, "daily")),
        READING_KEY,
        READING_ORDER,
    )
    country_codes = read_country_documents(spark, data_dir).select(
        country_code().alias("country_code")
    )
    return validate_weather(staged_df, country_codes)
