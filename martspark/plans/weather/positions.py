"""Enrich satellite positions with current weather, requested separately for each position's coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martspark.functions.columns import all_of, alias_columns
from martspark.functions.dates import from_epoch_seconds
from martspark.functions.documents import variant_number_text, parse_whole_number
from martspark.functions.numbers import parse_number
from martspark.operators.cleaning import parse_json_column
from martspark.operators.dedup import last_per_key
from martspark.operators.joins import lookup_join
from martspark.operators.loading import upsert_into
from martspark.plans.weather.daily import COORDINATES, read_successful_responses
from martspark.sources.warehouse import Warehouse

POSITION_RESPONSE_SCHEMA = (
    "timestamp: string, position: struct<latitude: string, longitude: string>"
)
CURRENT_WEATHER_SCHEMA = "current: struct<temperature_2m: variant, wind_speed_10m: variant, weather_code: variant>"

_COORDINATE_TYPE = "decimal(8,4)"


def parse_positions(responses_df: DataFrame) -> DataFrame:
    """Parse position responses, keeping those with a valid timestamp and both coordinates in [-180, 180]."""
    coordinate_columns = {
        name: parse_number(f"answer.position.{name}") for name in COORDINATES
    }
    parsed_df = parse_json_column(
        responses_df, "body", POSITION_RESPONSE_SCHEMA, "answer"
    ).select(
        from_epoch_seconds("answer.timestamp").alias("observation_time"),
        *alias_columns(coordinate_columns),
        "response_id",
    )
    is_valid = col("observation_time").isNotNull() & all_of(
        F.abs(name) <= 180 for name in COORDINATES
    )
    return parsed_df.filter(is_valid).withColumns(
        {name: col(name).try_cast(_COORDINATE_TYPE) for name in COORDINATES}
    )


def current_measure_columns() -> list[Column]:
    """Return typed measure columns from the parsed ``answer`` struct. Missing or uncastable values become null."""
    return [
        variant_number_text("answer.current.temperature_2m")
        .try_cast("decimal(5,1)")
        .alias("temp_c"),
        variant_number_text("answer.current.wind_speed_10m")
        .try_cast("decimal(5,1)")
        .alias("wind_speed_kmh"),
        parse_whole_number(
            variant_number_text("answer.current.weather_code"), "int"
        ).alias("weather_code"),
    ]


def current_weather(responses_df: DataFrame) -> DataFrame:
    """Return the weather from the latest parseable response for each requested coordinate pair."""
    coordinate_columns = [col(name).cast(_COORDINATE_TYPE) for name in COORDINATES]
    parsed_df = parse_json_column(
        responses_df, "body", CURRENT_WEATHER_SCHEMA, "answer"
    ).select(*coordinate_columns, *current_measure_columns(), "response_id")
    return last_per_key(parsed_df, COORDINATES, ["response_id"]).drop("response_id")


def position_weather_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join positions to current weather on coordinates and upsert the result by ``observation_time``."""
    weather_df = current_weather(read_successful_responses(spark, data_dir, "current"))
    observations_df = lookup_join(
        parse_positions(read_successful_responses(spark, data_dir, "position")),
        weather_df,
        COORDINATES,
    )
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("staging/position_weather")
    with warehouse.log.step("load_position_weather") as entry:
        entry.rows_loaded = upsert_into(
            table, observations_df, ["observation_time"], ["response_id"]
        ).rows_written
    return table.read().select("observation_time", *weather_df.columns)
