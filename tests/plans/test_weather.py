import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from martspark.plans.weather import countries, daily, positions
from tests.helpers import collect_sorted_rows

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))


def make_weather_response(response_id, latitude, max_temps):
    body = {
        "daily": {
            "time": [str(FIRST), str(SECOND), str(THIRD)],
            "temperature_2m_max": max_temps,
        }
    }
    location = {"city_name": "Aston", "country_code": "XAA", "latitude": latitude}
    metadata = {
        "response_id": response_id,
        "request_id": 1,
        "endpoint": "daily",
        "fetched_at": datetime(2026, 3, 4),
    }
    return {**metadata, **location, "http_status": 200, "body": json.dumps(body)}


def make_country_document(doc_no, **fields):
    return {"doc_no": doc_no, "world_region": "north", "payload": json.dumps(fields)}


def test_backfill_updates_measures_in_range_but_not_coordinates(
    spark, inputs, warehouse
):
    daily.weather_staging_upsert(
        spark,
        inputs(api_responses=[make_weather_response(1, 10, [1, 2, 3])]),
        warehouse.root,
    )
    backfill_dir = inputs(api_responses=[make_weather_response(2, 20, [7, 8, 9])])
    staged_df = daily.weather_staging_upsert(
        spark, backfill_dir, warehouse.root, first_day=SECOND, last_day=SECOND
    )
    assert collect_sorted_rows(
        staged_df, "observation_date", "latitude", "temp_max_c"
    ) == [
        (FIRST, 10, 1),
        (SECOND, 10, 8),
        (THIRD, 10, 3),
    ]
    with pytest.raises(ValueError, match="after its end"):
        daily.weather_staging_upsert(
            spark, backfill_dir, warehouse.root, first_day=THIRD, last_day=FIRST
        )


def test_wide_load_adds_one_day_per_logical_date_and_stages_countries_once(
    spark, inputs, warehouse
):
    data_dir = inputs(
        api_responses=[make_weather_response(1, 10, [1, 2, 3])],
        country_docs=[make_country_document(1, cca3="XAB")],
    )
    for day in (THIRD, FIRST):
        wide_df = daily.daily_weather_wide_load(
            spark, data_dir, warehouse.root, logical_date=day
        )
    assert collect_sorted_rows(
        wide_df, "observation_date", "precipitation_mm", "currency_code"
    ) == [
        (FIRST, 0, None),
        (THIRD, 0, None),
    ]
    statuses = collect_sorted_rows(warehouse.log.read(), "step_name", "status")
    assert [status for step, status in statuses if step == "load_countries"] == [
        "skipped",
        "success",
    ]
    assert ("test country_is_known", "error") in statuses
    assert spark.table("clean_weather").count() == 2


def test_country_refresh_logs_row_count_and_writes_summary_tables(
    spark, inputs, warehouse
):
    documents = [
        make_country_document(i, name={"common": f"C{i}"}, population=i)
        for i in range(7)
    ]
    countries.country_table_refresh(
        spark, inputs(country_docs=documents), warehouse.root
    )
    assert ("refresh countries/countries", 7) in collect_sorted_rows(
        warehouse.log.read(), "step_name", "rows_loaded"
    )
    assert collect_sorted_rows(warehouse.table("countries/per_continent").read()) == [
        ("North", 7)
    ]
    assert collect_sorted_rows(warehouse.table("countries/most_populous").read()) == [
        (f"C{population}", population) for population in range(2, 7)
    ]


def test_countries_without_a_name_are_reported(spark, inputs, warehouse):
    documents = [
        make_country_document(1, cca3="XAA"),
        make_country_document(2, cca3="XAB", name={"common": "Named"}),
    ]
    countries.country_metadata_load(
        spark, inputs(country_docs=documents), warehouse.root
    )
    assert collect_sorted_rows(warehouse.table("countries/without_name").read()) == [
        ("XAA",)
    ]


def test_density_ranking_logs_error_when_source_is_missing(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        countries.country_density_ranking(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_rows(warehouse.log.read(), "step_name", "status") == [
        ("rank_countries", "error")
    ]


def test_wide_table_uses_latest_country_document_with_normalized_values(spark, inputs):
    latest_document = make_country_document(
        2,
        cca3="XAA",
        name={"common": " isle of o'HARA"},
        capital=["b"],
        currencies={" qz": {}, "QA": {}},
    )
    documents = [latest_document, make_country_document(1, cca3="XAA", population=5)]
    data_dir = inputs(
        api_responses=[make_weather_response(1, 10, [-0.05, None])],
        country_docs=documents,
    )
    columns = [
        "country_name",
        "capital",
        "population",
        "currency_code",
        "temp_max_c",
        "temp_avg_c",
    ]
    wide_df = daily.daily_weather_wide_load(spark, data_dir)
    assert collect_sorted_rows(wide_df, *columns) == [
        ("Isle Of O'Hara", "B", None, "QZ", Decimal("-0.1"), None)
    ]


def test_position_joins_latest_valid_response_on_rounded_coordinates(spark, inputs):
    def make_response(response_id, endpoint, body):
        coordinates = {"latitude": Decimal("12.3457"), "longitude": Decimal(-180)}
        return (
            make_weather_response(response_id, None, [])
            | coordinates
            | {"endpoint": endpoint, "body": body}
        )

    # The last response body is intentionally truncated.
    responses = [
        make_response(
            1,
            "position",
            '{"timestamp": 60, "position": {"latitude": "12.34565", "longitude": "-180"}}',
        ),
        make_response(
            2, "current", '{"current": {"temperature_2m": 1, "weather_code": 3}}'
        ),
        make_response(
            3,
            "current",
            '{"current": {"temperature_2m": 2.25, "wind_speed_10m": 10000}}',
        ),
        make_response(4, "current", '{"current": {"temperature_2m": 9'),
    ]
    observations_df = positions.position_weather_load(
        spark, inputs(api_responses=responses)
    )
    assert collect_sorted_rows(observations_df) == [
        (
            datetime(1970, 1, 1, 0, 1),
            Decimal("12.3457"),
            -180,
            Decimal("2.3"),
            None,
            None,
        )
    ]


def test_json_type_mismatches_are_treated_as_missing(spark, inputs):
    mistyped_document = make_country_document(
        1,
        cca3="XAA",
        name={"common": {"x": 1}},
        capital=[["T"]],
        population="5",
        area=[2],
    )
    data_dir = inputs(
        country_docs=[mistyped_document, make_country_document(2, cca3=["XAB"])],
        api_responses=[make_weather_response(1, None, ["12.5", 12.5, {}])],
    )
    countries_df = countries.country_table_refresh(spark, data_dir)
    assert (
        collect_sorted_rows(
            countries_df, "country_name", "capital", "population", "area_km2"
        )
        == [("Unknown", None, 0, 0)] * 2
    )
    metadata_df = countries.country_metadata_load(spark, data_dir)
    assert collect_sorted_rows(
        metadata_df, "country_code", "country_name", "capital"
    ) == [("XAA", None, None)]
    staged_df = daily.weather_staging_upsert(spark, data_dir)
    assert collect_sorted_rows(staged_df, "observation_date", "temp_max_c") == [
        (FIRST, None),
        (SECOND, 12.5),
        (THIRD, None),
    ]
