import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median, when

from martspark.functions.numbers import exact_mean
from martspark.operators.regression import fit_median_regression
from martspark.plans.trips import corrections, fares, layers, layout, screening, zones
from martspark.plans.trips.raw import read_trips
from martspark.sources.inputs import SCHEMAS
from martspark.sources.tables import NULL_PARTITION
from tests.helpers import collect_sorted_rows


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_gold_can_be_refreshed_from_any_stored_layer(
    spark, awkward_dir, warehouse, tmp_path
):
    gold_rows = collect_sorted_rows(
        layers.trip_medallion_load(spark, awkward_dir, warehouse.root)
    )
    for start_from in ("bronze", "silver"):
        assert (
            collect_sorted_rows(
                layers.trip_medallion_load(
                    spark, str(tmp_path), warehouse.root, start_from=start_from
                )
            )
            == gold_rows
        )
    tables = [
        warehouse.table(name) for name in (layers.BRONZE, layers.SILVER, layers.GOLD)
    ]
    assert [len(table.history()) for table in tables] == [1, 2, 3]
    dropped_count = tables[0].read().count() - tables[1].read().count()
    assert (
        f"Rows lost between bronze and silver: {dropped_count}.",
    ) in collect_sorted_rows(warehouse.log.read(), "message")


@pytest.mark.parametrize(("floor", "lowest_kept"), [(2.5, 2.5), (0.0, 0.004)])
def test_fare_floor_is_inclusive_but_zero_fares_are_dropped(
    spark, awkward_dir, floor, lowest_kept
):
    silver_df = layers.trip_silver_layer(spark, awkward_dir, fare_floor=floor)
    assert silver_df.agg(F.min("fare_amount")).first()[0] == lowest_kept


def test_previous_silver_version_is_readable_after_adding_airport_flag(
    spark, awkward_dir, warehouse
):
    layers.trip_airport_daily_gold(spark, awkward_dir, warehouse.root)
    silver = warehouse.table(layers.SILVER)
    assert silver.read(1).columns == [*silver.read(0).columns, "is_airport_trip"]


def test_zone_summary_table_name_includes_owner(spark, awkward_dir):
    summary_df = zones.trip_zone_band_summary(spark, awkward_dir, owner="Fleet-Team")
    assert collect_sorted_rows(
        spark.table("zone_summary_fleet_team")
    ) == collect_sorted_rows(summary_df)


def test_daily_fares_match_between_sql_view_and_dataframe_api(spark, awkward_dir):
    sql_df = fares.trip_daily_fares_view(spark, awkward_dir)
    api_df = fares.aggregate_daily_fares(read_trips(spark, awkward_dir))
    assert sql_df.dtypes == api_df.dtypes
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(api_df)


def test_accepts_custom_holiday_calendar(spark, awkward_dir):
    all_pickup_dates_df = read_trips(spark, awkward_dir).selectExpr(
        "cast(tpep_pickup_datetime AS date) AS holiday_date"
    )
    assert fares.ordinary_weekday_trip_classes(
        spark, awkward_dir, holidays=all_pickup_dates_df
    ).isEmpty()


def test_corrections_are_versioned_and_can_be_rolled_back(warehouse, frame):
    trips_table = warehouse.table("trips")
    records = [(1, 1.0, 3.0), (2, math.nan, math.nan), (3, 9.0, 51.0), (4, None, None)]
    trips_table.replace(
        frame(records, "trip_id long, fare_amount double, trip_distance double")
    )
    corrections.apply_trip_corrections(
        trips_table, frame([(3, 20.0), (4, 1.0)], "trip_id long, fare_amount double")
    )
    assert repr(collect_sorted_rows(trips_table.read())) == repr(
        [(1, 2.5, 3.0), records[1], (3, 20.0, None), (4, 1.0, None)]
    )
    trips_table.restore(0)
    assert collect_sorted_rows(corrections.get_correction_history(trips_table)) == [
        (0, "write", 4, 0, 0, 4, 10),
        (1, "update", 0, 1, 0, 4, 11.5),
        (2, "delete", 0, 0, 1, 3, 2.5),
        (3, "merge", 1, 1, 0, 4, 23.5),
        (4, "restore", 0, 3, 0, 4, 10),
    ]


def test_merges_fare_corrections_from_csv_into_bronze(
    spark, warehouse, frame, tmp_path
):
    trips_df = frame(
        [(1, 9.0, 1.0)], "trip_id long, fare_amount double, trip_distance double"
    )
    warehouse.refresh(layers.BRONZE, trips_df)
    (tmp_path / "fares.csv").write_text("trip_id,fare_amount\n1,7.5\n")
    history_df = corrections.trip_corrections(
        spark, warehouse.root, fare_corrections=str(tmp_path / "fares.csv")
    )
    assert collect_sorted_rows(history_df)[-1] == (3, "merge", 0, 1, 0, 1, 7.5)


def test_month_query_prunes_other_partitions(spark, awkward_dir):
    january_df = layout.trip_partitioned_layout(spark, awkward_dir)
    expected = collect_sorted_rows(january_df, "trip_id")
    other_month_files = [
        file
        for file in january_df.inputFiles()
        if "pickup_month=1/" not in unquote(file)
    ]
    for file in other_month_files:
        Path(unquote(urlparse(file).path)).write_bytes(b"deliberately not Parquet")
    assert other_month_files and collect_sorted_rows(january_df, "trip_id") == expected


def test_approx_percentiles_are_observed_fares_within_rank_tolerance(spark, data_dir):
    fares_by_zone = defaultdict(list)
    for zone, fare in (
        read_trips(spark, data_dir).select("pickup_zip", "fare_amount").collect()
    ):
        if fare is not None and math.isfinite(fare):
            fares_by_zone[zone].append(fare)
    estimates = screening.approx_fare_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(fares_by_zone)
    for zone, count, *percentiles in estimates:
        sorted_fares = sorted(fares_by_zone[zone])
        tolerance = 0.005 * count + 1
        assert count == len(sorted_fares) and percentiles == sorted(percentiles)
        for quantile, fare in zip(screening.FARE_QUANTILES.values(), percentiles):
            min_rank = bisect_left(sorted_fares, fare) + 1
            max_rank = bisect_right(sorted_fares, fare)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_fare_model_halves_median_baseline_error_on_holdout_trips(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    train_df = layers.clean_trips(read_trips(spark, data_dir)).filter(
        "pickup_ts < TIMESTAMP_NTZ '2016-03-01'"
    )
    baseline_fare = train_df.agg(median("fare_amount")).first()[0]
    scored_trips = screening.fare_plausibility_model(spark, data_dir).collect()
    model_error = statistics.median(abs(trip.fare_gap) for trip in scored_trips)
    assert (
        model_error
        <= statistics.median(
            abs(trip.fare_amount - baseline_fare) for trip in scored_trips
        )
        / 2
    )


def test_predictions_are_finite_and_free_of_target_leakage(
    spark, awkward_dir, tmp_path
):
    is_scored = expr("tpep_pickup_datetime >= TIMESTAMP_NTZ '2016-03-01'")
    tripled_fares_df = read_trips(spark, awkward_dir).withColumn(
        "fare_amount", col("fare_amount") * when(is_scored, 3).otherwise(1)
    )
    tripled_fares_df.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    before, after = (
        collect_sorted_rows(
            screening.fare_plausibility_model(spark, input_dir),
            "trip_id",
            "expected_fare",
        )
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert before and before == after
    assert all(math.isfinite(prediction) for _, prediction in before)


def test_silver_row_counts_use_current_bronze_version_after_restore_or_append(
    warehouse, frame
):
    pickup_ts = datetime(2016, 1, 1, 8)
    dropoff_ts = datetime(2016, 1, 1, 9)
    trips_df = frame(
        [
            (1, pickup_ts, dropoff_ts, "1", 1.0, fare, 5.0, "1", 1, 1)
            for fare in (5.0, 6.0, 0.0)
        ],
        SCHEMAS["taxi_trips"],
    )
    bronze = layers.refresh_bronze(warehouse, trips_df)
    for modify_bronze in (
        lambda: bronze.restore(0),
        lambda: bronze.append(bronze.read()),
    ):
        modify_bronze()
        layers.refresh_silver(warehouse)
    log_df = warehouse.log.read().filter(f"step_name = 'refresh {layers.SILVER}'")
    assert collect_sorted_rows(log_df, "rows_received", "rows_loaded") == [
        (3, 2),
        (6, 4),
    ]


def test_merge_rewrites_only_affected_partitions(warehouse, frame):
    records = [(day, datetime(2016, 1, day), 9.0) for day in (1, 2)]
    schema = "trip_id long, tpep_pickup_datetime timestamp_ntz, fare_amount double"
    bronze = layers.refresh_bronze(warehouse, frame(records, schema))
    corrections_df = frame([(2, 4.0), (3, 5.0)], SCHEMAS["fare_corrections"])
    corrections.merge_fare_corrections(
        warehouse.as_stored(layers.BRONZE), corrections_df
    )
    assert bronze.days_changed_since(0) == ["2016-01-02", NULL_PARTITION]
    corrections.merge_fare_corrections(bronze, corrections_df)
    assert collect_sorted_rows(bronze.read(), "trip_id", "fare_amount") == [
        (1, 9.0),
        (2, 4.0),
        (3, 5.0),
    ]


def test_mean_with_unit_conversion_is_rounded_once(frame):
    miles_df = frame([(Decimal("133.94"),)], "miles decimal(28,2)")
    assert miles_df.agg(exact_mean("miles", 18, 2, Decimal("1.60934"))).first()[
        0
    ] == Decimal("215.55")


def test_median_regression_fits_long_trips_and_is_robust_to_outliers(frame):
    short_trips = [(1.0, 5.0)] * 90
    long_trips = [(20.0, 62.0)] * 8
    outliers = [(1e4, 5.0), (1.7e308, 7.0)]
    trips_df = frame(short_trips + long_trips + outliers, "miles double, fare double")
    model = fit_median_regression(trips_df, ["miles"], "fare")
    assert (model.intercept, model.slopes["miles"]) == pytest.approx(
        (2.0, 3.0), abs=0.01
    )
    assert all(
        math.isfinite(prediction)
        for (prediction,) in trips_df.select(model.predict()).collect()
    )
