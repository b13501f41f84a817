"""DuckDB reference queries that compute the expected results of the trip jobs from the raw inputs."""

from martspark.plans.sql import rounded_ratio


def round_two_decimals(expr: str) -> str:
    """Return SQL that rounds a double by its decimal string rather than its binary value. Non-finite values become null."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(28,2))"


def _rounded_mean(expr: str, factor: str = "1") -> str:
    return rounded_ratio(
        f"CAST(sum({expr}) AS DECIMAL(28,2)) * {factor}", f"count({expr})", 18, 2
    )


def _extract_trimmed(expr: str, pattern: str) -> str:
    return rf"regexp_extract({expr}, '^[\s\v\x85\pZ]*({pattern})[\s\v\x85\pZ]*$', 1)"


_TRIPS_CTE = f"""
    trips AS (
        SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
               CAST(pickup_ts AS DATE) AS pickup_date, if(isfinite(fare_amount), fare_amount, NULL) AS finite_fare,
               {round_two_decimals("fare_amount")} AS fare, {round_two_decimals("trip_distance")} AS miles,
               {round_two_decimals("total_amount")} AS total,
               date_diff('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts)) AS seconds,
               coalesce(finite_fare > 0, false) AS good_fare,
               coalesce(isfinite(trip_distance) AND trip_distance > 0, false) AS good_distance,
               coalesce(dropoff_ts > pickup_ts, false) AS good_times,
               good_fare AND good_distance AND good_times AS valid,
               coalesce(pickup_date IN ('2016-01-01', '2016-01-18', '2016-02-15'), false) AS is_holiday
        FROM taxi_trips)"""

_DAILY_METRIC_AGGREGATES = f"""
    count(*) AS trip_count, CAST(sum(total) AS DECIMAL(28,2)) AS total_revenue,
    {_rounded_mean("total")} AS avg_revenue_per_trip,
    {rounded_ratio("sum(seconds)", "60 * count(*)", 18, 1)} AS avg_trip_minutes,
    {_rounded_mean("miles")} AS avg_trip_distance"""

_ZONE_BANDS = """
    pickup_zip, CASE WHEN trip_distance >= 5 THEN '5+ mi' WHEN trip_distance >= 2 THEN '2-5 mi' ELSE '0-2 mi' END
        AS distance_band, count(*) AS trip_count"""
_ZONE_TRIPS = "trips WHERE pickup_zip IS NOT NULL AND good_fare AND good_distance"

SILVER_TRIPS = f"""
    WITH {_TRIPS_CTE}
    SELECT trip_id, pickup_ts, dropoff_ts,
           TRY_CAST({_extract_trimmed("passenger_count", "[+-]?[0-9]+")} AS INTEGER) AS passenger_count,
           trip_distance, fare_amount, if(isfinite(total_amount), total_amount, NULL) AS total_amount,
           TRY_CAST({_extract_trimmed("payment_type", "[+-]?[0-9]+")} AS INTEGER) AS payment_type, seconds / 60 AS trip_minutes
    FROM trips WHERE valid"""

DAILY_METRICS = f"WITH {_TRIPS_CTE} SELECT pickup_date, {_DAILY_METRIC_AGGREGATES} FROM trips WHERE valid GROUP BY ALL"

DAILY_METRICS_BY_AIRPORT = f"""
    WITH {_TRIPS_CTE}
    SELECT pickup_date, trip_distance > 10 AS is_airport_trip, {_DAILY_METRIC_AGGREGATES} FROM trips WHERE valid GROUP BY ALL"""

DAILY_ATTRITION = f"""
    WITH {_TRIPS_CTE}
    SELECT pickup_date, count(*) AS bronze_rows, count(*) FILTER (valid) AS silver_rows,
           count(*) FILTER (NOT valid) AS rows_lost, rows_lost / bronze_rows AS lost_share,
           count(*) FILTER (NOT good_fare) AS bad_fare, count(*) FILTER (NOT good_distance) AS bad_distance,
           count(*) FILTER (NOT good_times) AS bad_times
    FROM trips GROUP BY pickup_date"""

ZONE_SUMMARY = f"""
    WITH {_TRIPS_CTE}
    SELECT {_ZONE_BANDS}, {_rounded_mean("miles")} AS avg_trip_distance, {_rounded_mean("fare")} AS avg_fare_amount
    FROM {_ZONE_TRIPS} GROUP BY ALL"""

METRIC_ZONE_SUMMARY = f"""
    WITH {_TRIPS_CTE}
    SELECT {_ZONE_BANDS}, {_rounded_mean("miles", "1.60934")} AS avg_trip_distance_km,
           {_rounded_mean("fare", "0.92")} AS avg_fare_amount_eur
    FROM {_ZONE_TRIPS} GROUP BY ALL"""

DAILY_FARES = f"""
    WITH {_TRIPS_CTE}
    SELECT pickup_date, count(*) AS trip_count, {_rounded_mean("fare")} AS avg_fare,
           CAST(sum(fare) AS DECIMAL(28,2)) AS total_fare, {_rounded_mean("miles")} AS avg_distance
    FROM trips GROUP BY pickup_date"""

HOLIDAY_FARES = f"""
    WITH {_TRIPS_CTE}
    SELECT is_holiday, count(*) AS trip_count, {_rounded_mean("fare")} AS avg_fare FROM trips GROUP BY is_holiday"""

TRIPS_PER_HOLIDAY = f"""
    WITH {_TRIPS_CTE}
    SELECT pickup_date AS holiday_date,
           CASE day(pickup_date) WHEN 1 THEN 'New Year''s Day' WHEN 18 THEN 'Martin Luther King Jr. Day'
                ELSE 'Presidents'' Day' END AS holiday_name,
           count(*) AS trip_count, {_rounded_mean("fare")} AS avg_fare
    FROM trips WHERE is_holiday GROUP BY ALL"""

WEEKDAY_TRIP_CLASSES = f"""
    WITH {_TRIPS_CTE}
    SELECT dayname(pickup_date) AS day_name,
           CASE WHEN isnan(trip_distance) THEN NULL WHEN trip_distance >= 5 THEN 'long'
                WHEN trip_distance >= 1 THEN 'medium' WHEN trip_distance < 1 THEN 'short' END AS trip_class,
           count(*) AS trip_count
    FROM trips WHERE pickup_date IS NOT NULL AND NOT is_holiday GROUP BY ALL"""

HIGHEST_FARE_TRIPS = f"""
    WITH {_TRIPS_CTE}
    SELECT pickup_date,
           CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY fare_amount DESC, trip_id) AS INTEGER)
               AS fare_rank,
           trip_id, pickup_ts, fare_amount
    FROM trips WHERE pickup_date IS NOT NULL AND finite_fare IS NOT NULL QUALIFY fare_rank <= 3"""

FARE_CHANGES = f"""
    WITH {_TRIPS_CTE}
    SELECT trip_id, pickup_date, finite_fare AS fare_amount,
           lag(finite_fare) OVER (PARTITION BY pickup_date ORDER BY pickup_ts, trip_id) AS prev_fare,
           finite_fare - prev_fare AS fare_delta
    FROM trips WHERE pickup_date IS NOT NULL"""

FIRST_AND_LAST_TRIPS = f"""
    WITH {_TRIPS_CTE}
    SELECT pickup_date, a.trip_id AS first_trip_id, a.pickup_ts AS first_pickup_ts, a.fare_amount AS first_fare,
           z.trip_id AS last_trip_id, z.pickup_ts AS last_pickup_ts, z.fare_amount AS last_fare
    FROM (SELECT DISTINCT ON (pickup_date) * FROM trips ORDER BY pickup_ts, trip_id) a
    JOIN (SELECT DISTINCT ON (pickup_date) * FROM trips ORDER BY pickup_ts DESC, trip_id DESC) z USING (pickup_date)"""

LONG_TRIPS = f"""
    WITH {_TRIPS_CTE}
    SELECT trip_id, pickup_ts, dropoff_ts, trip_distance, finite_fare AS fare_amount,
           finite_fare / trip_distance AS fare_per_mile
    FROM trips WHERE good_distance AND trip_distance > 5"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, count(*) - count(x) AS missing_count,
           avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT if(isfinite({column}), {column}, NULL) AS x FROM taxi_trips)"""
    for column in ("trip_distance", "fare_amount", "total_amount")
)

DISTINCT_TRIPS = """
    SELECT min(trip_id) AS trip_id, * EXCLUDE trip_id, count(*) AS record_count FROM taxi_trips GROUP BY ALL"""

_PASSENGER_COUNT_TEXT = _extract_trimmed(
    "passenger_count", r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)

IMPUTED_PASSENGERS = f"""
    SELECT trip_id, coalesce(readable, avg(readable) OVER ()) AS passengers, readable IS NULL AS was_imputed
    FROM (SELECT trip_id, TRY_CAST({_PASSENGER_COUNT_TEXT} AS DOUBLE) AS x, if(isfinite(x), x, NULL) AS readable FROM taxi_trips)"""

_MONTH_COLUMNS = """
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month"""

EXPORTED_TRIPS = f"""
    SELECT unnest(['csv', 'parquet']) AS file_format, * EXCLUDE (pickup_zip, dropoff_zip), {_MONTH_COLUMNS} FROM taxi_trips"""

JANUARY_TRIPS = f"""
    SELECT trip_id, {_MONTH_COLUMNS}, tpep_pickup_datetime, trip_distance, fare_amount, total_amount
    FROM taxi_trips WHERE pickup_month = 1"""
