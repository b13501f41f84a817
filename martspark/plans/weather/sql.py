"""DuckDB reference queries that compute the results of the country and weather jobs from the raw inputs."""

from martspark.plans.sql import (
    json_number,
    json_text,
    proper_case,
    rounded_ratio,
    parse_json_object,
)


def _try_cast_integer(expr: str, data_type: str) -> str:
    decimal_expr = f"TRY_CAST({expr} AS DECIMAL(38,18))"
    return f"CASE WHEN {decimal_expr} = trunc({decimal_expr}) THEN TRY_CAST({decimal_expr} AS {data_type}) END"


def _extract_daily_measure(array_name: str) -> str:
    return json_number(f"json_extract(doc, '$.daily.{array_name}[' || i || ']')")


_DOCUMENTS = f"FROM (SELECT *, {parse_json_object('payload')} AS doc FROM country_docs) WHERE doc IS NOT NULL"
_POPULATION = _try_cast_integer(json_number("doc->'$.population'"), "BIGINT")
_NAME = json_text("doc->'$.name.common'")
_CAPITAL = json_text("doc->'$.capital[0]'")
_AREA = json_number("doc->'$.area'")

_FLAT_COUNTRIES = f"""
    SELECT doc_no, coalesce({_NAME}, 'Unknown') AS country_name, {_CAPITAL} AS capital,
           coalesce({_POPULATION}, 0) AS population,
           coalesce(TRY_CAST(trunc(TRY_CAST({_AREA} AS DECIMAL(38,18))) AS BIGINT), 0) AS area_km2,
           upper(world_region[1]) || lower(world_region[2:]) AS continent
    FROM ({_DOCUMENTS})"""

NUMBERED_COUNTRIES = f"""
    SELECT doc_no, row_number() OVER (ORDER BY population DESC, doc_no) AS country_id, * EXCLUDE doc_no
    FROM ({_FLAT_COUNTRIES})"""

DENSEST_COUNTRIES = f"""
    SELECT CAST(row_number() OVER (ORDER BY density DESC, doc_no) AS INTEGER) AS density_rank, * EXCLUDE doc_no
    FROM (SELECT *, if(area_km2 > 0, {rounded_ratio("population", "area_km2", 22, 2)}, 0) AS density
          FROM ({_FLAT_COUNTRIES}))
    QUALIFY density_rank <= 20"""

CLEAN_COUNTRIES = f"""
    WITH latest AS (
        SELECT DISTINCT ON (country_code) {json_text("doc->'$.cca3'")} AS country_code, doc
        FROM ({_DOCUMENTS}) WHERE country_code IS NOT NULL ORDER BY doc_no DESC)
    SELECT country_code, {proper_case(_NAME)} AS country_name,
           {proper_case(_CAPITAL)} AS capital,
           TRY_CAST({json_number("doc->'$.latlng[0]'")} AS DECIMAL(7,4)) AS latitude,
           TRY_CAST({json_number("doc->'$.latlng[1]'")} AS DECIMAL(7,4)) AS longitude,
           {_POPULATION} AS population, TRY_CAST({_AREA} AS DECIMAL(12,2)) AS area_km2,
           coalesce(upper(trim(json_keys(doc, '$.currencies')[1], ' ')), '') AS currency_code,
           coalesce(trim({json_text("json_extract(doc, '$.currencies.*')[1]->'$.name'")}, ' '), '') AS currency_name
    FROM latest"""

_RESPONSES = f"""
    FROM (SELECT *, {parse_json_object("body")} AS doc FROM api_responses WHERE http_status = 200) WHERE doc IS NOT NULL"""

STAGED_WEATHER = rf"""
    WITH elements AS (
        SELECT *, unnest(range(CAST(json_array_length(doc, '$.daily.time') AS BIGINT))) AS i
        FROM ({_RESPONSES}) WHERE endpoint = 'daily' AND country_code IS NOT NULL AND city_name IS NOT NULL),
    readings AS (
        SELECT *, TRY_CAST(regexp_extract(doc->>('$.daily.time[' || i || ']'), '^\d{{4}}-\d\d-\d\d$') AS DATE) AS day
        FROM elements)
    SELECT DISTINCT ON (country_code, city_name, day) country_code, city_name, day AS observation_date,
           first_value(latitude) OVER town_day AS latitude, first_value(longitude) OVER town_day AS longitude,
           TRY_CAST({_extract_daily_measure("temperature_2m_max")} AS DECIMAL(5,1)) AS temp_max_c,
           TRY_CAST({_extract_daily_measure("temperature_2m_min")} AS DECIMAL(5,1)) AS temp_min_c,
           TRY_CAST({_extract_daily_measure("precipitation_sum")} AS DECIMAL(7,1)) AS precipitation_mm,
           TRY_CAST({_extract_daily_measure("wind_speed_10m_max")} AS DECIMAL(5,1)) AS wind_speed_max_kmh
    FROM readings WHERE day IS NOT NULL
    WINDOW town_day AS (PARTITION BY country_code, city_name, day ORDER BY response_id, i)
    ORDER BY response_id DESC, i DESC"""

WIDE_WEATHER = f"""
    SELECT country_code, city_name, observation_date, country_name, capital, population, currency_code,
           temp_max_c, temp_min_c, {rounded_ratio("temp_max_c + temp_min_c", "2", 5, 1)} AS temp_avg_c,
           CAST(coalesce(precipitation_mm, 0) AS DECIMAL(7,1)) AS precipitation_mm,
           CAST(coalesce(wind_speed_max_kmh, 0) AS DECIMAL(5,1)) AS wind_speed_max_kmh
    FROM ({STAGED_WEATHER}) LEFT JOIN ({CLEAN_COUNTRIES}) USING (country_code) WHERE temp_max_c IS NOT NULL"""

WEATHER_VALIDATION = f"""
    WITH countries AS ({CLEAN_COUNTRIES})
    SELECT count(*) AS weather_rows, (SELECT count(*) FROM countries) AS countries_rows,
           count(*) - count(temp_max_c) AS null_temperatures,
           count(temp_max_c) FILTER (temp_min_c IS NULL) AS null_min_temperatures,
           count(temp_max_c) FILTER (country_code NOT IN (SELECT country_code FROM countries)) AS unknown_country_rows,
           if(null_temperatures = 0, 'OK', 'WARNING') AS status
    FROM ({STAGED_WEATHER})"""

POSITION_WEATHER = f"""
    WITH places AS (
        SELECT response_id, TRY_CAST(doc->>'$.timestamp' AS DECIMAL(30,6)) AS seconds,
               TRY_CAST(doc->>'$.position.latitude' AS DECIMAL(30,20)) AS lat,
               TRY_CAST(doc->>'$.position.longitude' AS DECIMAL(30,20)) AS lon
        FROM ({_RESPONSES}) WHERE endpoint = 'position'),
    observed AS (
        SELECT DISTINCT ON (seconds) make_timestamp(CAST(seconds * 1000000 AS BIGINT)) AS observation_time,
               CAST(lat AS DECIMAL(8,4)) AS latitude, CAST(lon AS DECIMAL(8,4)) AS longitude
        FROM places WHERE seconds BETWEEN -62135596800 AND 253402300799 AND abs(lat) <= 180 AND abs(lon) <= 180
        ORDER BY response_id DESC),
    weather AS (
        SELECT DISTINCT ON (latitude, longitude) latitude, longitude, doc
        FROM ({_RESPONSES}) WHERE endpoint = 'current' ORDER BY response_id DESC)
    SELECT observed.*, TRY_CAST({json_number("doc->'$.current.temperature_2m'")} AS DECIMAL(5,1)) AS temp_c,
           TRY_CAST({json_number("doc->'$.current.wind_speed_10m'")} AS DECIMAL(5,1)) AS wind_speed_kmh,
           {_try_cast_integer(json_number("doc->'$.current.weather_code'"), "INTEGER")} AS weather_code
    FROM observed LEFT JOIN weather USING (latitude, longitude)"""
