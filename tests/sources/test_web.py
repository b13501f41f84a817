"""API ingestion tests using stub services and local files. All responses, including malformed ones, are synthetic."""

import gc
import json
import random
import time
import urllib.error
import urllib.request
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from martspark.plans.people.extract import (
    USERS_ENDPOINT,
    ingest_api_pages,
    posts_from_api,
    users_from_api,
)
from martspark.plans.shop.extract import daily_sales_from_api, poll_orders
from martspark.plans.weather import extract
from martspark.plans.weather.countries import flatten_countries, parse_countries
from martspark.sources.inputs import read_input
from martspark.sources.web import (
    FetchPolicy,
    HttpService,
    ServiceError,
    fetch,
    fetch_and_record,
)
from tests.helpers import collect_sorted_rows

NO_BACKOFF_POLICY = FetchPolicy(first_wait_seconds=0.0, tasks=2)
NOON = datetime(2026, 3, 2, 12)


@pytest.fixture
def file_service(tmp_path):
    """Return a factory for services backed by JSON files, selected by filling a URL template with request columns."""

    def make_service(url_template, documents):
        for name, document in documents.items():
            (tmp_path / name).write_text(json.dumps(document))
        return HttpService(f"{tmp_path.as_uri()}/{url_template}")

    return make_service


def test_retries_stop_on_success_permanent_error_or_third_attempt(warehouse, frame):
    responses_by_name = {
        "at_once": [(200, "{}")],
        "patient": [(None, None), (429, "{}"), (302, '{"a": 1}')],
        "refused": [(503, "{}"), (404, "{}"), (200, "{}")],
        "garbled": [(200, '{"a"'), (200, "[]"), (200, '{"a": NaN}'), (200, "{}")],
        "silent": [(500, "")],
    }

    def service(request, attempt_no):
        responses = responses_by_name[request["name"]]
        return responses[attempt_no - 1] if attempt_no <= len(responses) else None

    requests_df = frame([(name,) for name in responses_by_name], "name string")
    assert collect_sorted_rows(
        fetch_and_record(
            warehouse, "scripted", requests_df, ["name"], service, NO_BACKOFF_POLICY
        )
    ) == [
        ("at_once", "success", 1, 200, "{}"),
        ("garbled", "gave_up", 3, 200, None),
        ("patient", "success", 3, 302, '{"a": 1}'),
        ("refused", "permanent_error", 2, 404, None),
        ("silent", "gave_up", 1, 500, None),
    ]
    attempts_df = warehouse.table("raw/scripted/attempts").read()
    assert collect_sorted_rows(
        attempts_df.filter("name = 'patient'"), "attempt_no", "http_status"
    ) == [(1, None), (2, 429), (3, 302)]
    assert attempts_df.count() == 10
    assert warehouse.table("raw/scripted/answers").version().rows_written == 2


def test_backoff_increases_and_reusing_results_does_not_refetch(frame, tmp_path):
    call_log_path = tmp_path / "calls"

    def failing_service(request, attempt_no):
        with call_log_path.open("a") as log:
            print(time.monotonic(), file=log)
        return 500, None

    results_df = fetch(
        frame([(1,)], "id int"),
        ["id"],
        failing_service,
        FetchPolicy(first_wait_seconds=0.2, tasks=1),
    )
    assert results_df.collect() == results_df.collect()
    first_ts, second_ts, third_ts = map(float, call_log_path.read_text().split())
    assert second_ts - first_ts >= 0.2
    assert third_ts - second_ts >= 0.4


def make_tracked_page_factory(render_body):
    """Return a page factory that calls ``render_body`` with the request and the number of pages still in memory."""
    live_page_ids = set()

    class Page(str):
        def __del__(self):
            live_page_ids.discard(id(self))

    def make_page(request):
        page = Page(render_body(request, len(live_page_ids)))
        live_page_ids.add(id(page))
        return page

    return make_page


@pytest.mark.parametrize("threads", [1, 8])
def test_large_responses_are_streamed_while_other_requests_are_pending(spark, threads):
    make_page = make_tracked_page_factory(
        lambda request, live_count: json.dumps(
            request | {"held": live_count, "text": "x" * 200_000}
        )
    )

    def service(request, attempt_no):
        return 200 if attempt_no > request["id"] % 3 else 503, make_page(request)

    results_df = fetch(
        spark.range(150),
        ["id"],
        service,
        FetchPolicy(first_wait_seconds=0, tasks=1, threads=threads),
    )
    pages_df = results_df.selectExpr(
        "id", "statuses", "from_json(body, 'id int, held int, text string') AS page"
    )
    assert collect_sorted_rows(
        pages_df.selectExpr(
            "id", "page.id AS answered", "size(statuses)", "length(page.text) AS size"
        )
    ) == [
        (request_id, request_id, request_id % 3 + 1, 200_000)
        for request_id in range(150)
    ]
    assert pages_df.selectExpr("max(page.held)").first()[0] < 50


def test_large_requests_are_read_in_small_batches(spark):
    def service(request, attempt_no):
        live_objects = gc.get_objects() if request["id"] % 10 == 0 else []
        return 200, json.dumps(
            {
                "held": sum(
                    type(obj) is dict and "attachments" in obj for obj in live_objects
                )
            }
        )

    original_conf = spark.conf.getAll
    requests_df = spark.range(100).selectExpr(
        "id", "array(repeat('x', 200000)) AS attachments"
    )
    results_df = fetch(requests_df, ["id"], service, FetchPolicy(tasks=1, threads=1))
    response_count, max_live_requests = results_df.selectExpr(
        "count(body)", "max(from_json(body, 'held int').held)"
    ).first()
    assert response_count == 100
    assert 0 < max_live_requests < 30
    assert spark.conf.getAll == original_conf


def test_large_responses_are_written_in_bounded_row_groups(spark):
    def service(request, attempt_no):
        return 200, json.dumps(
            {"text": random.Random(request["id"]).randbytes(100_000).hex()}
        )

    results_df = fetch(spark.range(150), ["id"], service, FetchPolicy(tasks=1))
    [metadata] = map(pq.read_metadata, results_df.inputFiles())
    assert results_df.filter("length(body) > 200000").count() == 150
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 10 << 20
    )


def test_slow_request_does_not_block_others(spark):
    completed_ids = []

    def service(request, attempt_no):
        deadline = time.monotonic() + 10
        while (
            request["id"] == 0
            and len(completed_ids) < 99
            and time.monotonic() < deadline
        ):
            time.sleep(0.01)
        completed_ids.append(request["id"])
        return 200, json.dumps({"place": len(completed_ids)})

    results_df = fetch(
        spark.range(100, numPartitions=1),
        ["id"],
        service,
        FetchPolicy(tasks=1, threads=2),
    )
    assert collect_sorted_rows(results_df.filter("id = 0"), "body") == [
        ('{"place": 100}',)
    ]


def test_http_error_returns_status_code_and_timeout_returns_none(monkeypatch):
    def failing_urlopen(url, timeout):
        raise (
            TimeoutError
            if url.endswith("slow")
            else urllib.error.HTTPError(url, 404, "Not Found", None, None)
        )

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    service = HttpService("https://api.example/{name}")
    assert [service({"name": name}, 1) for name in ("gone", "slow")] == [
        (404, None),
        (None, None),
    ]


def make_requests(frame, *store_ids):
    return frame(
        [(date(2026, 3, 2), store_id) for store_id in store_ids],
        "logical_date date, store_id string",
    )


def test_polled_orders_match_feed_schema_and_get_sequential_ids(
    warehouse, spark, frame, file_service, empty_dir
):
    order = {"order_id": "W-1", "quantity": 2, "unit_price_eur": 1.5}
    for second_quantity in ("-3.9", "-3.9", "many"):
        service = file_service(
            "{store_id}",
            {"S": {"orders": [order, order | {"quantity": second_quantity}]}},
        )
        assert (
            poll_orders(
                warehouse, make_requests(frame, "S"), service, NO_BACKOFF_POLICY
            )
            == 0
        )
    feed_df = warehouse.table("raw/order_feed").read()
    assert (
        feed_df.drop("request_id", "item_no").dtypes
        == read_input(spark, empty_dir, "order_feed").dtypes
    )
    assert collect_sorted_rows(
        feed_df, "delivery_id", "quantity", "unit_price_eur"
    ) == [
        (1, 2, 1.5),
        (2, -3, 1.5),
        (3, 2, 1.5),
        (4, None, 1.5),
    ]


def test_response_with_null_orders_is_retried_without_blocking_others(
    warehouse, frame, file_service
):
    service = file_service(
        "{store_id}",
        {"busy": {"orders": [{}]}, "idle": {"orders": []}, "odd": {"orders": None}},
    )
    assert (
        poll_orders(
            warehouse,
            make_requests(frame, "busy", "idle", "odd"),
            service,
            NO_BACKOFF_POLICY,
        )
        == 1
    )
    assert warehouse.table("raw/order_feed").read().count() == 1
    assert collect_sorted_rows(
        warehouse.table("raw/order_attempts").read(),
        "store_id",
        "attempt_no",
        "status",
        "order_count",
    ) == [
        ("busy", 1, "success", 1),
        ("idle", 1, "success", 0),
        *(("odd", attempt_no, "error", None) for attempt_no in (1, 2, 3)),
    ]
    assert collect_sorted_rows(warehouse.log.read(), "step_name", "status") == [
        ("extract_orders", "error")
    ]


def test_sales_job_fails_when_a_day_has_no_valid_response(
    spark, warehouse, file_service, empty_dir
):
    url = file_service("{logical_date}", {"2026-03-02": {"date": "2026-03-02"}}).url
    with pytest.raises(ServiceError, match="unanswered: 1"):
        daily_sales_from_api(
            spark,
            empty_dir,
            warehouse.root,
            url=url,
            first_day=NOON.date(),
            first_wait_seconds=0,
        )


def test_user_ingestion_is_atomic_and_idempotent(spark, warehouse, file_service):
    url = file_service(
        "{page}", {"1": {"results": [{"user_id": 1, "address": {"postcode": 501}}] * 2}}
    ).url
    ingest_users = partial(
        users_from_api,
        spark,
        warehouse.root,
        url=url,
        pages=2,
        pulled_at=NOON,
        first_wait_seconds=0,
    )
    with pytest.raises(ServiceError, match="2026-03-02 12:00"):
        ingest_users()
    assert warehouse.table("raw/user_pulls").read().isEmpty()
    file_service("{page}", {"2": {"results": [{"user_id": 2, "login": None}]}})
    for _ in range(2):
        assert collect_sorted_rows(
            ingest_users(), "user_id", "postcode", "loaded_at"
        ) == [(1, "501", NOON), (2, None, NOON)]
    log_entries = (
        warehouse.log.read()
        .filter("step_name = 'extract_users'")
        .orderBy("log_id")
        .collect()
    )
    assert [
        (entry.source, entry.status, entry.rows_loaded) for entry in log_entries
    ] == [
        (url, "error", 0),
        (url, "success", 2),
        (url, "success", 0),
    ]


def test_large_user_ingestion_loads_all_rows_with_bounded_memory(warehouse, frame):
    def render_users_page(request, live_count):
        user = {
            "company_name": "x" * 20_000,
            "address": {"street": {"house_no": live_count}},
        }
        return json.dumps(
            {
                "results": [
                    user | {"user_id": 10 * request["page"] + i} for i in range(10)
                ]
            }
        )

    make_page = make_tracked_page_factory(render_users_page)
    requests_df = frame(
        [(NOON, page_no) for page_no in range(150)], "loaded_at timestamp_ntz, page int"
    )
    ingest_api_pages(
        warehouse,
        USERS_ENDPOINT,
        requests_df,
        lambda request, attempt_no: (200, make_page(request)),
        FetchPolicy(tasks=1),
    )
    user_ids, live_page_counts = zip(
        *collect_sorted_rows(
            warehouse.table(USERS_ENDPOINT.table).read(),
            "user_id",
            "address.street.house_no",
        )
    )
    assert user_ids == tuple(range(1500))
    assert max(live_page_counts) < 50


def test_reingested_post_is_appended_to_raw_and_deduplicated_in_staging(
    spark, warehouse, file_service
):
    for hour, body in [(1, " first 😀"), (2, "edited")]:
        url = file_service("{page}", {"1": [{"id": 7, "userId": 3, "body": body}]}).url
        staged_df = posts_from_api(
            spark, warehouse.root, url=url, pulled_at=NOON.replace(hour=hour)
        )
    assert collect_sorted_rows(staged_df, "post_id", "user_id", "body") == [
        (7, 3, " first 😀")
    ]
    assert warehouse.table("raw/post_feed").read().count() == 2


def test_service_str_omits_credentials():
    assert (
        str(HttpService("https://made:up@api.example/users?key=made-up"))
        == "https://api.example/users"
    )


def test_region_arrays_are_exploded_into_country_documents(warehouse, file_service):
    countries_by_region = {
        "far north": [{"name": {"common": "Norland"}, "area": 2.9}, {}],
        "south": [],
    }
    documents_df = extract.fetch_countries(
        warehouse,
        list(countries_by_region),
        file_service("{world_region}", countries_by_region),
        NO_BACKOFF_POLICY,
    )
    flattened_rows = collect_sorted_rows(
        flatten_countries(parse_countries(documents_df)),
        "doc_no",
        "country_name",
        "area_km2",
        "continent",
    )
    assert flattened_rows == [
        (1, "Norland", 2, "Far north"),
        (2, "Unknown", 0, "Far north"),
    ]


def test_repolling_a_day_replaces_its_orders_in_daily_sales(
    spark, warehouse, file_service, empty_dir
):
    day = date(2026, 3, 2)
    order = dict.fromkeys(
        ["order_id", "store_id", "product_id", "source_updated_at"], "x"
    )
    for quantity in (1, 5):
        response = {
            "orders": [
                {
                    **order,
                    "order_date": str(day),
                    "quantity": quantity,
                    "unit_price_eur": 2,
                }
            ]
        }
        url = file_service("{logical_date}", {str(day): response}).url
        sales_df = daily_sales_from_api(
            spark, empty_dir, warehouse.root, url=url, first_day=day, last_day=day
        )
    assert collect_sorted_rows(
        sales_df, "sales_date", "store_name", "gross_sales_eur"
    ) == [(day, "Unknown store", 10)]


def test_weather_is_fetched_for_countries_with_capital_and_coordinates(
    spark, warehouse, file_service
):
    day = date(2026, 3, 2)
    north_countries = [
        {"cca3": "XAA", "capital": ["aston"], "latlng": [1, 2]},
        {"cca3": "XAB"},
    ]
    response = {"daily": {"time": [str(day)], "temperature_2m_max": [4.25]}}
    weather_df = extract.capital_weather_from_api(
        spark,
        warehouse.root,
        countries_url=file_service("{world_region}", {"north": north_countries}).url,
        weather_url=file_service(
            "{latitude}_{longitude}_{first_day}", {f"1.0000_2.0000_{day}": response}
        ).url,
        regions=["north"],
        first_day=day,
        last_day=day,
    )
    assert collect_sorted_rows(
        weather_df, "city_name", "observation_date", "temp_max_c"
    ) == [("Aston", day, Decimal("4.3"))]


def test_weather_requests_are_deduplicated_by_location_and_failures_yield_nulls(
    warehouse, frame, file_service
):
    positions_df = frame(
        [(1, 5, 6), (2, 5, 6), (3, 7, 8)], "id int, latitude int, longitude int"
    )
    service = file_service(
        "{latitude}_{longitude}", {"5_6": {"current": {"weather_code": 61}}}
    )
    weather_df = extract.fetch_weather_at(
        warehouse, positions_df, service, NO_BACKOFF_POLICY
    )
    assert collect_sorted_rows(weather_df, "id", "weather_code") == [
        (1, 61),
        (2, 61),
        (3, None),
    ]
    assert (
        warehouse.table("raw/current_weather/attempts")
        .read()
        .filter("latitude = 5")
        .count()
        == 1
    )
