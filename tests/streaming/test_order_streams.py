"""Order stream tests. Streams are restarted between input files, and some tests inject a mid-batch failure."""

import os
from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from martspark.sources.files import JSON_LINES, write_files
from martspark.sources.inputs import SCHEMAS
from martspark.sources.tables import Table
from martspark.streaming.jobs import order_stream
from tests.helpers import collect_sorted_rows
from tests.shop_records import PRODUCTS, STORES, make_delivery, march_date


@pytest.fixture
def arrive(frame, tmp_path):
    """Return a function that writes deliveries to the inbox as a single Parquet file."""
    file_counter = count()
    return (
        lambda *rows: frame(rows, SCHEMAS["order_feed"])
        .coalesce(1)
        .write.parquet(f"{tmp_path}/inbox/{next(file_counter)}")
    )


@pytest.fixture
def catch_up(spark, frame, tmp_path, warehouse):
    """Return a function that restarts a stream, processes all pending inbox files and returns the output table."""
    (tmp_path / "inbox").mkdir()
    for name, rows in {"shop_products": PRODUCTS, "shop_stores": STORES}.items():
        frame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return lambda task, **options: order_stream(
        spark,
        str(tmp_path),
        warehouse.root,
        task=task,
        inbox=f"{tmp_path}/inbox",
        files_per_batch=1,
        **options,
    )


@pytest.fixture
def crash(catch_up, monkeypatch):
    """Return a function that runs a stream and injects a failure right after it publishes to the named table."""

    def run_with_failure(task, table_name):
        original_publish = Table._publish

        def publish_and_fail(table, *args):
            version = original_publish(table, *args)
            if table.path.endswith(table_name):
                raise RuntimeError("crashed on purpose")
            return version

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            patch.setattr(Table, "_publish", publish_and_fail)
            catch_up(task)

    return run_with_failure


@pytest.mark.parametrize(
    "task", ["land", "enrich", "deduplicate", "sales", "closed_days", "hourly_counts"]
)
def test_empty_inbox_produces_empty_table(catch_up, task):
    assert catch_up(task).isEmpty()


def test_landing_ingests_each_row_exactly_once_and_keeps_source_duplicates(
    arrive, catch_up
):
    delivery = make_delivery(1, "a", 1)
    incomplete_delivery = make_delivery(2, "b", 1, None)
    arrive(delivery, delivery)
    catch_up("land")
    arrive(incomplete_delivery)
    catch_up("land")
    assert collect_sorted_rows(catch_up("land")) == [
        delivery,
        delivery,
        incomplete_delivery,
    ]


def test_landing_ingests_file_with_old_modification_time(arrive, catch_up, tmp_path):
    arrive(make_delivery(1, "a", 1))
    catch_up("land")
    arrive(make_delivery(2, "b", 1))
    old_mtime = datetime(2001, 1, 1).timestamp()
    for file in (tmp_path / "inbox" / "1").iterdir():
        os.utime(file, (old_mtime, old_mtime))
    assert collect_sorted_rows(catch_up("land"), "delivery_id") == [(1,), (2,)]


def test_enrichment_keeps_duplicates_and_unmatched_ids(arrive, catch_up):
    arrive(make_delivery(1, "a", 1, 3, store=" s"), make_delivery(2, "b", 1, None))
    catch_up("enrich")
    arrive(
        make_delivery(1, "a", 1, 3, store=" s"),
        make_delivery(3, "c", 1, store="unlisted"),
    )
    enriched_rows = collect_sorted_rows(
        catch_up("enrich"), "delivery_id", "store_name", "total_amount_eur"
    )
    assert enriched_rows == [(1, "Shop", 6), (1, "Shop", 6), (3, None, 2)]


def test_reads_events_from_json_lines(frame, catch_up, tmp_path):
    write_files(
        frame([make_delivery(1, "a", 8, 3)], SCHEMAS["order_feed"]),
        f"{tmp_path}/inbox/events",
        JSON_LINES,
    )
    assert collect_sorted_rows(
        catch_up("enrich", file_format="jsonl"), "order_date", "total_amount_eur"
    ) == [(march_date(8), 6)]


def test_deduplication_drops_late_duplicates_and_keeps_late_new_records(
    arrive, catch_up, crash
):
    arrive(make_delivery(1, "a", 1), make_delivery(1, "a", 1))
    arrive(make_delivery(3, "a", 30))
    crash("deduplicate", "distinct_deliveries")
    catch_up("deduplicate")
    arrive(make_delivery(1, "a", 1), make_delivery(2, "a", 1, None))
    assert collect_sorted_rows(catch_up("deduplicate"), "delivery_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("failing_table", ["staging/orders", "daily_product_sales"])
def test_corrected_order_moves_to_new_sales_date_after_crash_recovery(
    arrive, catch_up, crash, failing_table
):
    arrive(make_delivery(1, "a", 1), make_delivery(5, "b", 3, 4))
    catch_up("sales")
    arrive(make_delivery(6, "a", 2, 7), make_delivery(2, "b", 1, 9))
    crash("sales", failing_table)
    assert collect_sorted_rows(catch_up("sales"), "sales_date", "total_quantity") == [
        (march_date(2), 7),
        (march_date(3), 4),
    ]


def test_daily_totals_are_published_exactly_once_when_a_later_day_is_fetched(
    arrive, catch_up, crash, warehouse
):
    arrive(
        make_delivery(1, "a", 1),
        make_delivery(2, "early", 2, fetched=1),
        make_delivery(3, "incomplete", 2, None),
    )
    assert catch_up("closed_days").isEmpty()
    arrive(make_delivery(4, "a", 1, 5), make_delivery(5, "a", 1, 9, fetched=2))
    crash("closed_days", "closed_day_totals")
    assert collect_sorted_rows(
        catch_up("closed_days"), "sales_date", "order_count", "total_quantity"
    ) == [(march_date(1), 1, 5)]
    arrive(make_delivery(6, "straggler", 1), make_delivery(7, "c", 3))
    assert collect_sorted_rows(
        catch_up("closed_days"), "sales_date", "total_quantity"
    ) == [(march_date(1), 5), (march_date(2), 1)]
    assert collect_sorted_rows(
        warehouse.table("landing/late_deliveries").read(), "delivery_id"
    ) == [(5,), (6,)]
    assert collect_sorted_rows(
        warehouse.table("landing/open_day_deliveries").read(), "delivery_id"
    ) == [(7,)]


def test_hourly_counts_include_each_delivery_once_regardless_of_arrival_time(
    arrive, catch_up, crash
):
    arrive(make_delivery(1, "a", 8), make_delivery(5, "c", 20))
    assert collect_sorted_rows(catch_up("hourly_counts"), "deliveries") == [(1,), (1,)]
    arrive(make_delivery(1, "a", 8), make_delivery(2, "b", 8, None))
    crash("hourly_counts", "landing/delivery_sightings")
    assert collect_sorted_rows(catch_up("hourly_counts")) == [
        (datetime(2026, 3, 8, 12), "S", 2, 1),
        (datetime(2026, 3, 20, 12), "S", 1, 0),
    ]
