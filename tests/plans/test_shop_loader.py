from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.types import StructType

from martspark.plans.shop import jobs, orders
from martspark.plans.shop.loader import (
    BUILD_SALES,
    ENRICHED_ORDERS_VIEW,
    ShopLoader,
    SourceCalendar,
)
from martspark.plans.shop.withdrawals import withdrawn_orders_sync
from martspark.sources.inputs import SCHEMAS
from martspark.sources.tables import DailyTable
from martspark.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows
from tests.shop_records import PRODUCTS, STORES, make_delivery, march_date

CALENDAR = SourceCalendar(march_date(1), march_date(4), business_date=march_date(4))


@pytest.fixture
def feed(frame):
    return lambda *deliveries: frame(deliveries, SCHEMAS["order_feed"])


@pytest.fixture
def masters(frame):
    return frame(PRODUCTS, SCHEMAS["shop_products"]), frame(
        STORES, SCHEMAS["shop_stores"]
    )


@pytest.fixture
def shop(warehouse, masters):
    loader = ShopLoader(warehouse, CALENDAR)
    loader.refresh_masters(*masters)
    return loader


def read_daily_quantities(loader):
    return {
        day.day: quantity
        for day, quantity in collect_sorted_rows(
            loader.sales.read(), "sales_date", "total_quantity"
        )
    }


def read_step_log(log_owner, step_name, *columns):
    return collect_sorted_rows(
        log_owner.log.read().filter(f"step_name = '{step_name}'"), *columns
    )


def inject_sales_write_failure(monkeypatch):
    original_replace_days = DailyTable.replace_days

    def failing_replace_days(table, *args):
        if table.day_column == "sales_date":
            raise RuntimeError("stopped")
        return original_replace_days(table, *args)

    monkeypatch.setattr(DailyTable, "replace_days", failing_replace_days)


def test_load_is_idempotent_and_deduplicates_rejected_rows(shop, feed, masters, spark):
    deliveries_df = feed(
        make_delivery(1, "a", 1),
        make_delivery(2, "a", 1, 5),
        make_delivery(3, "a", 1, None),
        make_delivery(3, "a", 1, None),
    )
    for _ in range(2):
        shop.load(deliveries_df, *masters)
    assert read_daily_quantities(shop) == {1: 5}
    assert collect_sorted_rows(shop.rejected.read(), "delivery_id") == [(3,)]
    assert collect_sorted_rows(
        spark.table(ENRICHED_ORDERS_VIEW), "store_name", "total_amount_eur"
    ) == [("Shop", 10)]


def test_restart_between_steps_clears_old_partition_of_moved_order(
    shop, warehouse, feed, masters, monkeypatch
):
    shop.load(feed(make_delivery(1, "a", 1), make_delivery(2, "b", 3)), *masters)
    unaffected_files = shop.sales.read_days([march_date(3)]).inputFiles()
    correction_df = feed(make_delivery(3, "a", 2, 7))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        inject_sales_write_failure(patch)
        shop.load(correction_df, *masters)
    assert read_daily_quantities(shop) == {1: 1, 3: 1}
    ShopLoader(Warehouse(warehouse.spark, warehouse.root)).load(correction_df, *masters)
    assert read_daily_quantities(shop) == {2: 7, 3: 1}
    assert shop.sales.read_days([march_date(3)]).inputFiles() == unaffected_files


def test_master_refresh_is_skipped_unless_forced_and_retains_rows_missing_from_source(
    shop, frame, masters
):
    new_stores_df = frame(
        [(1, "T", "Other", None, None), (2, None, "No id", None, None)],
        SCHEMAS["shop_stores"],
    )
    shop.refresh_masters(masters[0], new_stores_df)
    assert collect_sorted_rows(shop.stores.read(), "store_id") == [("S",)]
    shop.refresh_masters(
        frame([(0, "P", None, "Garden", None)], SCHEMAS["shop_products"]),
        new_stores_df,
        force=True,
    )
    assert collect_sorted_rows(shop.stores.read(), "store_id") == [("S",), ("T",)]
    assert collect_sorted_rows(shop.products.read(), "product_name", "category") == [
        (None, "Garden")
    ]
    assert read_step_log(shop, "load_stores", "status") == [
        ("skipped",),
        ("success",),
        ("success",),
    ]
    assert not shop.orders.exists() and not shop.sales.exists()


def test_backfill_rebuilds_only_requested_date_range(shop, feed, masters):
    initial_deliveries = [
        make_delivery(1, "a", 1),
        make_delivery(2, "b", 2),
        make_delivery(3, "c", 3),
    ]
    shop.load(feed(*initial_deliveries), *masters)
    unaffected_files = shop.sales.read_days([march_date(1)]).inputFiles()
    full_feed_df = feed(
        *initial_deliveries,
        make_delivery(4, "a", 1, 9),
        make_delivery(5, "b", 4),
        make_delivery(6, "c", 3, 8),
    )
    for _ in range(2):
        shop.backfill(full_feed_df, march_date(2), march_date(3))
    assert read_daily_quantities(shop) == {1: 1, 3: 8}
    assert shop.sales.read_days([march_date(1)]).inputFiles() == unaffected_files
    assert (
        read_step_log(shop, BUILD_SALES, "logical_date", "rows_loaded").count(
            (march_date(2), 0)
        )
        == 2
    )


@pytest.mark.parametrize(
    "days",
    [
        (march_date(3), march_date(2)),
        (date(2026, 2, 28), march_date(2)),
        (march_date(2), march_date(5)),
    ],
)
def test_backfill_rejects_reversed_or_out_of_bounds_range(warehouse, feed, days):
    with pytest.raises(ValueError, match="after its end|only covers"):
        ShopLoader(warehouse, CALENDAR).backfill(feed(), *days)


def test_scheduled_run_fills_gaps_after_failure_then_refreshes_open_day(
    shop, feed, monkeypatch
):
    deliveries_df = feed(
        make_delivery(1, "a", 1), make_delivery(2, "b", 2), make_delivery(3, "c", 4)
    )
    shop.run_day(deliveries_df, march_date(2))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        inject_sales_write_failure(patch)
        shop.run_scheduled(deliveries_df)
    assert shop.run_scheduled(deliveries_df) == [march_date(1), march_date(3)]
    assert read_daily_quantities(shop) == {1: 1, 2: 1}
    assert shop.run_scheduled(deliveries_df) == [march_date(4)]
    assert read_daily_quantities(shop) == {1: 1, 2: 1, 4: 1}


def test_scheduled_run_logs_skip_when_nothing_is_due(spark, empty_dir, warehouse):
    future_calendar = SourceCalendar(
        march_date(2), march_date(3), business_date=march_date(1)
    )
    assert jobs.daily_sales_scheduled_catch_up(
        spark, empty_dir, warehouse.root, calendar=future_calendar
    ).isEmpty()
    assert read_step_log(warehouse, "run_scheduled", "status") == [("skipped",)]


def test_each_day_is_staged_atomically(shop, feed):
    valid_batch = [make_delivery(1, "a", 1), make_delivery(2, "a", 1)] * 2
    invalid_batch = [make_delivery(3, "b", 2), make_delivery(4, "c", 2, None)]
    shop.stage_whole_days(feed(*valid_batch, *invalid_batch, make_delivery(5, "d", 9)))
    assert collect_sorted_rows(shop.orders.read(), "order_id", "delivery_id") == [
        ("a", 2)
    ]
    assert read_step_log(
        shop, "load_orders", "logical_date", "status", "rows_received", "rows_loaded"
    ) == [
        (march_date(1), "success", 2, 1),
        (march_date(2), "error", 2, 0),
        (march_date(9), "skipped", 1, 0),
    ]


def test_day_failing_quality_checks_keeps_existing_rows(shop, feed, masters):
    shop.load(feed(make_delivery(1, "a", 1), make_delivery(2, "b", 2)), *masters)
    shop.stage_orders(
        feed(
            make_delivery(3, "a", 1, 4, store=" s "),
            make_delivery(4, "b", 2, 6, store="unlisted"),
        )
    )
    shop.build_checked_days()
    assert read_daily_quantities(shop) == {1: 4, 2: 1}
    [(day, message)] = collect_sorted_rows(
        shop.log.read().filter("message LIKE 'Withheld%'"), "logical_date", "message"
    )
    assert day == march_date(2) and "unknown store: 1" in message


def test_catch_up_resumes_from_imported_run_log_then_refreshes_open_day(
    spark, inputs, warehouse
):
    completed_runs = [
        {"step_name": BUILD_SALES, "status": "success", "logical_date": march_date(day)}
        for day in (1, 2)
    ]
    data_dir = inputs(run_log=completed_runs)
    for expected in [
        (march_date(3), "missing", 0, 0, 0),
        (march_date(4), "open_day", 0, 0, 0),
    ]:
        catch_up_df = jobs.daily_sales_scheduled_catch_up(
            spark, data_dir, warehouse.root, calendar=CALENDAR
        )
        assert collect_sorted_rows(catch_up_df) == [expected]


def test_sales_changes_include_both_dates_of_moved_order_and_ignore_redelivery(feed):
    deliveries_df = feed(
        make_delivery(1, "a", 1),
        make_delivery(2, "b", 3),
        make_delivery(3, "a", 2, 4),
        make_delivery(4, "b", 3),
    )
    changes_df = orders.compute_sales_changes(
        deliveries_df, was_published=deliveries_df.delivery_id <= 2
    )
    assert collect_sorted_rows(changes_df) == [
        (march_date(1), 1, -1, -2),
        (march_date(2), 1, 1, 8),
    ]


def write_shop_inputs(inputs, deliveries, products):
    tables = {
        "order_feed": deliveries,
        "shop_products": products,
        "shop_stores": STORES,
    }
    field_names = {name: StructType.fromDDL(SCHEMAS[name]).names for name in tables}
    return inputs(
        **{
            name: [dict(zip(field_names[name], row)) for row in rows]
            for name, rows in tables.items()
        }
    )


def test_late_arriving_or_renamed_product_updates_product_name(
    spark, inputs, warehouse
):
    renamed_products = [(1, "p", "Wok", "Kitchen", None)]
    for products, expected_name in [
        ([], "Unknown product"),
        (PRODUCTS, "Pan"),
        (renamed_products, "Wok"),
        (renamed_products, "Wok"),
    ]:
        data_dir = write_shop_inputs(inputs, [make_delivery(1, "a", 1)], products)
        assert collect_sorted_rows(
            jobs.daily_product_sales_load(spark, data_dir, warehouse.root),
            "product_name",
        ) == [(expected_name,)]
    assert ShopLoader(warehouse).sales.days_changed_since(2) == []


def test_quality_gate_publishes_day_once_missing_product_is_loaded(
    spark, inputs, warehouse
):
    unrelated_products = [(1, "Q", "Quilt", None, None)]
    for products, keep_masters, expected_published in [
        (unrelated_products, False, False),
        (PRODUCTS, True, False),
        (PRODUCTS, False, True),
    ]:
        data_dir = write_shop_inputs(inputs, [make_delivery(1, "a", 1)], products)
        results_df = jobs.daily_sales_quality_gate(
            spark, data_dir, warehouse.root, keep_masters=keep_masters
        )
        assert collect_sorted_rows(results_df, "published") == [(expected_published,)]


def test_stored_row_counts_use_current_order_date_without_writing_to_log(
    spark, shop, warehouse, feed, masters
):
    shop.load(
        feed(
            make_delivery(1, "a", 1), make_delivery(2, "a", 2), make_delivery(3, "b", 2)
        ),
        *masters,
    )
    log_entry_count = shop.log.read().count()
    assert collect_sorted_rows(jobs.stored_row_counts(spark, warehouse.root)) == [
        ("daily_sales", march_date(2), 1),
        ("orders", march_date(2), 2),
        ("products", None, 1),
        ("stores", None, 1),
    ]
    assert shop.log.read().count() == log_entry_count


def test_order_missing_from_next_snapshot_is_soft_deleted_until_it_reappears(
    spark, inputs, warehouse
):
    bodies = [
        '[{"order_id": "a"}, {"order_id": "b"}]',
        "null",
        "[]",
        '[{"order_id": "a"}]',
    ]
    fetch_times = [datetime(2026, 3, day) for day in (1, 2, 3, 4)]
    base_response = {
        "logical_date": march_date(1),
        "store_id": "S",
        "http_status": 200,
        "response_id": 1,
    }
    responses = [
        {**base_response, "fetched_at": fetched_at, "body": f'{{"orders": {body}}}'}
        for fetched_at, body in zip(fetch_times, bodies)
    ]
    sync = partial(
        withdrawn_orders_sync,
        spark,
        inputs(order_api_answers=responses),
        warehouse.root,
    )
    assert collect_sorted_rows(sync(before=fetch_times[2]), "withdrawn_at") == [
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(
        sync(since=fetch_times[2], before=fetch_times[3]), "withdrawn_at"
    ) == [(fetch_times[2],), (fetch_times[2],)]
    assert collect_sorted_rows(
        sync(since=fetch_times[3]),
        "order_id",
        "first_seen_at",
        "last_seen_at",
        "withdrawn_at",
    ) == [
        ("a", fetch_times[0], fetch_times[3], None),
        ("b", fetch_times[0], fetch_times[0], fetch_times[2]),
    ]
