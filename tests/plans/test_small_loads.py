"""Check that incremental load cost scales with batch size rather than table size. All records are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from martspark.operators.history import OPEN_END_DATE, apply_daily_scd2_changes
from martspark.operators.loading import upsert_into
from martspark.plans.people import activity
from martspark.plans.people.posts import read_post_feed
from martspark.plans.shop.loader import ShopLoader
from martspark.runtime import materialize, session_setting
from martspark.sources.inputs import SCHEMAS
from tests.helpers import get_physical_plan, collect_sorted_rows, count_shuffled_rows
from tests.shop_records import PRODUCTS, STORES, make_delivery, march_date

LARGE_ROW_COUNT = 20_000
SMALL_ROW_COUNT = 100


@pytest.fixture(autouse=True)
def large_tables_are_not_broadcast(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "16k"):
        yield


def test_backfill_and_small_batch_shuffle_only_affected_orders(spark, warehouse, frame):
    historical_deliveries = [
        make_delivery(i, f"W-{i}", 10 + i % 5) for i in range(LARGE_ROW_COUNT)
    ] + [make_delivery(LARGE_ROW_COUNT, "a", 1)]
    new_deliveries = [
        make_delivery(LARGE_ROW_COUNT + 1, "a", 12),
        make_delivery(LARGE_ROW_COUNT + 2, "b", 2, 3),
    ]
    loader = ShopLoader(warehouse)
    master_dfs = frame(PRODUCTS, SCHEMAS["shop_products"]), frame(
        STORES, SCHEMAS["shop_stores"]
    )
    loader.load(frame(historical_deliveries, SCHEMAS["order_feed"]), *master_dfs)

    feed_df = materialize(
        frame(historical_deliveries + new_deliveries, SCHEMAS["order_feed"]), "feed"
    ).rows
    assert (
        0
        < count_shuffled_rows(
            spark, partial(loader.backfill, feed_df, march_date(1), march_date(2))
        )
        < SMALL_ROW_COUNT
    )
    assert collect_sorted_rows(
        loader.sales.read_days([march_date(1), march_date(2)]),
        "sales_date",
        "total_quantity",
    ) == [(march_date(2), 3)]
    moved_order_df = frame(
        [make_delivery(LARGE_ROW_COUNT + 3, "W-7", 3)], SCHEMAS["order_feed"]
    )
    assert (
        count_shuffled_rows(spark, partial(loader.stage_orders, moved_order_df))
        < SMALL_ROW_COUNT
    )
    assert collect_sorted_rows(
        loader.orders.read().filter("order_id IN ('a', 'W-7')"), "order_date"
    ) == [(march_date(3),), (march_date(12),)]


def test_upsert_does_not_shuffle_unaffected_rows(spark, warehouse):
    table = warehouse.table("members")
    table.replace(spark.range(LARGE_ROW_COUNT).selectExpr("id", "0 AS seen"))
    batch_df = spark.range(LARGE_ROW_COUNT - 1, LARGE_ROW_COUNT + 1).selectExpr(
        "id", "1 AS seen"
    )
    assert (
        count_shuffled_rows(
            spark, partial(upsert_into, table, batch_df, ["id"], ["seen"])
        )
        < SMALL_ROW_COUNT
    )
    assert collect_sorted_rows(table.read().groupBy("seen").count()) == [
        (0, LARGE_ROW_COUNT - 1),
        (1, 2),
    ]


def test_scd2_load_shuffles_only_affected_versions(spark, warehouse, frame):
    table = warehouse.table("history")
    ignored_counts = []
    observations_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id div 4 AS customer",
        "date_add(DATE '2026-03-01', int(id % 4)) AS observed_on",
        "string(id % 4) AS city",
    )

    def load_batch(df):
        existing_df = table.read_if_exists()
        table.replace(
            apply_daily_scd2_changes(
                existing_df,
                df,
                "customer",
                ["city"],
                "key",
                date(2020, 1, 1),
                ignored_counts.append,
            )
        )

    load_batch(observations_df)
    batch_df = frame(
        [
            (1, march_date(9), "moved"),
            (2, march_date(4), "2"),
            (3, march_date(1), "outdated"),
        ],
        observations_df.schema,
    )
    assert count_shuffled_rows(spark, partial(load_batch, batch_df)) < SMALL_ROW_COUNT
    recent_versions_df = table.read().filter(
        "customer IN (1, 2) AND observed_on > '2026-03-02'"
    )
    assert collect_sorted_rows(
        recent_versions_df, "customer", "valid_from", "valid_to"
    ) == [
        (1, march_date(3), march_date(3)),
        (1, march_date(4), march_date(8)),
        (1, march_date(9), OPEN_END_DATE),
        (2, march_date(3), OPEN_END_DATE),
    ]
    assert table.read().count() == LARGE_ROW_COUNT and ignored_counts == [1]


@pytest.mark.parametrize(
    "job",
    [activity.user_post_summary_incremental, activity.post_activity_daily_incremental],
)
def test_incremental_post_marts_read_only_newly_loaded_posts(
    spark, inputs, warehouse, full_plans, job
):
    def make_post(post_id, day_offset, body):
        return {
            "post_id": post_id,
            "user_id": 1,
            "body": body,
            "loaded_at": datetime(2026, 3, 1) + timedelta(day_offset),
        }

    def get_version_counts():
        table_names = (
            activity.USER_KEYS,
            activity.POST_LENGTHS,
            activity.USER_SUMMARY,
            activity.DAILY_ACTIVITY,
        )
        return [warehouse.table(name).version_count() for name in table_names]

    users = [{"user_id": 1, "loaded_at": datetime(2026, 1, 1), "login": {"uuid": "u"}}]
    initial_posts = [make_post(i, i % 3, "abc") for i in range(LARGE_ROW_COUNT)]
    job(spark, inputs(user_pulls=users, post_feed=initial_posts), warehouse.root)

    updated_dir = inputs(
        user_pulls=users,
        post_feed=[
            *initial_posts,
            make_post(5, 4, "edited at length"),
            make_post(LARGE_ROW_COUNT, 4, "new one"),
        ],
    )
    new_posts_df = activity.filter_unstaged_posts(
        warehouse.table(activity.POST_LENGTHS), read_post_feed(spark, updated_dir)
    )
    assert (
        "GreaterThan(loaded_at,2026-03-03T00:00)"
        in get_physical_plan(new_posts_df).partition("PushedFilters")[2]
    )
    assert (
        count_shuffled_rows(spark, partial(job, spark, updated_dir, warehouse.root))
        < SMALL_ROW_COUNT
    )

    version_counts_before = get_version_counts()
    assert collect_sorted_rows(
        job(spark, updated_dir, warehouse.root)
    ) == collect_sorted_rows(job(spark, updated_dir))
    assert get_version_counts() == version_counts_before
