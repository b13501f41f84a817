"""Check each job that has an exact result against its independent reference SQL query."""

from datetime import date, datetime

import pytest

from martspark.plans.monitoring import reports as monitoring
from martspark.plans.people import activity, posts, users
from martspark.plans.retail import customers, reports
from martspark.plans.retail import sql as retail_sql
from martspark.plans.shop import jobs as shop
from martspark.plans.shop import sql as shop_sql
from martspark.plans.shop import withdrawals
from martspark.plans.shop.loader import ShopLoader
from martspark.plans.weather import daily
from martspark.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql

# Split the input of these jobs into two loads so that the second exercises the incremental merge.
SECOND_LOAD_START_BY_JOB = {
    shop.orders_staging_upsert: datetime(2026, 4, 1),
    withdrawals.withdrawn_orders_sync: datetime(2026, 3, 15),
    customers.customer_dimension_incremental: date(2026, 1, 1),
    customers.customer_history_load: date(2026, 1, 1),
    customers.customer_previous_city: date(2026, 1, 1),
    users.users_ingest: datetime(2026, 3, 1),
    users.user_address_snapshot: datetime(2026, 3, 1),
    posts.posts_ingest: datetime(2026, 3, 1),
    activity.user_post_summary_incremental: datetime(2026, 3, 1),
    activity.post_activity_daily_incremental: datetime(2026, 3, 15, 12),
    daily.weather_staging_upsert: datetime(2026, 3, 15),
}


def run(job, spark, data_dir):
    if job is monitoring.source_freshness:
        return job(spark, data_dir, now=datetime(2026, 4, 9, 18))
    if job not in SECOND_LOAD_START_BY_JOB:
        return job(spark, data_dir)
    warehouse_dir = Warehouse(spark).root
    cutoff = SECOND_LOAD_START_BY_JOB[job]
    job(spark, data_dir, warehouse_dir, before=cutoff)
    return job(
        spark,
        data_dir,
        warehouse_dir,
        **({} if job.__module__ == activity.__name__ else {"since": cutoff})
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_backfill_of_stale_table_matches_sql(spark, warehouse, request, folder):
    data_dir = request.getfixturevalue(folder)
    initial_orders_df = shop.read_order_feed(spark, data_dir).filter(
        "fetched_at < TIMESTAMP_NTZ '2026-04-01'"
    )
    ShopLoader(warehouse).load(
        initial_orders_df, *shop.read_master_data(spark, data_dir)
    )
    date_range = {"first_day": date(2026, 3, 25), "last_day": date(2026, 4, 3)}
    sales_df = shop.daily_sales_backfill(spark, data_dir, warehouse.root, **date_range)
    assert_matches_sql(sales_df, shop_sql.BACKFILLED_SALES, data_dir)


def test_sql_comparison_detects_missing_row(spark, sample_dir):
    with pytest.raises(AssertionError, match="1 rows are missing"):
        assert_matches_sql(
            reports.best_selling_products(spark, sample_dir, count=9),
            retail_sql.BEST_SELLERS,
            sample_dir,
        )
