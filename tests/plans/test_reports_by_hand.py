"""Check reports on a small synthetic dataset against manually calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martspark.plans.monitoring import reports as monitoring
from martspark.plans.retail import operational, reports, stars
from martspark.plans.trips import fares, zones
from tests.awkward_inputs import write_inputs
from tests.helpers import collect_sorted_rows


def make_records(columns, *rows, **constant_fields):
    return [
        dict(zip(columns.split(), row, strict=True)) | constant_fields for row in rows
    ]


MONDAY = date(2025, 3, 3)
NEXT_MONDAY = date(2025, 3, 10)
NEW_YEAR = datetime(2016, 1, 1, 8)

# A product's category comes from its first line, so line 3 counts as Kitchen. Line 5 (null quantity) is not a sale.
EXPORT = make_records(
    "line_no order_id order_date order_hour store_name store_city product_name product_category product_brand "
    "customer_id customer_segment quantity total_amount",
    (
        1,
        1,
        MONDAY,
        8,
        "East",
        "Aston",
        "Pan",
        "Kitchen",
        "Zed",
        1,
        "Home",
        1,
        Decimal("10.00"),
    ),
    (
        2,
        1,
        MONDAY,
        8,
        "East",
        "Aston",
        "Pot",
        "Kitchen",
        "Ace",
        1,
        "Home",
        2,
        Decimal("5.01"),
    ),
    (
        3,
        2,
        NEXT_MONDAY,
        13,
        "West",
        "Brill",
        "Pan",
        "Garden",
        "Zed",
        2,
        "Home",
        -1,
        Decimal("-10.00"),
    ),
    (
        4,
        3,
        NEXT_MONDAY,
        18,
        "East",
        "Aston",
        "Hoe",
        "Garden",
        "Ace",
        3,
        "Trade",
        3,
        Decimal("14.99"),
    ),
    (
        5,
        4,
        NEXT_MONDAY,
        18,
        "East",
        "Aston",
        "Saw",
        "Garden",
        "Ace",
        3,
        "Trade",
        None,
        Decimal("99.00"),
    ),
    store_region="North",
    payment_type="card",
)
TABLES = {
    "retail_export": EXPORT,
    "region": make_records("r_regionkey r_name", (1, "North")),
    "nation": make_records(
        "n_nationkey n_name n_regionkey", (1, "Aston", 1), (2, "Brill", 1)
    ),
    "customer": make_records(
        "c_custkey c_name c_nationkey", (7, "Ann", 1), (8, "Bo", 2)
    ),
    "supplier": make_records(
        "s_suppkey s_name s_nationkey", (1, "West", 1), (2, "East", 1)
    ),
    "part": make_records(
        "p_partkey p_name p_type", (1, "Pan", "Kitchen"), (2, "Saw", "Garden")
    ),
    "orders": make_records(
        "o_orderkey o_custkey o_orderdate o_orderpriority",
        (5, 8, datetime(2025, 3, 3), "card"),
    ),
    "lineitem": make_records(
        "l_orderkey l_linenumber l_partkey l_suppkey l_quantity l_extendedprice",
        (5, 1, 1, 2, 2.0, 20.0),
        (5, 2, 9, 2, 1.0, 1.0),
        (6, 1, 1, 2, 1.0, 1.0),
    ),
    "taxi_trips": make_records(
        "trip_id tpep_pickup_datetime trip_distance fare_amount",
        (2, NEW_YEAR, 1.0, 5.0),
        (1, NEW_YEAR, 1.5, 6.01),
        (3, datetime(2016, 1, 2), 133.94, 100.0),
        pickup_zip=10,
    ),
    "events": make_records(
        "ts",
        (NEW_YEAR,),
        (NEW_YEAR,),
        (datetime(2016, 1, 5),),
        (None,),
        event_id=1,
        user_id=4,
        event_type="view",
    ),
    "run_log": make_records("log_id", (3,), (9,), (5,)),
}

EXPECTED = {
    reports.daily_store_sales: [
        (MONDAY, "East", "Monday", "Aston", 2, 3, Decimal("15.01")),
        (NEXT_MONDAY, "East", "Monday", "Aston", 1, 3, Decimal("14.99")),
        (NEXT_MONDAY, "West", "Monday", "Brill", 1, -1, -10),
    ],
    reports.category_sales: [
        ("Garden", 1, 3, Decimal("14.99"), Decimal("14.99")),
        ("Kitchen", 3, 2, Decimal("5.01"), Decimal("1.67")),
    ],
    reports.category_brand_sales: [
        ("Garden", "Ace", 1, 1, Decimal("14.99")),
        ("Kitchen", "Ace", 1, 1, Decimal("5.01")),
        ("Kitchen", "Zed", 1, 2, 0),
    ],
    reports.customer_segment_value: [
        ("Home", 2, 3, Decimal("5.01"), Decimal("1.67"), Decimal("2.51")),
        ("Trade", 1, 1, *[Decimal("14.99")] * 3),
    ],
    reports.store_day_part_sales: [
        ("East", "evening", 1, Decimal("14.99")),
        ("East", "morning", 2, Decimal("15.01")),
        ("West", "midday", 1, -10),
    ],
    reports.region_revenue_trend: [
        ("North", MONDAY, Decimal("15.01"), Decimal("2.14"), 0),
        ("North", NEXT_MONDAY, Decimal("4.99"), Decimal("0.71"), Decimal("15.01")),
    ],
    stars.product_snowflake_load: [
        ("Hoe", 1, 1, 1, 1, Decimal("14.99")),
        ("Pan", 3, 2, 2, 2, 0),
        ("Pot", 4, 2, 1, 1, Decimal("5.01")),
        ("Saw", 2, 1, 1, 0, 0),
    ],
    operational.star_from_normalized_source: [
        (5, 20250303, 1, 2, 2, 1, 2.0, 20.0, "Brill", "North")
    ],
    operational.order_lines_denormalized: [
        (5, 1, MONDAY, "Bo", "Pan", "Kitchen", "East", "card", 2.0, 20.0)
    ],
    zones.trip_zone_summary_metric_units: [
        (10, "0-2 mi", 2, Decimal("2.01"), Decimal("5.06")),
        (10, "5+ mi", 1, Decimal("215.55"), 92),
    ],
    fares.first_and_last_trip_per_day: [
        (date(2016, 1, 1), 1, NEW_YEAR, 6.01, 2, NEW_YEAR, 5.0),
        (date(2016, 1, 2), *(3, datetime(2016, 1, 2), 100.0) * 2),
    ],
    fares.holiday_trip_summary: [
        (date(2016, 1, 1), "New Year's Day", 2, Decimal("5.51"))
    ],
    monitoring.audit_trail_summary: [(4, "view", 4, NEW_YEAR, datetime(2016, 1, 5), 2)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("by-hand"), TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, data_dir, job):
    assert collect_sorted_rows(job(spark, data_dir)) == EXPECTED[job]


def test_hourly_sales_computes_revenue_share_per_period(spark, data_dir):
    hourly_sales_df = stars.time_dimension_hourly_sales(spark, data_dir).filter(
        "line_count > 0"
    )
    assert collect_sorted_rows(hourly_sales_df, "hour_of_day", "period_share_pct") == [
        (8, Decimal("25.1")),
        (13, Decimal("25.1")),
        (18, 75),
    ]


def test_drilldown_counts_distinct_orders_and_customers_per_level(spark, data_dir):
    drilldown_df = reports.sales_kpi_drilldown(spark, data_dir).filter(
        "level_no IN (0, 2)"
    )
    assert collect_sorted_rows(
        drilldown_df,
        "store_name",
        "revenue",
        "returned_amount",
        "order_count",
        "customer_count",
    ) == [
        (None, 20, -10, 3, 3),
        ("East", 30, 0, 2, 2),
        ("West", -10, -10, 1, 1),
    ]


def test_monitoring_reports_latest_log_entries_and_input_row_counts(spark, data_dir):
    assert [
        entry.log_id
        for entry in monitoring.latest_run_log_entries(
            spark, data_dir, count=2
        ).collect()
    ] == [9, 5]
    counts_df = monitoring.input_row_counts(
        spark, data_dir, inputs=["retail_export", "order_feed"]
    )
    assert collect_sorted_rows(counts_df) == [("order_feed", 0), ("retail_export", 5)]
