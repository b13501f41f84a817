"""Publish each business day's totals exactly once, after the feed advances to a later day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from martspark.functions.dates import date_of
from martspark.operators.dedup import last_per_key
from martspark.plans.shop.orders import is_complete, order_aggregates
from martspark.runtime import run_concurrently
from martspark.sources.tables import Table
from martspark.sources.warehouse import Warehouse
from martspark.streaming.runner import (
    StreamRunner,
    build_batch_metadata,
    is_batch_committed,
)

_FIRST_OPEN_DAY_KEY = "open_from"


class DayCloser:
    """Buffers deliveries for open days, publishes totals when a day closes, and stores late arrivals separately.

    Days close based on ``fetched_at``, while totals are grouped by ``order_date``, which may be later.
    A Spark watermark needs one column for both, so open days are buffered in a table instead of the state store.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.totals = warehouse.table("analytics/closed_day_totals")
        self.late = warehouse.table("landing/late_deliveries")
        self.waiting = warehouse.daily_table(
            "landing/open_day_deliveries", "order_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The buffer table advances the first open day and commits last, so replays are safe."""
        if is_batch_committed(self.waiting, batch_id):
            return
        deliveries_df = batch_df.filter(is_complete())
        previous_first_open_day = self.waiting.note(_FIRST_OPEN_DAY_KEY)
        latest_fetch_date = greatest(
            F.max(date_of("fetched_at")), lit(previous_first_open_day).cast("date")
        )
        first_open_day = deliveries_df.agg(latest_fetch_date.cast("string")).first()[0]

        is_late = (date_of("fetched_at") > col("order_date")) | _is_order_date_before(
            previous_first_open_day
        )
        on_time_df = deliveries_df.filter(~is_late)
        closing_df = on_time_df.filter(_is_order_date_before(first_open_day))
        closing_days = [day for day in self.waiting.days() if day < first_open_day]
        if closing_days:
            closing_df = closing_df.unionByName(self.waiting.read_days(closing_days))
        run_concurrently(
            self.spark,
            partial(
                _append_idempotently,
                self.totals,
                aggregate_daily_store_totals(closing_df),
                batch_id,
            ),
            partial(
                _append_idempotently, self.late, deliveries_df.filter(is_late), batch_id
            ),
        )
        open_df = on_time_df.filter(~_is_order_date_before(first_open_day))
        self.waiting.replace_days(
            open_df,
            closing_days,
            {_FIRST_OPEN_DAY_KEY: first_open_day, **build_batch_metadata(batch_id)},
        )


def aggregate_daily_store_totals(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate totals by day and store, using only the latest delivery for each order and day."""
    latest_df = last_per_key(deliveries_df, ["order_id", "order_date"], ["delivery_id"])
    return latest_df.groupBy(col("order_date").alias("sales_date"), "store_id").agg(
        *order_aggregates()
    )


def publish_closed_days(runner: StreamRunner, deliveries_df: DataFrame) -> DataFrame:
    """Stream deliveries, which must arrive in fetch order, into the closed-day totals table."""
    closer = DayCloser(runner.warehouse)
    return runner.maintain(closer.totals, deliveries_df, closer.process)


def _is_order_date_before(day: str | None) -> Column:
    return lit(False) if day is None else col("order_date") < lit(day).cast("date")


def _append_idempotently(table: Table, rows: DataFrame, batch_id: int) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(rows, notes=build_batch_metadata(batch_id))
