"""The shop's warehouse tables and the load jobs that maintain them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martspark.functions.columns import all_not_null, holds
from martspark.functions.text import normalize_key
from martspark.operators.joins import flag_matches
from martspark.operators.loading import (
    MaterializedBatch,
    append_new_rows,
    collect_distinct_days,
    day_filter,
    upsert_into,
    upsert_into_partitions,
)
from martspark.operators.quality import validate_partitions
from martspark.plans.shop import orders
from martspark.runtime import run_concurrently, literal_table, materialize
from martspark.sources.run_log import ERROR, SKIPPED, SUCCESS, LogEntry
from martspark.sources.tables import Day, CommitMetadata, Table, Version
from martspark.sources.warehouse import Warehouse, publish_view, add_load_timestamp

LOAD_ORDERS = "load_orders"
BUILD_SALES = "build_analytics"
ENRICHED_ORDERS_VIEW = "orders_enriched"

_BUILT_FROM = "built_from_orders_version"
_LABELLED_FROM = "labelled_from_versions"
_FED_FROM = "fed_from_version"


@dataclass(frozen=True)
class SourceCalendar:
    """The order source's date range and the current business date, whose orders may still change."""

    first_day: date = date(2026, 2, 1)
    last_day: date = date(2026, 4, 9)
    business_date: date = date(2026, 4, 9)

    def covers(self, day: date) -> bool:
        return self.first_day <= day <= self.last_day

    def require_range(self, start_date: date, end_date: date) -> None:
        """Raise ``ValueError`` if the range is reversed or extends beyond the source's date range."""
        if start_date > end_date:
            raise ValueError(
                f"The range starts on {start_date}, after its end on {end_date}."
            )
        if not (self.covers(start_date) and self.covers(end_date)):
            raise ValueError(
                f"The source only covers {self.first_day} to {self.last_day}."
            )

    def days(self, start_date: date, end_date: date) -> list[date]:
        self.require_range(start_date, end_date)
        return [
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        ]

    def finished_days(self) -> list[date]:
        return [
            day
            for day in self.days(self.first_day, self.last_day)
            if day < self.business_date
        ]


class ShopLoader:
    """Load master data and orders into staging, then build the daily product sales table.

    Every step commits a complete table version and is idempotent, so an interrupted run can simply be
    rerun. Orders and sales are partitioned by day, and only changed partitions are rewritten.
    """

    def __init__(
        self, warehouse: Warehouse, calendar: SourceCalendar = SourceCalendar()
    ):
        self.spark = warehouse.spark
        self.log = warehouse.log
        self.calendar = calendar
        self.products = warehouse.table("staging/products")
        self.stores = warehouse.table("staging/stores")
        self.rejected = warehouse.table("staging/rejected_deliveries")
        self.orders = warehouse.daily_table("staging/orders", "order_date")
        self.sales = warehouse.daily_table(
            "analytics/daily_product_sales", "sales_date"
        )

    def refresh_masters(
        self, products: DataFrame, stores: DataFrame, *, force: bool = False
    ) -> None:
        """Upsert product and store master data. Skipped if both tables have rows, unless ``force`` is set."""
        if not force and self.products.has_rows() and self.stores.has_rows():
            steps = ("load_products", "load_stores")
            self.log.record(
                LogEntry(step, status=SKIPPED, message="Already loaded.")
                for step in steps
            )
            return
        run_concurrently(
            self.spark,
            partial(
                self._load_master,
                "load_products",
                self.products,
                products,
                "product_id",
            ),
            partial(self._load_master, "load_stores", self.stores, stores, "store_id"),
        )

    def stage_orders(self, deliveries: DataFrame) -> None:
        """Upsert complete deliveries, keeping each order's highest ``delivery_id`` regardless of arrival order."""
        with self.log.step(LOAD_ORDERS) as entry:
            entry.rows_loaded = self._upsert_orders(deliveries).rows_written

    def set_aside_rejected(self, deliveries: DataFrame) -> None:
        """Quarantine incomplete deliveries for inspection, deduplicated by ``delivery_id``."""
        with self.log.step("reject_orders") as entry:
            incomplete_df = deliveries.filter(~orders.is_complete())
            entry.rows_loaded = append_new_rows(
                self.rejected, incomplete_df, ["delivery_id"], ["fetched_at"]
            ).rows_written

    def publish_enriched_orders(self) -> DataFrame:
        enriched_df = orders.enrich_orders(
            self.orders.read(),
            orders.build_master_lookups(self.products.read(), self.stores.read()),
        )
        return publish_view(ENRICHED_ORDERS_VIEW, enriched_df)

    def build_days(
        self, days: Sequence[Day], notes: CommitMetadata | None = None
    ) -> None:
        """Rebuild the given sales partitions from staging in one job, then write a log entry per day."""
        with self.log.recording(
            [LogEntry(BUILD_SALES, day) for day in days]
        ) as entries:
            sales_df = orders.daily_product_sales(
                self.orders.read_days(days), self.products.read(), self.stores.read()
            )
            self.sales.replace_days(sales_df, days, notes)
            row_counts = dict(
                self.sales.read_days(days)
                .groupBy(col("sales_date").cast("string"))
                .count()
                .collect()
            )
            for entry in entries:
                entry.rows_loaded = row_counts.get(str(entry.logical_date), 0)

    def build_changed_days(self, notes: CommitMetadata | None = None) -> None:
        """Rebuild the partitions whose staged orders or master attributes changed since the last incremental build.

        Changes are detected from table versions, so partitions missed by an interrupted run are included.
        """
        master_tables = {"store_id": self.stores, "product_id": self.products}
        days = set(self.orders.days_changed_since(self.sales.note(_BUILT_FROM)))
        for id_column, previous_version in (
            self.sales.note(_LABELLED_FROM) or {}
        ).items():
            days.update(
                self._days_with_outdated_labels(
                    id_column, master_tables[id_column], previous_version
                )
            )
        source_versions = {
            _BUILT_FROM: self.orders.version().number,
            _LABELLED_FROM: {
                id_column: table.version().number
                for id_column, table in master_tables.items()
            },
        }
        self.build_days(sorted(days), {**source_versions, **(notes or {})})

    def load(
        self,
        deliveries: DataFrame,
        products: DataFrame,
        stores: DataFrame,
        *,
        keep_masters: bool = False,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Run the full pipeline on new deliveries. ``keep_masters`` skips the master refresh if both are loaded."""
        run_concurrently(
            self.spark,
            partial(self.stage_orders, deliveries),
            partial(self.set_aside_rejected, deliveries),
            partial(self.refresh_masters, products, stores, force=not keep_masters),
        )
        run_concurrently(
            self.spark,
            partial(self.build_changed_days, notes),
            self.publish_enriched_orders,
        )

    def load_landed(
        self, feed_table: Table, products: DataFrame, stores: DataFrame
    ) -> None:
        """Run :meth:`load` on the rows added to the feed table since the last completed incremental load."""
        deliveries = feed_table.read_added(self.sales.note(_FED_FROM)).select(
            orders.REQUIRED_FIELDS
        )
        self.load(
            deliveries, products, stores, notes={_FED_FROM: feed_table.version().number}
        )

    def backfill(self, deliveries: DataFrame, start_date: date, end_date: date) -> None:
        """Rebuild an inclusive date range, leaving all other sales partitions unchanged."""
        self._rebuild(deliveries, self.calendar.days(start_date, end_date))

    def run_day(self, deliveries: DataFrame, day: date) -> None:
        """Run the :meth:`load` pipeline for one order date. Master data must already be loaded."""
        self.backfill(deliveries, day, day)
        self.set_aside_rejected(deliveries.filter(day_filter("order_date", [day])))
        self.publish_enriched_orders()

    def orders_of_days(self, deliveries: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return the latest delivery of each order that is dated on ``days`` or has moved out of those partitions.

        Order IDs are taken from those days only. The rest of the feed is filtered by these IDs without a shuffle.
        """
        is_target_day = day_filter("order_date", days)
        feed_ids = deliveries.filter(is_target_day).select("order_id")
        staged_ids = (
            self.orders.read_days(days).select("order_id")
            if self.orders.exists()
            else feed_ids.limit(0)
        )
        affected_ids = MaterializedBatch(
            feed_ids.union(staged_ids).distinct(), ["order_id"]
        )
        current_df = orders.get_current_orders(affected_ids.matches_in(deliveries))
        flagged_df = flag_matches(
            current_df, "order_id", staged_ids, "order_id", "was_on_days"
        )
        return flagged_df.filter(is_target_day | col("was_on_days")).select(
            deliveries.columns
        )

    def pending_days(self) -> list[date]:
        """Return the days before the business date with no successful build in the run log, oldest first."""
        builds_df = self.log.read().filter(
            (col("step_name") == BUILD_SALES) & (col("status") == SUCCESS)
        )
        built_days = set(collect_distinct_days(builds_df, "logical_date"))
        return [
            day for day in self.calendar.finished_days() if str(day) not in built_days
        ]

    def run_scheduled(self, deliveries: DataFrame) -> list[date]:
        """Build all pending days or, if there are none, refresh the business date. Return the days built."""
        days = self.pending_days()
        if not days and self.calendar.covers(self.calendar.business_date):
            days = [self.calendar.business_date]
        if days:
            self._rebuild(deliveries, days)
        else:
            self.log.skip(
                "run_scheduled", "No day is pending and the source has no open day."
            )
        return days

    def day_totals(self, days: Sequence[date]) -> DataFrame:
        """Return the published order count, sales row count and gross sales per day, with zeros for empty days."""
        zero_rows = [(day, 0, 0, 0) for day in days]
        schema = f"sales_date date, order_count bigint, sales_rows bigint, gross_sales_eur {orders.MONEY_TOTAL_TYPE}"
        df = literal_table(self.spark, zero_rows, schema)
        if self.sales.exists():
            df = df.union(
                self.sales.read_days(days)
                .withColumn("sales_rows", lit(1))
                .select(df.columns)
            )
        aggregates = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in df.schema[1:]
        ]
        return df.groupBy("sales_date").agg(*aggregates)

    def stage_whole_days(self, deliveries: DataFrame) -> None:
        """Stage each day's deliveries atomically, and log each day's status as success, error or skipped.

        All days are validated in one aggregation, and the valid ones are loaded in one upsert.
        """
        batches_df = orders.build_daily_batches(deliveries).withColumns(
            {
                "is_covered": holds(
                    col("order_date").between(
                        self.calendar.first_day, self.calendar.last_day
                    )
                ),
                "order_date": col("order_date").cast("string"),
            }
        )
        entries = [_build_batch_log_entry(batch) for batch in batches_df.collect()]
        valid_entries = [entry for entry in entries if entry.status == SUCCESS]
        self.log.record(entry for entry in entries if entry.status != SUCCESS)
        with self.log.recording(valid_entries):
            self._upsert_orders(
                deliveries.filter(
                    day_filter(
                        "order_date", [entry.logical_date for entry in valid_entries]
                    )
                )
            )

    def build_checked_days(self) -> DataFrame:
        """Build only the partitions that pass the store and product foreign key checks, and return the check results.

        A failing partition keeps its existing rows and is logged as skipped, with the reason.
        """
        checks = orders.build_master_data_checks(
            self.products.read(), self.stores.read()
        )
        results_df = materialize(
            validate_partitions(self.orders.read(), checks, "order_date"), "verdicts"
        ).rows
        failures = (
            results_df.filter("NOT passes")
            .withColumn("order_date", col("order_date").cast("string"))
            .collect()
        )
        message_template = "Withheld. Orders with an unknown store: {store_id}; with an unknown product: {product_id}."
        self.log.record(
            LogEntry(
                BUILD_SALES,
                row.order_date,
                SKIPPED,
                row.row_count,
                message=message_template.format(**row.asDict()),
            )
            for row in failures
        )
        self.build_days(
            sorted(
                {*self.orders.days(), *self.sales.days()}
                - {row.order_date for row in failures}
            )
        )
        return results_df

    def _load_master(
        self, step: str, table: Table, source_df: DataFrame, id_column: str
    ) -> None:
        with self.log.step(step) as entry:
            batch_df = add_load_timestamp(source_df.filter(all_not_null([id_column])))
            entry.rows_loaded = upsert_into(
                table, batch_df, [id_column], ["line_no"], batch_wins=True
            ).rows_written

    def _upsert_orders(self, deliveries: DataFrame) -> Version:
        complete_df = deliveries.filter(orders.is_complete())
        return upsert_into_partitions(
            self.orders, complete_df, ["order_id"], ["delivery_id"], orders.as_staged
        )

    def _days_with_outdated_labels(
        self, id_column: str, master_table: Table, previous_version: int
    ) -> list[str]:
        """Return the sales dates with stale master attributes. Sales are scanned only if the attributes changed."""
        if master_table.version().number == previous_version:
            return []
        old_df, new_df = (
            orders.build_master_lookup(master_table.read(version), id_column)
            for version in (previous_version, None)
        )
        changed_members = MaterializedBatch(
            old_df.union(new_df).groupBy(old_df.columns).count().filter("count = 1"),
            ["member"],
        )
        if not changed_members.row_count:
            return []
        sales_df = self.sales.read().select(
            "sales_date", normalize_key(id_column).alias("member")
        )
        return collect_distinct_days(changed_members.matches_in(sales_df), "sales_date")

    def _rebuild(self, deliveries: DataFrame, days: Sequence[date]) -> None:
        self.stage_orders(self.orders_of_days(deliveries, days))
        self.build_days(days)


def _build_batch_log_entry(batch: Row) -> LogEntry:
    """Build the run log entry for a daily batch. Its status determines whether the batch is loaded."""
    make_entry = partial(
        LogEntry, LOAD_ORDERS, batch.order_date, rows_received=batch.deliveries
    )
    if not batch.is_covered:
        return make_entry(
            status=SKIPPED, message="The date is missing or outside the source's range."
        )
    if batch.incomplete:
        return make_entry(
            status=ERROR, message=f"Deliveries that lack a value: {batch.incomplete}."
        )
    return make_entry(status=SUCCESS, rows_loaded=batch.orders)
