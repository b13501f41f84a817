"""Incremental aggregates of post activity per user and per day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide, when

from martspark.functions.dates import date_of, timestamp_ntz_literal
from martspark.functions.numbers import exact_mean, coalesce_zero, rounded_ratio
from martspark.functions.text import normalize_key
from martspark.operators.history import OPEN_END_DATE
from martspark.operators.joins import lookup_join
from martspark.operators.loading import (
    filter_after_stored_watermark,
    filter_after_watermark,
    get_high_watermark,
    filter_period,
    find_new_rows,
    upsert_into,
)
from martspark.plans.people.posts import body_length, get_original_posts, read_post_feed
from martspark.plans.people.users import (
    build_address_history,
    get_current_users,
    read_user_pulls,
)
from martspark.runtime import run_concurrently
from martspark.sources.tables import DailyTable, CommitMetadata, Table, Version
from martspark.sources.warehouse import Warehouse

USER_KEYS = "intermediate/user_keys"
POST_LENGTHS = "intermediate/post_lengths"
USER_SUMMARY = "marts/user_post_summary"
DAILY_ACTIVITY = "marts/post_activity_daily"

_NEWEST_LOAD = "newest_load"
_BUILT_FROM = "built_from_versions"


def _select_body_lengths(feed: DataFrame) -> DataFrame:
    return feed.select("post_id", "user_id", body_length(), "loaded_at")


def measured_posts(feed: DataFrame) -> DataFrame:
    """Return the original posts with their body length, computed before deduplication to avoid shuffling bodies."""
    return get_original_posts(_select_body_lengths(feed))


def stage_user_keys(
    table: Table, pulls: DataFrame, *, full_refresh: bool = False
) -> DataFrame:
    """Upsert the pulls after the stored watermark and return the users whose current record has a uuid."""
    user_keys = pulls.selectExpr("user_id", "uuid AS user_key", "loaded_at")
    if full_refresh or not table.exists():
        table.replace(
            get_current_users(user_keys),
            notes={_NEWEST_LOAD: get_high_watermark(user_keys, "loaded_at")},
        )
    elif watermark := get_high_watermark(
        updates := filter_after_watermark(
            user_keys, "loaded_at", table.note(_NEWEST_LOAD)
        ),
        "loaded_at",
    ):
        upsert_into(
            table, updates, ["user_id"], ["loaded_at"], notes={_NEWEST_LOAD: watermark}
        )
    return table.read().filter("user_key IS NOT NULL").drop("loaded_at")


def filter_unstaged_posts(table: Table, feed: DataFrame) -> DataFrame:
    """Return the feed rows loaded after the table's watermark. The filter is pushed down to the feed scan."""
    return filter_after_watermark(feed, "loaded_at", table.note(_NEWEST_LOAD))


def stage_post_lengths(
    table: Table, feed: DataFrame, *, full_refresh: bool = False
) -> DataFrame:
    """Append the body lengths of posts first seen after the stored watermark and return the full table."""
    if full_refresh or not table.exists():
        table.replace(
            measured_posts(feed),
            notes={_NEWEST_LOAD: get_high_watermark(feed, "loaded_at")},
        )
    elif watermark := get_high_watermark(
        unstaged_posts := filter_unstaged_posts(table, feed), "loaded_at"
    ):
        table.append(
            find_new_rows(
                table, _select_body_lengths(unstaged_posts), ["post_id"], ["loaded_at"]
            ),
            notes={_NEWEST_LOAD: watermark},
        )
    return table.read()


def aggregate_posts_by_user(posts: DataFrame) -> DataFrame:
    """Compute the per-user aggregates needed to derive the summary and update it incrementally."""
    return posts.groupBy("user_id").agg(
        count("*").alias("total_posts"),
        count("body_length").alias("measured_posts"),
        F.sum("body_length").alias("total_length"),
        F.max("loaded_at").alias("last_post_loaded_at"),
    )


def refresh_user_summary(
    summary: Table,
    users: DataFrame,
    posts: DataFrame,
    *,
    full_refresh: bool = False,
    notes: CommitMetadata | None = None,
) -> Version:
    """Merge the posts loaded after the summary's watermark into its running totals.

    Authors with no matching user are stored with a null ``user_key``, so their earlier posts are
    still counted if the user record arrives in a later pull.
    """
    existing = None if full_refresh else summary.read_if_exists()
    totals = aggregate_posts_by_user(
        filter_after_stored_watermark(
            posts, "loaded_at", existing, "last_post_loaded_at"
        )
    )
    if existing is not None:
        sums = [
            F.sum(column).alias(column)
            for column in ("total_posts", "measured_posts", "total_length")
        ]
        max_loaded_at = F.max("last_post_loaded_at").alias("last_post_loaded_at")
        totals = (
            existing.select(totals.columns)
            .union(totals)
            .groupBy("user_id")
            .agg(*sums, max_loaded_at)
        )
    return summary.replace(
        users.join(totals, "user_id", "full"),
        "write" if existing is None else "merge",
        notes,
    )


def read_user_summary(summary: Table) -> DataFrame:
    return (
        summary.read()
        .filter("user_key IS NOT NULL")
        .select(
            "user_id",
            "user_key",
            coalesce_zero("total_posts").alias("total_posts"),
            try_divide("total_length", "measured_posts").alias("avg_post_length"),
            "last_post_loaded_at",
        )
    )


def refresh_daily_activity(
    activity: DailyTable,
    users: DataFrame,
    posts: DataFrame,
    notes: CommitMetadata | None = None,
) -> Version:
    """Recompute the latest daily partition, which may have been incomplete, and add any later days."""
    last_day = activity.days()[-1:]
    if last_day:
        posts = posts.filter(
            col("loaded_at") >= timestamp_ntz_literal(date.fromisoformat(last_day[0]))
        )
    daily_stats = (
        lookup_join(posts, users, ["user_id"])
        .groupBy("user_key", date_of("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("posts_count"),
            exact_mean("body_length", 18, 0).cast("bigint").alias("avg_body_length"),
            F.sum("body_length").alias("total_body_chars"),
        )
    )
    return activity.replace_days(daily_stats, last_day, notes)


def _stage_users_and_posts(
    warehouse: Warehouse,
    data_dir: str,
    before: datetime | None,
    full_refresh: bool = False,
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Refresh both intermediate tables and return their DataFrames and version numbers."""
    spark = warehouse.spark
    tables = [warehouse.table(USER_KEYS), warehouse.table(POST_LENGTHS)]
    feed = filter_period(read_post_feed(spark, data_dir), "loaded_at", None, before)
    users, posts = run_concurrently(
        spark,
        partial(
            stage_user_keys,
            tables[0],
            read_user_pulls(spark, data_dir),
            full_refresh=full_refresh,
        ),
        partial(stage_post_lengths, tables[1], feed, full_refresh=full_refresh),
    )
    return users, posts, [table.version().number for table in tables]


def _refresh_if_stale(
    warehouse: Warehouse,
    name: str,
    source_versions: list[int],
    refresh_fn: Callable[..., Version],
) -> None:
    if warehouse.table(name).note(_BUILT_FROM) == source_versions:
        warehouse.log.skip(f"refresh {name}", "There are no new posts or pulls.")
        return
    with warehouse.log.step(f"refresh {name}") as log_entry:
        log_entry.rows_loaded = refresh_fn(
            notes={_BUILT_FROM: source_versions}
        ).rows_written


def user_post_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    before: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally refresh the per-user post statistics. ``before`` is an optional exclusive load-time cutoff.

    Only feed rows after the watermark are read, and the write is skipped if there is no new data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    summary = warehouse.table(USER_SUMMARY)
    users, posts, source_versions = _stage_users_and_posts(
        warehouse, data_dir, before, full_refresh
    )
    refresh_fn = partial(
        refresh_user_summary, summary, users, posts, full_refresh=full_refresh
    )
    _refresh_if_stale(warehouse, USER_SUMMARY, source_versions, refresh_fn)
    return read_user_summary(summary)


def post_activity_daily_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    before: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh post counts and lengths by user and load date. ``before`` is an optional exclusive cutoff.

    Only feed rows after the watermark are read, and the write is skipped if there is no new data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    activity = warehouse.daily_table(DAILY_ACTIVITY, "load_date")
    users, posts, source_versions = _stage_users_and_posts(warehouse, data_dir, before)
    _refresh_if_stale(
        warehouse,
        DAILY_ACTIVITY,
        source_versions,
        partial(refresh_daily_activity, activity, users, posts),
    )
    return activity.read()


def user_activity_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return a report of each user's current address, previous address and post activity."""
    pulls = read_user_pulls(spark, data_dir)
    location = struct("city", "country")
    closed_valid_from = when(
        col("valid_to") != timestamp_ntz_literal(OPEN_END_DATE), col("valid_from")
    )
    locations = (
        build_address_history(pulls)
        .groupBy("user_id")
        .agg(
            max_by(location, "valid_from").alias("current"),
            max_by(location, closed_valid_from).alias("previous"),
        )
    )
    activity = aggregate_posts_by_user(measured_posts(read_post_feed(spark, data_dir)))
    users = get_current_users(pulls).filter("uuid IS NOT NULL")
    report = (
        users.join(locations, "user_id")
        .join(activity, "user_id", "left")
        .select(
            "user_id",
            col("uuid").alias("user_key"),
            normalize_key("email").alias("email"),
            *(
                col(version)[field].alias(f"{version}_{field}")
                for version in ("current", "previous")
                for field in ("city", "country")
            ),
            coalesce_zero("total_posts").alias("total_posts"),
            coalesce_zero(rounded_ratio("total_length", "measured_posts", 18, 0)).alias(
                "avg_post_length"
            ),
            col("last_post_loaded_at").alias("last_post_at"),
        )
    )
    return Warehouse(spark, warehouse_dir).refresh("marts/user_activity_report", report)
