"""Stage posts, build the user and post marts, and run data quality tests on those models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, trim

from martspark.operators import quality
from martspark.operators.dedup import first_per_key
from martspark.operators.history import point_in_time_join
from martspark.operators.joins import lookup_join
from martspark.operators.loading import append_new_rows, filter_period
from martspark.operators.model_tests import (
    ColumnTest,
    ModelTests,
    report_tests,
    run_tests,
)
from martspark.plans.people.users import (
    build_address_history,
    clean_users,
    get_current_users,
    read_user_pulls,
)
from martspark.runtime import run_concurrently, materialize
from martspark.sources.inputs import read_input
from martspark.sources.warehouse import Warehouse, publish_view

STAGED_POSTS = "staging/posts"
USER_DIMENSION = "marts/dim_users"
POST_FACTS = "marts/fct_posts"

KEY_TESTS = (
    ColumnTest("user_dimension", "user_key", "unique"),
    ColumnTest("user_dimension", "user_key", "not_null"),
    ColumnTest("user_dimension", "user_id", "unique"),
    ColumnTest("user_dimension", "user_id", "not_null"),
    ColumnTest("post_facts", "post_id", "unique"),
    ColumnTest("post_facts", "post_id", "not_null"),
    ColumnTest("post_facts", "user_key", "not_null"),
    ColumnTest("user_summary", "user_key", "unique"),
    ColumnTest("user_summary", "user_key", "not_null"),
)


def read_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "post_feed")


def get_original_posts(feed: DataFrame) -> DataFrame:
    """Deduplicate posts by ``post_id``, keeping the earliest load and ignoring later edits."""
    return first_per_key(feed, ["post_id"], ["loaded_at"])


def body_length() -> Column:
    """Return the character length of the post body, excluding leading and trailing spaces."""
    return length(trim("body")).alias("body_length")


def ingest_posts(
    warehouse: Warehouse, source: str, read_posts: Callable[[], DataFrame]
) -> None:
    """Append new posts to staging and log the outcome, including any failure to read the source."""
    with warehouse.log.step("load_posts", source=source) as log_entry:
        staging_table = warehouse.table(STAGED_POSTS)
        log_entry.rows_loaded = append_new_rows(
            staging_table, read_posts(), ["post_id"], ["loaded_at"]
        ).rows_written


def posts_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Stage the full post feed, or a single batch bounded by load time. Existing posts are never updated."""
    warehouse = Warehouse(spark, warehouse_dir)
    source = f"{data_dir}/post_feed"
    ingest_posts(
        warehouse,
        source,
        lambda: filter_period(
            read_post_feed(spark, data_dir), "loaded_at", since, before
        ),
    )
    return warehouse.table(STAGED_POSTS).read()


def post_marts_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the user dimension and post fact table, log their key test results, and return the fact table.

    The cleaned layer is published as the views ``clean_users`` and ``clean_posts``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    users = publish_view(
        "clean_users", clean_users(get_current_users(read_user_pulls(spark, data_dir)))
    )
    cleaned_columns = {
        "title": trim("title"),
        "body": trim("body"),
        "body_length": body_length(),
    }
    posts = publish_view(
        "clean_posts",
        get_original_posts(read_post_feed(spark, data_dir)).withColumns(
            cleaned_columns
        ),
    )

    dimension = warehouse.refresh(USER_DIMENSION, users)
    authors = dimension.selectExpr("user_id", "user_key", "full_name AS author_name")
    fact_columns = [
        "post_id",
        "user_key",
        "author_name",
        "title",
        "body",
        "body_length",
        "loaded_at",
    ]
    facts = warehouse.refresh(
        POST_FACTS, lookup_join(posts, authors, ["user_id"]).select(fact_columns)
    )

    marts = {"user_dimension": dimension, "post_facts": facts}
    checks = {
        name: [test.as_check() for test in KEY_TESTS if test.model == name]
        for name in marts
    }
    report_tests(
        warehouse.log, [ModelTests(df, checks[name]) for name, df in marts.items()]
    )
    return facts


def build_user_and_post_tests(
    users: DataFrame, posts: DataFrame
) -> Sequence[ModelTests]:
    """Build the data quality tests for the current users and original posts."""
    user_tests = [
        quality.not_null("uuid_not_null", "uuid"),
        quality.Unique("uuid_unique", ["uuid"]),
        quality.not_null("email_not_null", "email"),
        quality.matches("email_has_at", "email", "@"),
    ]
    post_tests = [
        quality.Unique("post_id_unique", ["post_id"]),
        quality.ForeignKey(
            "no_orphan_posts",
            "user_id",
            users.filter("uuid IS NOT NULL"),
            "user_id",
            required=True,
        ),
    ]
    return [ModelTests(users, user_tests), ModelTests(posts, post_tests)]


def user_post_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user and post model tests, publishing each test's violations as the view ``failed_<test>``."""
    users = get_current_users(read_user_pulls(spark, data_dir)).select(
        "user_id", "uuid", "email"
    )
    posts = get_original_posts(read_post_feed(spark, data_dir)).select(
        "post_id", "user_id", "loaded_at"
    )
    # Materialize each model once, since several tests read it.
    materialized = run_concurrently(
        spark,
        partial(materialize, users, "users"),
        partial(materialize, posts, "posts"),
    )
    models = build_user_and_post_tests(*(model.rows for model in materialized))
    for model in models:
        for test_name, violations in model.violating_rows().items():
            publish_view(f"failed_{test_name}", violations)
    return run_tests(models)


def posts_with_address_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its author's address as of the post's load time."""
    address_columns = ["valid_from", "city", "country"]
    address_history = materialize(
        build_address_history(read_user_pulls(spark, data_dir)).select(
            "user_id", *address_columns
        ),
        "addresses",
    ).rows
    posts = get_original_posts(read_post_feed(spark, data_dir)).select(
        "post_id", "user_id", "loaded_at"
    )
    return point_in_time_join(
        posts,
        address_history,
        "user_id",
        "loaded_at",
        address_columns,
        fact_id="post_id",
    )
