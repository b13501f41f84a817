"""Extract users and posts from paginated JSON APIs. Each pull has a single timestamp and is loaded atomically."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, from_json, inline, lit

from martspark.functions.dates import timestamp_ntz_literal
from martspark.functions.documents import STRICT_JSON_OPTIONS
from martspark.operators.loading import find_new_rows
from martspark.plans.people.posts import STAGED_POSTS, ingest_posts
from martspark.plans.people.users import (
    STAGED_USERS_TABLE,
    flatten_user_pulls,
    ingest_users,
)
from martspark.runtime import materialize
from martspark.sources.inputs import USER_RECORD
from martspark.sources.run_log import ERROR, LogEntry, utc_now
from martspark.sources.warehouse import Warehouse
from martspark.sources.web import FetchPolicy, HttpService, Service, ServiceError, fetch


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint's target table and response schema. Records are under the key ``array``, or in a top-level array.

    ``columns`` gives the target column name for each of the record's ``fields``. The first is the record ID.
    """

    name: str
    table: str
    array: str | None
    fields: str
    columns: tuple[str, ...]

    def records_in(self, body: str) -> Column:
        array_schema = f"array<struct<{self.fields}>>"
        if self.array is None:
            return from_json(body, array_schema, STRICT_JSON_OPTIONS)
        return from_json(
            body, f"struct<{self.array}: {array_schema}>", STRICT_JSON_OPTIONS
        )[self.array]


USERS_ENDPOINT = Endpoint(
    "users",
    "raw/user_pulls",
    array="results",
    fields=f"user_id bigint, {USER_RECORD}",
    columns=(
        "user_id",
        "login",
        "person",
        "email",
        "phone",
        "address",
        "company_name",
        "registered",
    ),
)
POSTS_ENDPOINT = Endpoint(
    "posts",
    "raw/post_feed",
    array=None,
    fields="id bigint, userId bigint, title string, body string",
    columns=("post_id", "user_id", "title", "body"),
)


def ingest_api_pages(
    warehouse: Warehouse,
    endpoint: Endpoint,
    pages: DataFrame,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> None:
    """Fetch each ``page`` of each pull (identified by ``loaded_at``) and append the records to the endpoint's table.

    All pulls are fetched in one job and logged individually. A pull is rejected entirely if any page fails, cannot
    be parsed or has a record with a null ID; the remaining pulls are loaded before an error is raised. Records
    already stored for the same pull are skipped.
    """
    table = warehouse.table(endpoint.table)
    id_column = endpoint.columns[0]
    pull_key = col("loaded_at").cast("string")
    log_entries = {
        pull_time: LogEntry(
            f"extract_{endpoint.name}",
            source=str(service),
            message=f"The pull of {pull_time}.",
        )
        for (pull_time,) in sorted(pages.select(pull_key).distinct().collect())
    }
    with warehouse.log.recording(list(log_entries.values())):
        policy_overrides = (
            {"required_array": endpoint.array}
            if endpoint.array
            else {"answer_type": list}
        )
        responses = fetch(
            pages, ["loaded_at", "page"], service, replace(policy, **policy_overrides)
        )
        # An unparseable page yields one record with a null ID, which marks its pull as failed.
        records = inline(coalesce(endpoint.records_in("body"), F.array(lit(None))))
        parsed_df = materialize(
            responses.select("loaded_at", records).toDF("loaded_at", *endpoint.columns),
            "records",
        ).rows

        failed_pulls = []
        for pull_time, row_count, id_count in (
            parsed_df.groupBy(pull_key).agg(count("*"), count(id_column)).collect()
        ):
            log_entries[pull_time].rows_received = id_count
            if id_count < row_count:
                failed_pulls.append(pull_time)
                log_entries[pull_time].status, log_entries[pull_time].message = (
                    ERROR,
                    f"The pull of {pull_time} has a page that failed.",
                )

        valid_df = parsed_df.filter(~pull_key.isin(failed_pulls)).select(
            id_column, "loaded_at", *endpoint.columns[1:]
        )
        version = table.append(
            find_new_rows(table, valid_df, ["loaded_at", id_column], [id_column])
        )
        for pull_time, inserted_count in (
            table.read_added(version.number - 1).groupBy(pull_key).count().collect()
        ):
            log_entries[pull_time].rows_loaded = inserted_count
    if failed_pulls:
        raise ServiceError(
            f"These pulls of {endpoint.name} failed and were not stored: {', '.join(sorted(failed_pulls))}."
        )


def users_from_api(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    url: str,
    pages: int = 1,
    pulled_at: datetime | None = None,
    first_wait_seconds: float = 2.0,
) -> DataFrame:
    """Extract users to the raw table and merge them into staging. ``url`` has a 1-based ``{page}`` placeholder."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _extract_endpoint(
        warehouse, USERS_ENDPOINT, url, pages, pulled_at, first_wait_seconds
    )
    ingest_users(warehouse, USERS_ENDPOINT.table, lambda: flatten_user_pulls(raw_df))
    return warehouse.table(STAGED_USERS_TABLE).read()


def posts_from_api(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    url: str,
    pages: int = 1,
    pulled_at: datetime | None = None,
    first_wait_seconds: float = 2.0,
) -> DataFrame:
    """Extract posts to the raw table and stage the new ones. ``url`` has a 1-based ``{page}`` placeholder."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _extract_endpoint(
        warehouse, POSTS_ENDPOINT, url, pages, pulled_at, first_wait_seconds
    )
    ingest_posts(warehouse, POSTS_ENDPOINT.table, lambda: raw_df)
    return warehouse.table(STAGED_POSTS).read()


def _extract_endpoint(
    warehouse: Warehouse,
    endpoint: Endpoint,
    url: str,
    pages: int,
    pulled_at: datetime | None,
    first_wait_seconds: float,
) -> DataFrame:
    pull_time = timestamp_ntz_literal(pulled_at or utc_now())
    requests = warehouse.spark.range(1, pages + 1).select(
        pull_time.alias("loaded_at"), col("id").alias("page")
    )
    ingest_api_pages(
        warehouse,
        endpoint,
        requests,
        HttpService(url),
        FetchPolicy(first_wait_seconds=first_wait_seconds),
    )
    return warehouse.table(endpoint.table).read().filter(col("loaded_at") == pull_time)
