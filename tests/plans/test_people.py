"""Tests for the people jobs. All users and addresses are synthetic."""

import json
from datetime import date, datetime

import pytest

from martspark.plans.people import (
    activity,
    erasure,
    mart_tests,
    posts,
    privacy,
    profiles,
)
from martspark.plans.people.users import users_ingest
from martspark.sources.inputs import read_input
from martspark.sources.tables import Table
from tests.helpers import inject_failure, collect_sorted_rows

USER_SCHEMA = "user_id long, user_key string"
POST_SCHEMA = "user_id long, body_length int, loaded_at timestamp_ntz"


def march_datetime(day, hour=0):
    return datetime(2026, 3, day, hour)


def test_profile_integration_reads_csv_json_and_parquet_sources(
    spark, inputs, tmp_path, warehouse
):
    data_dir = inputs(
        user_pulls=[
            {"user_id": 1, "loaded_at": march_datetime(1), "email": "Ann@x.example"}
        ],
        loyalty_snapshot=[{"email": "ann@x.example ", "loyalty_tier": "gold"}],
    )
    (tmp_path / "states.csv").write_text(
        "email,account_status,source_system,updated_at\n ANN@x.example,active,desk,\n"
    )
    (tmp_path / "prefs.json").write_text(
        json.dumps([{"email": "ann@x.example", "preferred_channel": "sms"}], indent=1)
    )
    source_paths = {
        "account_states": str(tmp_path / "states.csv"),
        "contact_prefs": str(tmp_path / "prefs.json"),
        "loyalty_snapshot": f"{data_dir}/loyalty_snapshot.parquet",
    }
    profile_df = profiles.user_profile_integration(
        spark, data_dir, warehouse.root, side_files=source_paths
    )
    assert collect_sorted_rows(
        profile_df, "full_name", "account_status", "preferred_channel", "loyalty_tier"
    ) == [("", "active", "sms", "gold")]
    assert collect_sorted_rows(warehouse.log.read(), "rows_loaded") == [(1,)] * 5
    assert (
        warehouse.table("analytics/user_profile").read().first().loaded_at is not None
    )


def test_key_reconciliation_logs_matched_and_unmatched_counts_per_source(
    spark, inputs, warehouse
):
    user_records = [
        {
            "user_id": user_id,
            "loaded_at": march_datetime(1),
            "email": f"{user_id}@x.example",
        }
        for user_id in (1, 2)
    ]
    data_dir = inputs(
        user_pulls=user_records, account_states=[{"email": "1@X.example"}]
    )
    profiles.email_key_reconciliation(spark, data_dir, warehouse.root)
    messages = dict(collect_sorted_rows(warehouse.log.read(), "step_name", "message"))
    assert (
        messages["reconcile account_states"]
        == "{'matched': 1, 'left_only': 1, 'right_only': 0}"
    )
    assert (
        messages["reconcile contact_prefs"]
        == "{'matched': 0, 'left_only': 2, 'right_only': 0}"
    )


def test_posts_ingest_loads_single_batch_and_logs_only_new_rows(
    spark, inputs, warehouse
):
    post_rows = [
        (1, datetime(2026, 2, 1)),
        (1, march_datetime(2)),
        (2, march_datetime(2)),
    ]
    data_dir = inputs(
        post_feed=[
            {"post_id": post_id, "user_id": 1, "loaded_at": loaded_at}
            for post_id, loaded_at in post_rows
        ]
    )
    assert (
        posts.posts_ingest(
            spark, data_dir, warehouse.root, before=march_datetime(1)
        ).count()
        == 1
    )
    assert posts.posts_ingest(spark, data_dir, warehouse.root).count() == 2
    assert (
        posts.posts_ingest(
            spark, data_dir, warehouse.root, since=march_datetime(1)
        ).count()
        == 2
    )
    assert [
        entry.rows_loaded for entry in warehouse.log.read().orderBy("log_id").collect()
    ] == [1, 1, 0]


def test_user_summary_retains_earlier_posts_including_for_late_arriving_users(
    warehouse, frame
):
    summary_table = warehouse.table("summary")
    initial_posts = [
        (1, 10, march_datetime(1)),
        (1, None, march_datetime(1)),
        (2, 4, march_datetime(2)),
    ]
    activity.refresh_user_summary(
        summary_table, frame([(1, "a")], USER_SCHEMA), frame(initial_posts, POST_SCHEMA)
    )
    users_df = frame([(1, "a"), (2, "b"), (3, "c")], USER_SCHEMA)
    expected = [
        (1, "a", 3, 15.0, march_datetime(3)),
        (2, "b", 1, 4.0, march_datetime(2)),
        (3, "c", 0, None, None),
    ]
    for full_refresh in (False, False, True):
        activity.refresh_user_summary(
            summary_table,
            users_df,
            frame([*initial_posts, (1, 20, march_datetime(3))], POST_SCHEMA),
            full_refresh=full_refresh,
        )
        assert (
            collect_sorted_rows(activity.read_user_summary(summary_table)) == expected
        )


def test_daily_activity_recomputes_only_from_latest_stored_partition(warehouse, frame):
    table = warehouse.daily_table("activity", "load_date")
    users_df = frame([(1, "a")], USER_SCHEMA)
    initial_posts = [(1, 1, march_datetime(1)), (1, 1, march_datetime(2, 6))]
    activity.refresh_daily_activity(table, users_df, frame(initial_posts, POST_SCHEMA))
    activity.refresh_daily_activity(
        table,
        users_df,
        frame(
            [
                *initial_posts,
                (1, 2, march_datetime(2, 18)),
                (9, None, march_datetime(3)),
            ],
            POST_SCHEMA,
        ),
    )
    assert collect_sorted_rows(table.read()) == [
        (None, date(2026, 3, 3), 1, None, None),
        ("a", date(2026, 3, 1), 1, 1, 1),
        ("a", date(2026, 3, 2), 2, 2, 3),
    ]
    assert table.days_changed_since(0) == ["2026-03-02", "2026-03-03"]


def test_model_test_failure_counts_match_published_violations(spark, awkward_dir):
    for name, failure_count, _ in posts.user_post_model_tests(
        spark, awkward_dir
    ).collect():
        assert spark.table(f"failed_{name}").count() == failure_count


def test_masked_view_exposes_only_columns_with_policy(spark, awkward_dir):
    privacy.masked_user_view(spark, awkward_dir)
    assert spark.table("masked_users").columns == list(privacy.USER_MASKING_POLICIES)


@pytest.mark.parametrize(
    ("job", "source"), [(users_ingest, "user_pulls"), (posts.posts_ingest, "post_feed")]
)
def test_missing_source_raises_and_logs_its_path(
    spark, warehouse, tmp_path, job, source
):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_rows(warehouse.log.read(), "status", "source") == [
        ("error", f"{tmp_path}/{source}")
    ]


def test_key_checks_count_duplicates_per_key_and_orphans_per_row(spark, inputs):
    user_records = [
        {
            "user_id": user_id,
            "loaded_at": march_datetime(1),
            "login": {"uuid": "shared"},
        }
        for user_id in (1, 2, 3)
    ]
    orphan_posts = [
        {"post_id": post_id, "user_id": 9, "loaded_at": march_datetime(1)}
        for post_id in (1, 2)
    ]
    results_df = mart_tests.post_mart_key_tests(
        spark, inputs(user_pulls=user_records, post_feed=orphan_posts)
    )
    assert collect_sorted_rows(results_df.filter("NOT passed")) == [
        ("post_facts", "user_key", "not_null", 2, 2, False),
        ("user_dimension", "user_key", "unique", 3, 1, False),
        ("user_summary", "user_key", "unique", 3, 1, False),
    ]
    assert collect_sorted_rows(
        spark.table("failed_post_facts_user_key_not_null"), "post_id"
    ) == [(1,), (2,)]


def test_erasure_covers_previous_emails_resumes_after_failure_and_expires_versions(
    spark, inputs, warehouse, monkeypatch
):
    user_rows = [
        (1, 1, "old@x.example"),
        (1, 2, "new@x.example"),
        (2, 1, "old@x.example"),
        (2, 2, "other@x.example"),
    ]
    data_dir = inputs(
        user_pulls=[
            {"user_id": user_id, "loaded_at": march_datetime(day), "email": email}
            for user_id, day, email in user_rows
        ],
        post_feed=[{"post_id": user_id, "user_id": user_id} for user_id in (1, 1, 2)],
        account_states=[
            {"email": email} for email in (" OLD@x.example", "other@x.example", None)
        ],
    )
    warehouse.refresh_all(
        {
            f"raw/{name}": read_input(spark, data_dir, name)
            for name in erasure.USER_TABLES
        }
    )
    requests_df = spark.range(1, 2).toDF("user_id")
    original_replace = Table.replace

    def fail_on_account_states(table, df, *args, **kwargs):
        return original_replace(
            table,
            inject_failure(df) if table.path.endswith("states") else df,
            *args,
            **kwargs,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="broken on purpose"
    ):
        patch.setattr(Table, "replace", fail_on_account_states)
        erasure.erase_users(warehouse, requests_df)
    assert collect_sorted_rows(
        erasure.erase_users(warehouse, requests_df).filter("rows_before > 0")
    ) == [
        ("account_states", 3, 1, 2),
        ("post_feed", 1, 0, 1),
        ("user_pulls", 4, 2, 2),
    ]
    for access_version in (
        warehouse.table("raw/user_pulls").read,
        warehouse.table("raw/post_feed").restore,
    ):
        with pytest.raises(LookupError, match="retired"):
            access_version(0)
