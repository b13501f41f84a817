"""DuckDB reference queries for the monitoring reports, run against the raw inputs."""

SOURCE_FRESHNESS = """
    SELECT *, coalesce(newest_at < '2026-04-08 18:00:00', true) AS is_stale FROM (
        SELECT 'order_feed' AS source_name, count(*) AS row_count, max(fetched_at) AS newest_at FROM order_feed
        UNION ALL SELECT 'api_responses', count(*), max(fetched_at) FROM api_responses
        UNION ALL SELECT 'user_pulls', count(*), max(loaded_at) FROM user_pulls
        UNION ALL SELECT 'post_feed', count(*), max(loaded_at) FROM post_feed
        UNION ALL SELECT 'run_log', count(*), max(finished_at) FROM run_log)"""

STEP_HEALTH = """
    SELECT steps.* EXCLUDE log_id, status AS last_status, rows_loaded AS last_rows_loaded,
           finished_at AS last_finished_at
    FROM (
        SELECT logical_date, step_name, count(DISTINCT run_id) AS run_count, count(*) AS attempt_count,
               count(*) FILTER (status = 'success') AS success_count, count(*) FILTER (status = 'error') AS error_count,
               count(*) FILTER (status = 'skipped') AS skipped_count, count(*) FILTER (attempt_no > 1) AS retry_count,
               max(log_id) AS log_id
        FROM run_log GROUP BY ALL) steps
    JOIN run_log USING (log_id)"""

AUDIT_SUMMARY = """
    SELECT user_id, event_type, count(*) AS action_count, min(ts) AS first_at, max(ts) AS last_at,
           count(DISTINCT CAST(ts AS DATE)) AS active_days
    FROM events GROUP BY ALL"""

LATEST_LOG_ENTRIES = "FROM run_log ORDER BY log_id DESC LIMIT 25"

INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in (
        "account_states",
        "api_responses",
        "contact_prefs",
        "country_docs",
        "order_feed",
        "post_feed",
        "retail_export",
        "run_log",
        "shop_products",
        "shop_stores",
        "taxi_trips",
        "user_pulls",
    )
)
