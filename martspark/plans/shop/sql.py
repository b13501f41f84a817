"""DuckDB reference queries that compute the shop jobs' expected results from the raw inputs."""

from martspark.plans.sql import (
    date_key,
    parse_iso_timestamp,
    json_text,
    parse_json_object,
)

COMPLETE_DELIVERIES = """
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity IS NOT NULL AND unit_price_eur IS NOT NULL AND source_updated_at IS NOT NULL"""

ORDER_AND_MASTER_CTES = f"""
    complete AS (
        SELECT *, quantity * CAST(unit_price_eur AS DECIMAL(28,2)) AS amount FROM ({COMPLETE_DELIVERIES})),
    kept AS (SELECT DISTINCT ON (order_id) * FROM complete ORDER BY delivery_id DESC),
    kept_in_march AS (
        SELECT DISTINCT ON (order_id) * FROM complete WHERE fetched_at < '2026-04-01' ORDER BY delivery_id DESC),
    stores AS (
        SELECT DISTINCT ON (id) lower(trim(store_id, ' ')) AS id, store_name, store_city, store_region
        FROM shop_stores WHERE store_id IS NOT NULL ORDER BY line_no DESC),
    products AS (
        SELECT DISTINCT ON (id) lower(trim(product_id, ' ')) AS id, product_name, category
        FROM shop_products WHERE product_id IS NOT NULL ORDER BY line_no DESC)"""

MASTER_JOINS = """
    LEFT JOIN stores s ON s.id = lower(trim(store_id, ' '))
    LEFT JOIN products p ON p.id = lower(trim(product_id, ' '))"""

_SALES_COLUMNS = """
    order_date AS sales_date, store_id, coalesce(store_name, 'Unknown store') AS store_name,
    coalesce(store_region, 'Unknown region') AS region, product_id,
    coalesce(product_name, 'Unknown product') AS product_name, coalesce(category, 'Unassigned') AS category,
    count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(amount) AS DECIMAL(28,2)) AS gross_sales_eur"""

DAILY_PRODUCT_SALES = f"WITH {ORDER_AND_MASTER_CTES} SELECT {_SALES_COLUMNS} FROM kept {MASTER_JOINS} GROUP BY ALL"

MASTER_MEMBERS = """
    (SELECT DISTINCT ON (product_id) 'product' AS dimension, product_id AS member_id, product_name AS member_name,
            category, base_price_eur, CAST(NULL AS VARCHAR) AS store_city, CAST(NULL AS VARCHAR) AS store_region
     FROM shop_products WHERE product_id IS NOT NULL ORDER BY line_no DESC)
    UNION ALL
    (SELECT DISTINCT ON (store_id) 'store', store_id, store_name, NULL, NULL, store_city, store_region
     FROM shop_stores WHERE store_id IS NOT NULL ORDER BY line_no DESC)"""

STAGED_ORDERS = f"""
    WITH {ORDER_AND_MASTER_CTES}
    SELECT order_id, order_date, store_id, product_id, quantity, unit_price_eur,
           {parse_iso_timestamp("source_updated_at")} AS source_updated_at, fetched_at AS loaded_at
    FROM kept"""

CATCH_UP_DAYS = f"""
    WITH {ORDER_AND_MASTER_CTES},
    pending AS (
        SELECT CAST(range AS DATE) AS sales_date FROM range(DATE '2026-02-01', DATE '2026-04-09', INTERVAL 1 DAY)
        EXCEPT SELECT logical_date FROM run_log WHERE step_name = 'build_analytics' AND status = 'success'),
    built AS (
        SELECT sales_date, 'missing' AS reason FROM pending
        UNION ALL SELECT DATE '2026-04-09', 'open_day' WHERE NOT EXISTS (FROM pending))
    SELECT sales_date, reason, count(order_id) AS order_count,
           count(DISTINCT (store_id, product_id)) FILTER (order_id IS NOT NULL) AS sales_rows,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS gross_sales_eur
    FROM built LEFT JOIN kept ON order_date = sales_date GROUP BY ALL"""

BACKFILLED_SALES = f"""
    WITH {ORDER_AND_MASTER_CTES},
    mixed AS (
        FROM kept WHERE order_date BETWEEN '2026-03-25' AND '2026-04-03'
        UNION ALL FROM kept_in_march WHERE order_date NOT BETWEEN '2026-03-25' AND '2026-04-03')
    SELECT {_SALES_COLUMNS} FROM mixed {MASTER_JOINS} GROUP BY ALL"""

DAILY_LOAD_LOG = f"""
    WITH batches AS (
        SELECT order_date, count(DISTINCT delivery_id) AS received, count(DISTINCT order_id) AS orders,
               count(DISTINCT delivery_id) FILTER (
                   delivery_id NOT IN (SELECT delivery_id FROM ({COMPLETE_DELIVERIES}))) AS incomplete
        FROM order_feed GROUP BY order_date)
    SELECT order_date AS logical_date,
           CASE WHEN order_date IS NULL OR order_date NOT BETWEEN '2026-02-01' AND '2026-04-09' THEN 'skipped'
                WHEN incomplete > 0 THEN 'error' ELSE 'success' END AS status,
           received AS rows_received, if(status = 'success', orders, 0) AS rows_loaded,
           CASE status WHEN 'skipped' THEN 'The date is missing or outside the source''s range.'
                       WHEN 'error' THEN 'Deliveries that lack a value: ' || incomplete || '.' END AS message
    FROM batches"""

DAILY_QUALITY_GATE = f"""
    WITH {ORDER_AND_MASTER_CTES}
    SELECT order_date AS sales_date, count(*) AS order_count,
           count(*) FILTER (s.id IS NULL) AS unknown_store_orders,
           count(*) FILTER (p.id IS NULL) AS unknown_product_orders,
           unknown_store_orders + unknown_product_orders = 0 AS published,
           CAST(CASE WHEN published THEN sum(amount) END AS DECIMAL(28,2)) AS published_gross_eur
    FROM kept {MASTER_JOINS} GROUP BY order_date"""

STALE_DAYS = f"""
    WITH {ORDER_AND_MASTER_CTES},
    old AS (
        SELECT order_date, store_id, product_id, count(*) AS n, sum(quantity) AS q, sum(amount) AS gross
        FROM kept_in_march GROUP BY ALL),
    new AS (
        SELECT order_date, store_id, product_id, count(*) AS n, sum(quantity) AS q, sum(amount) AS gross
        FROM kept GROUP BY ALL)
    SELECT order_date AS sales_date,
           count(*) FILTER ((old.n, old.q, old.gross) IS DISTINCT FROM (new.n, new.q, new.gross)) AS changed_rows,
           CAST(coalesce(sum(new.n), 0) - coalesce(sum(old.n), 0) AS BIGINT) AS order_delta,
           CAST(coalesce(sum(new.gross), 0) - coalesce(sum(old.gross), 0) AS DECIMAL(28,2)) AS gross_delta_eur
    FROM old FULL JOIN new USING (order_date, store_id, product_id)
    WHERE order_date < '2026-04-01' GROUP BY order_date HAVING changed_rows > 0"""

ORDER_FACTS = f"""
    WITH {ORDER_AND_MASTER_CTES}
    SELECT order_id, {date_key("order_date")} AS date_key, coalesce(s.n, -1) AS store_key,
           coalesce(p.n, -1) AS product_key, quantity, CAST(amount AS DECIMAL(21,2)) AS amount_eur
    FROM kept
    LEFT JOIN (SELECT id, row_number() OVER (ORDER BY id) AS n FROM stores) s ON s.id = lower(trim(store_id, ' '))
    LEFT JOIN (SELECT id, row_number() OVER (ORDER BY id) AS n FROM products) p
           ON p.id = lower(trim(product_id, ' '))"""

RESTORED_ORDERS = f"""
    SELECT DISTINCT ON (order_id) order_id, delivery_id, order_date, store_id, product_id, quantity, unit_price_eur
    FROM ({COMPLETE_DELIVERIES}) WHERE fetched_at <= '2026-03-15 12:00:00' ORDER BY delivery_id DESC"""

ORDER_CHANGES_PER_DAY = f"""
    WITH deliveries AS (
        SELECT DISTINCT delivery_id, fetched_at, order_id,
               struct_pack(order_date, store_id, product_id, quantity, unit_price_eur) AS state
        FROM ({COMPLETE_DELIVERIES})),
    compared AS (SELECT *, lag(state) OVER (PARTITION BY order_id ORDER BY delivery_id) AS before FROM deliveries)
    SELECT CAST(fetched_at AS DATE) AS load_date, count(*) FILTER (before IS NULL) AS rows_inserted,
           count(*) FILTER (before <> state) AS rows_updated, count(*) FILTER (before = state) AS rows_unchanged,
           CAST(sum(rows_inserted) OVER (ORDER BY load_date) AS BIGINT) AS live_orders
    FROM compared GROUP BY load_date"""

ORPHAN_KEYS = f"""
    WITH {ORDER_AND_MASTER_CTES}
    SELECT order_id, 'store_id' AS key_column, store_id AS key_value, order_date
    FROM kept WHERE lower(trim(store_id, ' ')) NOT IN (SELECT id FROM stores)
    UNION ALL
    SELECT order_id, 'product_id', product_id, order_date
    FROM kept WHERE lower(trim(product_id, ' ')) NOT IN (SELECT id FROM products)"""

STORED_ROW_COUNTS = f"""
    WITH {ORDER_AND_MASTER_CTES}
    SELECT 'products' AS table_name, CAST(NULL AS DATE) AS business_date, count(DISTINCT product_id) AS row_count
    FROM shop_products
    UNION ALL SELECT 'stores', NULL, count(DISTINCT store_id) FROM shop_stores
    UNION ALL SELECT 'orders', order_date, count(*) FROM kept GROUP BY order_date
    UNION ALL SELECT 'daily_sales', order_date, count(DISTINCT (store_id, product_id)) FROM kept GROUP BY order_date"""

ORDER_RESPONSES = f"""
    SELECT *, coalesce(http_status < 400 AND json_type(doc, '$.orders') = 'ARRAY', false) AS is_listing
    FROM (SELECT *, {parse_json_object("body")} AS doc FROM order_api_answers)"""

LISTED_ORDERS = f"""
    WITH listings AS (
        SELECT *, lead(fetched_at) OVER (PARTITION BY logical_date, store_id ORDER BY fetched_at, response_id) AS later
        FROM ({ORDER_RESPONSES}) WHERE is_listing),
    named AS (
        SELECT *, {json_text("element->'$.order_id'")} AS order_id
        FROM (SELECT *, unnest(json_extract(doc, '$.orders[*]')) AS element FROM listings))
    SELECT logical_date, store_id, order_id, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
           last(later ORDER BY fetched_at, response_id) AS withdrawn_at
    FROM named WHERE order_id IS NOT NULL GROUP BY ALL"""
