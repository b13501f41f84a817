"""Reference DuckDB SQL queries that compute the expected results of the retail jobs from the raw inputs."""

from martspark.plans.sql import date_key, rounded_ratio

_STAR_CTES = """
    facts AS (
        FROM retail_export
        WHERE year(order_date) IN (2025, 2026) AND store_name IS NOT NULL AND product_name IS NOT NULL
          AND customer_id IS NOT NULL AND payment_type IS NOT NULL AND quantity IS NOT NULL
          AND total_amount IS NOT NULL),
    stores AS (
        SELECT *, row_number() OVER (ORDER BY store_name) AS store_key FROM (
            SELECT DISTINCT ON (store_name) store_name, store_city AS city, store_region AS region
            FROM retail_export WHERE store_name IS NOT NULL ORDER BY line_no)),
    products AS (
        SELECT *, row_number() OVER (ORDER BY category NULLS LAST, product_name) AS product_key FROM (
            SELECT DISTINCT ON (product_name) product_name, product_category AS category, product_brand AS brand
            FROM retail_export WHERE product_name IS NOT NULL ORDER BY line_no)),
    customers AS (
        SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_key FROM (
            SELECT DISTINCT ON (customer_id) customer_id, customer_name AS name, customer_segment AS segment
            FROM retail_export WHERE customer_id IS NOT NULL ORDER BY line_no)),
    payments AS (
        SELECT payment_type, row_number() OVER (ORDER BY payment_type) AS payment_key
        FROM retail_export WHERE payment_type IS NOT NULL GROUP BY payment_type)"""

_CAMPAIGN_LINES = """
    FROM retail_export WHERE COLUMNS(* EXCLUDE (order_hour, store_name, store_city, store_region)) IS NOT NULL"""

_ORDER_LINES = """
    FROM retail_export
    WHERE quantity > 0 AND order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
      AND store_name IS NOT NULL AND product_name IS NOT NULL AND payment_type IS NOT NULL
      AND unit_price IS NOT NULL AND total_amount IS NOT NULL"""

_CUSTOMER_VERSION_CTES = """
    observations AS (
        SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY order_date) AS city_before FROM (
            SELECT DISTINCT ON (customer_id, order_date)
                   customer_id, order_date, customer_city AS city, customer_segment AS segment
            FROM retail_export WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND customer_city IS NOT NULL
            ORDER BY line_no DESC)),
    versions AS (
        SELECT customer_id, if(city_before IS NULL, least(order_date, DATE '2025-01-01'), order_date) AS valid_from,
               coalesce(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1,
                        DATE '9999-12-31') AS valid_to,
               row_number() OVER (ORDER BY order_date >= '2026-01-01', customer_id, order_date) AS customer_key,
               city, segment, valid_to = '9999-12-31' AS is_current
        FROM observations WHERE city IS DISTINCT FROM city_before)"""

_VIOLATION_FLAGS = """
    SELECT line_no,
           order_id IS NULL OR order_date IS NULL OR store_name IS NULL OR product_name IS NULL OR customer_id IS NULL
               OR payment_type IS NULL OR quantity IS NULL OR total_amount IS NULL AS "required",
           coalesce(e.quantity <= 0, false) AS "quantity",
           coalesce(order_hour < 0 OR order_hour > 23, false) AS "hour",
           coalesce(year(order_date) NOT IN (2025, 2026), false) AS "date",
           coalesce(payment_type NOT IN ('card', 'cash', 'gift card'), false) AS "payment",
           coalesce(length(product_name) > 100, false) AS "length",
           coalesce(total_amount <> e.quantity * CAST(unit_price AS DECIMAL(28,2)), false) AS "total",
           row_number() OVER (PARTITION BY struct_pack(*COLUMNS(* EXCLUDE line_no)) ORDER BY line_no) > 1 AS "repeat"
    FROM retail_export e"""
_RULE_NAMES = [
    "required",
    "quantity",
    "hour",
    "date",
    "payment",
    "length",
    "total",
    "repeat",
]

_REVENUE = "CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2))"
_TOTALS = f"count(line_no) AS line_count, {_REVENUE} AS revenue"
_DAY_PART = """
    CASE WHEN order_hour < 6 OR order_hour = 23 THEN 'night' WHEN order_hour < 12 THEN 'morning'
         WHEN order_hour < 14 THEN 'midday' WHEN order_hour < 18 THEN 'afternoon' ELSE 'evening' END"""

SALES_FACTS = f"""
    WITH {_STAR_CTES}
    SELECT line_no, {date_key("order_date")} AS date_key, store_key, product_key, customer_key, payment_key,
           quantity, unit_price, total_amount
    FROM facts JOIN stores USING (store_name) JOIN products USING (product_name)
    JOIN customers USING (customer_id) JOIN payments USING (payment_type)"""

CAMPAIGN_FACTS = f"""
    SELECT line_no, row_number() OVER (ORDER BY order_date, order_id, product_name, line_no) AS sale_key,
           {date_key("order_date")} AS date_key, order_id,
           dense_rank() OVER (ORDER BY customer_id) AS customer_key,
           dense_rank() OVER (ORDER BY product_name, product_brand) AS product_key,
           dense_rank() OVER (ORDER BY campaign_name, campaign_type, traffic_source) AS campaign_key,
           dense_rank() OVER (ORDER BY payment_type) AS payment_key, quantity, total_amount
    FROM ({_CAMPAIGN_LINES})"""

SEGMENT_CATEGORY_SALES = """
    SELECT segment, category, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM (
        SELECT first_value(customer_segment) OVER (PARTITION BY customer_id ORDER BY line_no) AS segment,
               first_value(product_category) OVER (PARTITION BY product_name ORDER BY line_no) AS category,
               quantity * CAST(unit_price AS DECIMAL(28,2)) AS amount
        FROM retail_export
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
          AND product_name IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL)
    GROUP BY ALL"""

ORDERS_WITH_PAYMENTS = f"""
    SELECT order_id,
           'ORD-' || repeat('0', 6 - length(CAST(order_id AS VARCHAR))) || order_id AS order_number,
           order_date, customer_id, store_name, payment_type, count(*) OVER whole_order AS line_count,
           CAST(sum(total_amount) OVER whole_order AS DECIMAL(20,2)) AS amount,
           CASE WHEN payment_type IN ('card', 'gift card')
                THEN upper(md5(order_id || payment_type)[:8]) END AS authorization_code
    FROM ({_ORDER_LINES})
    WINDOW whole_order AS (PARTITION BY order_id) QUALIFY line_no = min(line_no) OVER whole_order"""

OPERATIONAL_FACTS = f"""
    SELECT l_orderkey AS order_id, {date_key("o_orderdate")} AS date_key, store_key, product_key, customer_key,
           payment_key, l_quantity AS quantity, l_extendedprice AS total_amount,
           home.n_name AS customer_city, r_name AS store_region
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    JOIN (SELECT *, row_number() OVER (ORDER BY s_name NULLS LAST, s_suppkey) AS store_key FROM supplier)
      ON l_suppkey = s_suppkey
    JOIN (SELECT *, row_number() OVER (ORDER BY p_type NULLS LAST, p_name NULLS LAST, p_partkey) AS product_key
          FROM part) ON l_partkey = p_partkey
    JOIN (SELECT *, row_number() OVER (ORDER BY c_custkey) AS customer_key FROM customer) ON o_custkey = c_custkey
    JOIN (SELECT o_orderpriority, row_number() OVER (ORDER BY o_orderpriority NULLS LAST) AS payment_key
          FROM orders GROUP BY o_orderpriority) USING (o_orderpriority)
    LEFT JOIN nation home ON c_nationkey = home.n_nationkey
    LEFT JOIN nation site ON s_nationkey = site.n_nationkey
    LEFT JOIN region ON site.n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL"""

FLAT_ORDER_LINES = """
    SELECT l_orderkey AS order_id, l_linenumber AS line_number, CAST(o_orderdate AS DATE) AS order_date,
           c_name AS customer_name, p_name AS product_name, p_type AS category, s_name AS store_name,
           o_orderpriority AS payment_method, l_quantity AS quantity, l_extendedprice AS line_total
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey"""

SNOWFLAKED_PRODUCTS = f"""
    WITH {_STAR_CTES},
    keyed AS (
        SELECT product_name, product_key,
               if(category IS NULL, NULL, dense_rank() OVER (ORDER BY category NULLS LAST)) AS category_key,
               if(brand IS NULL, NULL, dense_rank() OVER (ORDER BY brand NULLS LAST)) AS brand_key
        FROM products)
    SELECT keyed.*, {_TOTALS} FROM keyed LEFT JOIN facts USING (product_name) GROUP BY ALL"""

HOURLY_SALES = f"""
    WITH {_STAR_CTES},
    hours AS (
        SELECT order_hour AS hour_of_day, order_hour + 1 AS time_key, {_DAY_PART} AS day_part,
               order_hour BETWEEN 8 AND 17 AS is_business_hour, {_TOTALS}
        FROM (SELECT CAST(range AS INTEGER) AS order_hour FROM range(24)) LEFT JOIN facts USING (order_hour)
        GROUP BY ALL)
    SELECT * EXCLUDE (period, whole), {rounded_ratio("100 * period", "whole", 20, 1)} AS period_share_pct FROM (
        SELECT *, sum(revenue) OVER (PARTITION BY is_business_hour) AS period,
               (SELECT sum(total_amount) FROM facts) AS whole
        FROM hours)"""

CALENDAR = f"""
    SELECT day AS full_date, {date_key("day")} AS date_key, CAST(year(day) AS INTEGER) AS year_no,
           CAST(quarter(day) AS INTEGER) AS quarter_no, CAST(month(day) AS INTEGER) AS month_no,
           CAST(dayofmonth(day) AS INTEGER) AS day_of_month, CAST(dayofyear(day) AS INTEGER) AS day_of_year,
           CAST(week(day) AS INTEGER) AS iso_week, CAST(isodow(day) AS INTEGER) AS iso_weekday,
           dayname(day) AS day_name, monthname(day) AS month_name,
           isodow(day) > 5 AS is_weekend, isodow(day) <= 5 AS is_workday
    FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
          FROM retail_export)"""

DENORMALIZED_LINES = f"""
    WITH {_STAR_CTES}
    SELECT line_no, order_date, store_name, region AS store_region, product_name, category AS product_category,
           name AS customer_name, payment_type, quantity, total_amount
    FROM facts JOIN stores USING (store_name) JOIN products USING (product_name) JOIN customers USING (customer_id)"""

RECONCILIATION_TOTALS = f"""
    WITH lines AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS sales_month FROM ({_ORDER_LINES})),
    headers AS (SELECT DISTINCT ON (order_id) order_id, sales_month, store_name, payment_type
                FROM lines ORDER BY line_no),
    flat AS (SELECT sales_month, store_name, payment_type, {_TOTALS} FROM lines GROUP BY ALL),
    normalized AS (
        SELECT h.sales_month, h.store_name, h.payment_type, {_TOTALS}
        FROM lines JOIN headers h USING (order_id) GROUP BY ALL)
    SELECT sales_month, store_name, payment_type,
           coalesce(f.line_count, 0) AS flat_lines, coalesce(n.line_count, 0) AS normalized_lines,
           coalesce(f.revenue, 0) AS flat_revenue, coalesce(n.revenue, 0) AS normalized_revenue,
           flat_lines = normalized_lines AND flat_revenue = normalized_revenue AS agrees
    FROM flat f FULL JOIN normalized n USING (sales_month, store_name, payment_type)"""

NUMBERED_CUSTOMERS = """
    SELECT customer_id, row_number() OVER (ORDER BY load_no, customer_id) AS customer_key, load_no,
           regexp_extract(customer_name, '^[^ ]*') AS first_name,
           regexp_replace(customer_name, '^[^ ]* ?', '') AS last_name,
           customer_segment AS segment, customer_city AS city
    FROM (SELECT DISTINCT ON (customer_id) *, if(order_date < '2026-01-01', 1, 2) AS load_no
          FROM retail_export WHERE customer_id IS NOT NULL ORDER BY load_no, line_no)"""

CUSTOMER_HISTORY = f"WITH {_CUSTOMER_VERSION_CTES} FROM versions"

PREVIOUS_CITIES = f"""
    WITH {_CUSTOMER_VERSION_CTES}
    SELECT DISTINCT ON (customer_id) customer_id, city AS current_city, city_before AS previous_city,
           if(city_before IS NULL, NULL, order_date) AS changed_on
    FROM observations WHERE city IS DISTINCT FROM city_before ORDER BY order_date DESC"""

SALES_BY_CUSTOMER_VERSION = f"""
    WITH {_STAR_CTES}, {_CUSTOMER_VERSION_CTES}
    SELECT v.customer_id, valid_from, valid_to, city, is_current, {_TOTALS}
    FROM versions v LEFT JOIN facts f ON f.customer_id = v.customer_id AND order_date BETWEEN valid_from AND valid_to
    GROUP BY ALL"""

DAILY_STORE_SALES = f"""
    WITH {_STAR_CTES}
    SELECT order_date AS sales_date, store_name, dayname(order_date) AS day_name, city, count(*) AS line_count,
           CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REVENUE} AS revenue
    FROM facts JOIN stores USING (store_name) GROUP BY ALL"""

CATEGORY_SALES = f"""
    WITH {_STAR_CTES}
    SELECT category, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REVENUE} AS revenue,
           {rounded_ratio("revenue", "line_count", 20, 2)} AS avg_line_amount
    FROM facts JOIN products USING (product_name) GROUP BY category"""

BRAND_SALES = f"""
    WITH {_STAR_CTES}
    SELECT category, brand, count(DISTINCT product_name) AS product_count, {_TOTALS}
    FROM facts JOIN products USING (product_name) GROUP BY ALL"""

BEST_SELLERS = f"""
    WITH {_STAR_CTES}
    SELECT product_name, category, brand, CAST(sum(quantity) AS BIGINT) AS quantity_sold, {_REVENUE} AS revenue
    FROM facts JOIN products USING (product_name) GROUP BY ALL ORDER BY revenue DESC, product_name LIMIT 10"""

PRODUCT_RANKS = f"""
    WITH {_STAR_CTES}
    SELECT product_name, category, {_REVENUE} AS revenue,
           CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank
    FROM facts JOIN products USING (product_name) GROUP BY product_name, category"""

PAYMENT_SHARES = f"""
    WITH {_STAR_CTES}
    SELECT payment_type, {_TOTALS},
           {rounded_ratio("100 * revenue", "(SELECT sum(total_amount) FROM facts)", 20, 1)} AS share_pct
    FROM facts GROUP BY payment_type"""

SEGMENT_VALUES = f"""
    WITH {_STAR_CTES}
    SELECT segment, count(DISTINCT customer_id) AS customer_count, {_TOTALS},
           {rounded_ratio("revenue", "line_count", 20, 2)} AS avg_line_amount,
           {rounded_ratio("revenue", "customer_count", 20, 2)} AS revenue_per_customer
    FROM facts JOIN customers USING (customer_id) GROUP BY segment"""

REGION_RUNNING_REVENUE = f"""
    WITH {_STAR_CTES}
    SELECT region, order_date AS sales_date, {_REVENUE} AS day_revenue,
           CAST(sum(day_revenue) OVER (PARTITION BY region ORDER BY order_date) AS DECIMAL(30,2)) AS running_revenue
    FROM facts JOIN stores USING (store_name) GROUP BY region, order_date"""

REGION_TRENDS = f"""
    WITH days AS ({REGION_RUNNING_REVENUE})
    SELECT d.region, d.sales_date, d.day_revenue,
           {rounded_ratio("sum(e.day_revenue) FILTER (e.sales_date > d.sales_date - 7)", "7", 20, 2)}
               AS moving_avg_revenue,
           coalesce(max(e.day_revenue) FILTER (e.sales_date = d.sales_date - 7), 0) AS earlier_revenue
    FROM days d JOIN days e ON d.region IS NOT DISTINCT FROM e.region AND d.sales_date - e.sales_date BETWEEN 0 AND 7
    GROUP BY ALL"""

DAY_PART_SALES = f"""
    WITH {_STAR_CTES}
    SELECT store_name, {_DAY_PART} AS day_part, {_TOTALS} FROM facts WHERE order_hour BETWEEN 0 AND 23 GROUP BY ALL"""

CAMPAIGN_WEEKDAYS = f"""
    SELECT campaign_type, CAST(isodow(order_date) AS INTEGER) AS iso_weekday, dayname(order_date) AS day_name, {_TOTALS}
    FROM ({_CAMPAIGN_LINES}) GROUP BY ALL"""

SALES_METRICS = f"""
    WITH {_STAR_CTES}
    SELECT CAST(3 - grouping(region) - grouping(store_name) - grouping(sales_month) AS INTEGER) AS level_no,
           region, store_name, sales_month, {_REVENUE} AS revenue,
           CAST(coalesce(sum(total_amount) FILTER (quantity < 0), 0) AS DECIMAL(20,2)) AS returned_amount,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           {rounded_ratio("revenue", "order_count", 20, 2)} AS avg_order_value
    FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS sales_month
          FROM facts JOIN stores USING (store_name))
    GROUP BY ROLLUP (region, store_name, sales_month) HAVING count(*) > 0"""

EXACT_CUSTOMER_REACH = f"""
    WITH {_STAR_CTES}
    SELECT store_name, sales_month, count(*) AS line_count, count(DISTINCT customer_id) AS customers
    FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS sales_month FROM facts)
    GROUP BY CUBE (store_name, sales_month) HAVING count(*) > 0"""

RULE_VIOLATIONS = f"WITH broken AS ({_VIOLATION_FLAGS})" + " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ("{rule}") AS violations,
           if(violations = 0, 'OK', 'WARNING') AS status
    FROM broken""" for rule in _RULE_NAMES)

_FAILED_RULE_EXPRS = ", ".join(
    f"""if("{rule}", '{rule}', NULL)""" for rule in sorted(_RULE_NAMES)
)

LINE_DESTINATIONS = f"""
    SELECT line_no, if(failed_rules = '', 'accepted', 'quarantine') AS destination, failed_rules
    FROM (SELECT line_no, concat_ws(',', {_FAILED_RULE_EXPRS}) AS failed_rules FROM ({_VIOLATION_FLAGS}))"""

DATABASE_LINES = "SELECT line_no, order_id, order_date, product_name, quantity, total_amount FROM retail_export"
