"""DuckDB reference queries that compute the expected results of the user and post jobs from the raw inputs."""

from martspark.plans.sql import parse_iso_timestamp, proper_case, rounded_ratio

_MODEL_CTES = """
    pulls AS (
        SELECT user_id, loaded_at, login.uuid, login.username, person.first_name, person.last_name, email, phone,
               address.street.house_no, address.street.street_name, address.city, address.state, address.country,
               address.postcode, company_name, registered, nullif(lower(trim(email, ' ')), '') AS email_key
        FROM user_pulls),
    users AS (SELECT DISTINCT ON (user_id) * FROM pulls ORDER BY loaded_at DESC),
    posts AS (
        SELECT DISTINCT ON (post_id) *, length(trim(body, ' ')) AS body_length FROM post_feed ORDER BY loaded_at),
    versions AS (
        SELECT user_id, loaded_at AS valid_from,
               lead(loaded_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY user_id ORDER BY loaded_at) AS valid_to,
               email, house_no, street_name, city, state, country
        FROM (
            FROM (SELECT DISTINCT *, struct_pack(house_no, street_name, city, state, country) AS place FROM pulls)
            QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY user_id ORDER BY loaded_at)))"""

_ENRICHMENT_CTES = """
    states AS (
        SELECT DISTINCT ON (state_key) lower(trim(email, ' ')) AS state_key, account_status, source_system
        FROM account_states
        ORDER BY updated_at DESC NULLS LAST, account_status DESC NULLS LAST, source_system DESC NULLS LAST),
    prefs AS (
        SELECT DISTINCT ON (pref_key) lower(trim(email, ' ')) AS pref_key, newsletter_opt_in, preferred_channel
        FROM contact_prefs
        ORDER BY updated_at DESC NULLS LAST, newsletter_opt_in DESC NULLS LAST, preferred_channel DESC NULLS LAST),
    matched AS (FROM users LEFT JOIN states ON email_key = state_key LEFT JOIN prefs ON email_key = pref_key)"""

_AVG_BODY_LENGTH = (
    f"CAST({rounded_ratio('sum(body_length)', 'count(body_length)', 18, 0)} AS BIGINT)"
)

STAGED_USERS = f"""
    WITH {_MODEL_CTES}
    SELECT user_id, uuid, first_name, last_name, email, house_no || ' ' || street_name AS street, city, state,
           country, postcode, {parse_iso_timestamp("registered")} AS registered_date, loaded_at
    FROM users"""

CLEAN_USERS = f"""
    WITH {_MODEL_CTES}
    SELECT user_id, uuid AS user_key, given AS first_name, family AS last_name, given || ' ' || family AS full_name,
           lower(trim(email, ' ')) AS email, trim(city, ' ') AS city, trim(country, ' ') AS country
    FROM (SELECT *, {proper_case("first_name")} AS given, {proper_case("last_name")} AS family FROM users)
    WHERE uuid IS NOT NULL"""

ADDRESS_HISTORY = f"WITH {_MODEL_CTES} FROM versions"

ACCOUNT_GROUPS = """
    WITH RECURSIVE held AS (
        SELECT user_id, lower(trim(email, ' ')) AS contact FROM user_pulls WHERE contains(email, '@')
        UNION SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM user_pulls
              WHERE regexp_matches(phone, '[0-9]')),
    links AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY contact) AS b FROM held),
    both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reached(user_id, origin) AS (
        SELECT user_id, user_id FROM user_pulls
        UNION SELECT b, origin FROM reached JOIN both_ways ON user_id = a WHERE origin < b)
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM reached GROUP BY user_id"""

USER_PROFILES = rf"""
    WITH {_MODEL_CTES}, {_ENRICHMENT_CTES}
    SELECT user_id,
           trim(regexp_replace(concat(first_name, ' ', last_name), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS full_name,
           username, lower(trim(email, ' ')) AS email, city, company_name, account_status, source_system,
           newsletter_opt_in, preferred_channel
    FROM matched"""

SOURCE_COVERAGE = f"""
    WITH {_MODEL_CTES}, {_ENRICHMENT_CTES}
    SELECT account_status, preferred_channel, state_key IS NULL OR pref_key IS NULL AS has_missing_additional_data,
           count(*) AS user_count
    FROM matched GROUP BY ALL"""

EMAIL_KEY_MATCHES = f"WITH {_MODEL_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source_name, coalesce(ours, theirs) AS email_key,
           CASE WHEN ours = theirs THEN 'matched' WHEN theirs IS NULL THEN 'left_only'
                ELSE 'right_only' END AS match_state
    FROM (SELECT DISTINCT email_key AS ours FROM users WHERE ours IS NOT NULL)
    FULL JOIN (SELECT DISTINCT lower(trim(email, ' ')) AS theirs FROM {source} WHERE theirs <> '') ON ours = theirs"""
    for source in ("account_states", "contact_prefs")
)

STAGED_POSTS = f"WITH {_MODEL_CTES} SELECT * EXCLUDE body_length FROM posts"

POST_FACTS = f"""
    WITH {_MODEL_CTES}
    SELECT post_id, user_key, full_name AS author_name, trim(title, ' ') AS title, trim(body, ' ') AS body,
           CAST(body_length AS INTEGER) AS body_length, loaded_at
    FROM posts LEFT JOIN ({CLEAN_USERS}) USING (user_id)"""

MODEL_TEST_RESULTS = f"""
    WITH {_MODEL_CTES}
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'uuid_not_null' AS test_name, count(*) AS failures FROM users WHERE uuid IS NULL
        UNION ALL SELECT 'uuid_unique', count(*) FROM (SELECT uuid FROM users GROUP BY uuid HAVING count(uuid) > 1)
        UNION ALL SELECT 'email_not_null', count(*) FROM users WHERE email IS NULL
        UNION ALL SELECT 'email_has_at', count(*) FROM users WHERE NOT contains(email, '@')
        UNION ALL SELECT 'post_id_unique', count(*) FROM (SELECT 1 FROM posts GROUP BY post_id HAVING count(*) > 1)
        UNION ALL SELECT 'no_orphan_posts', count(*) FROM posts
                  WHERE user_id NOT IN (SELECT user_id FROM users WHERE uuid IS NOT NULL))"""

POST_ADDRESSES = f"""
    WITH {_MODEL_CTES}
    SELECT post_id, p.user_id, loaded_at, valid_from, city, country
    FROM posts p LEFT JOIN versions v ON p.user_id = v.user_id AND loaded_at >= valid_from AND loaded_at < valid_to"""

USER_POST_SUMMARY = f"""
    WITH {_MODEL_CTES}
    SELECT user_id, uuid AS user_key, count(post_id) AS total_posts, avg(body_length) AS avg_post_length,
           max(posts.loaded_at) AS last_post_loaded_at
    FROM users LEFT JOIN posts USING (user_id) WHERE uuid IS NOT NULL GROUP BY ALL"""

DAILY_POST_ACTIVITY = f"""
    WITH {_MODEL_CTES}
    SELECT uuid AS user_key, CAST(posts.loaded_at AS DATE) AS load_date, count(*) AS posts_count,
           {_AVG_BODY_LENGTH} AS avg_body_length, CAST(sum(body_length) AS BIGINT) AS total_body_chars
    FROM posts LEFT JOIN users USING (user_id) GROUP BY ALL"""

USER_ACTIVITY = f"""
    WITH {_MODEL_CTES},
    places AS (
        SELECT user_id, list(struct_pack(city, country) ORDER BY valid_from DESC) AS seen
        FROM versions GROUP BY user_id),
    activity AS (
        SELECT user_id, count(*) AS n, {_AVG_BODY_LENGTH} AS mean_length, max(loaded_at) AS last_post_at
        FROM posts GROUP BY user_id)
    SELECT user_id, uuid AS user_key, lower(trim(email, ' ')) AS email,
           seen[1].city AS current_city, seen[1].country AS current_country,
           seen[2].city AS previous_city, seen[2].country AS previous_country,
           coalesce(n, 0) AS total_posts, coalesce(mean_length, 0) AS avg_post_length, last_post_at
    FROM users JOIN places USING (user_id) LEFT JOIN activity USING (user_id) WHERE uuid IS NOT NULL"""

PERSONAL_DATA_COUNTS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS value_count,
           count(*) FILTER (regexp_matches({column}, '[[:alnum:]]@[[:alnum:].-]+\.[[:alpha:]]{{2}}')) AS email_count,
           count(*) FILTER (regexp_matches({column}, '\+(\d[ -]?){{6}}\d')) AS phone_count
    FROM {table}"""
    for table, columns in {
        "user_pulls": ["email", "phone", "company_name"],
        "post_feed": ["title", "body"],
    }.items()
    for column in columns
)

MASKED_USERS = f"""
    WITH {_MODEL_CTES},
    shown AS (
        SELECT *, if(length(first_name) > 1, first_name[1], '') AS given,
               if(length(last_name) > 1, last_name[1], '') AS family,
               regexp_extract(email, '@[^@]*$') AS domain, if(length(phone) > 4, right(phone, 4), '') AS ending
        FROM users)
    SELECT user_id, rpad(given, CAST(length(first_name) AS INTEGER), '*') AS first_name,
           rpad(family, CAST(length(last_name) AS INTEGER), '*') AS last_name,
           lpad(domain, CAST(length(email) AS INTEGER), '*') AS email,
           lpad(ending, CAST(length(phone) AS INTEGER), '*') AS phone, city, country
    FROM shown"""

LOYALTY_PROFILES = f"""
    SELECT user_id, full_name, profiles.email, account_status, loyalty_tier, risk_level, snapshot_date
    FROM ({USER_PROFILES}) profiles
    LEFT JOIN (
        SELECT DISTINCT ON (member) nullif(lower(trim(email, ' ')), '') AS member, * FROM loyalty_snapshot
        ORDER BY snapshot_date DESC NULLS LAST, loyalty_tier DESC NULLS LAST, risk_level DESC NULLS LAST
    ) ON member = profiles.email"""

MART_KEY_TESTS = f"""
    WITH {_MODEL_CTES},
    user_dimension AS (SELECT user_id, uuid AS user_key FROM users WHERE uuid IS NOT NULL),
    user_summary AS (FROM user_dimension),
    post_facts AS (SELECT post_id, user_key FROM posts LEFT JOIN user_dimension USING (user_id))
    """ + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model_name, '{column}' AS column_name, '{test}' AS test_name,
           (SELECT count(*) FROM {model}) AS rows_checked, count(*) AS failures, failures = 0 AS passed
    FROM (SELECT {column} FROM {model} {violation_clause})"""
    for model, column in [
        ("user_dimension", "user_key"),
        ("user_dimension", "user_id"),
        ("post_facts", "post_id"),
        ("post_facts", "user_key"),
        ("user_summary", "user_key"),
    ]
    for test, violation_clause in [
        ("not_null", f"WHERE {column} IS NULL"),
        ("unique", f"GROUP BY 1 HAVING count({column}) > 1"),
    ]
    if (model, column, test) != ("post_facts", "user_key", "unique")
)

DISTINCT_PULLS = f"WITH {_MODEL_CTES} SELECT DISTINCT * EXCLUDE email_key FROM pulls"
