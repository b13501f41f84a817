"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from martspark.llm.words import WORD_PATTERN

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}')"

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
        FROM texts WHERE len(words) > 0),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
        UNION SELECT a.doc_id, b.doc_id FROM texts a JOIN texts b USING (whole)),
    reach AS (
        FROM links UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
    SELECT doc_id, class_id, n_links
    FROM (SELECT doc_id, min(other) AS class_id FROM reach GROUP BY ALL)
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY ALL) USING (doc_id)"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest, if(original = page_id, 'response', 'revisit') AS record_type,
           nullif(original, page_id) AS refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
               if(payload_bytes < 1000, page_id, max(page_id) OVER (PARTITION BY payload)) AS original
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
    sized AS (
        SELECT NULL AS doc_id, item_id, words, size FROM items
        UNION ALL SELECT doc_id, NULL, words, unnest((SELECT list(DISTINCT size) FROM items)) FROM texts),
    runs AS (
        SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS place, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
        FROM sized),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT CAST(item AS VARCHAR))) AS found
        FROM (
            SELECT ours.doc_id, theirs.item_id AS item, unnest(range(ours.place, ours.place + ours.size)) AS word
            FROM runs ours JOIN runs theirs USING (run) WHERE ours.doc_id IS NOT NULL AND theirs.doc_id IS NULL)
        GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""
