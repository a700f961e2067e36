"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i + 1 : i + 10], ' ')
                   FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
runs AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM tokens
),
phrases AS (
    SELECT doc_id, start, array_to_string(ahead[1 : size], ' ') AS phrase
    FROM runs, (SELECT DISTINCT size FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
    FROM phrases JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
