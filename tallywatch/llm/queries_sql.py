"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, row_id, n, unnest(list_transform(
               range(1, len(words) - n + 2),
               lambda i: {'first': i, 'phrase': array_to_string(words[i:i + n - 1], ' ')}), recursive := true)
    FROM texts, lengths
), hits AS (
    SELECT d.row_id, CAST(b.id AS VARCHAR) AS item, unnest(range(d.first, d.first + d.n)) AS word
    FROM windows d JOIN windows b ON d.phrase = b.phrase AND b.is_item AND NOT d.is_item
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
GROUP BY row_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           strlen(payload) >= 100 AND row_number() OVER copies > 1 AS is_revisit,
           first_value(page_id) OVER copies AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM payloads
"""
