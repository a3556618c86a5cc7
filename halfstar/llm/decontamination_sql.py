"""DuckDB SQL implementation of the contamination report, which compares every window instead of fingerprints."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT kind, id, serial, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), item_windows AS (
    SELECT id AS item_id, run FROM ahead WHERE kind = 'item' AND len(run) = least(n_words, 10)
), document_windows AS (
    SELECT serial, place, run[1:width] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS width FROM item_windows) ON len(run) >= width
    WHERE kind = 'document'
), hit_words AS (
    SELECT serial, item_id, unnest(range(place, place + len(run))) AS place
    FROM document_windows JOIN item_windows USING (run)
), hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (serial) WHERE kind = 'document'
"""
