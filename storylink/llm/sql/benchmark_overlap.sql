WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_windows AS (
    SELECT id::VARCHAR AS item, n, array_to_string(words[first : first + n - 1], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - n + 1)) AS first
          FROM (SELECT *, least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0))
),
document_windows AS (
    SELECT row_no, first, n, array_to_string(words[first : first + n - 1], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - n + 1)) AS first
          FROM texts, (SELECT DISTINCT n FROM item_windows) WHERE NOT is_item)
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item, unnest(generate_series(first, first + n - 1)) AS place
          FROM document_windows JOIN item_windows USING (n, passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
