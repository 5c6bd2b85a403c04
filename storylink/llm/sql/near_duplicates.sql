WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT row_no, array_to_string(words[first : first + 2], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS first
          FROM worded WHERE len(words) > 0)
),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
links AS (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.row_no = one
    JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
),
reachable (row_no, other) AS (
    SELECT row_no, row_no FROM worded
    UNION
    SELECT row_no, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT own.doc_id, coalesce(any_value(size), 0) AS n_shingles,
       min(reached.doc_id) AS component_id, count(*) AS component_size
FROM worded own
JOIN reachable USING (row_no)
LEFT JOIN sizes USING (row_no)
JOIN worded reached ON reached.row_no = reachable.other
GROUP BY own.row_no, own.doc_id
