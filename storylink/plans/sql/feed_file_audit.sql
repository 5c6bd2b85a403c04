WITH delivered AS (
    SELECT 'events' AS feed, '.export.csv' AS ending, 61 AS width, * FROM event_lines
    UNION ALL
    SELECT 'mentions', '.mentions.csv', 16, * FROM mention_lines
), classed AS (
    SELECT *, CASE WHEN raw_line = '' THEN 'empty'
                   WHEN len(string_split(raw_line, chr(9))) <> width THEN 'width'
                   WHEN NOT regexp_full_match(split_part(raw_line, chr(9), 1), '-?[0-9]{1,18}')
                       THEN 'id'
                   ELSE 'good' END AS class
    FROM delivered
)
SELECT feed, file_name, ends_with(file_name, ending) AS is_loaded, count(*) AS n_lines,
    count(*) FILTER (class = 'empty') AS n_empty,
    count(*) FILTER (class = 'width') AS n_bad_width,
    count(*) FILTER (class = 'id') AS n_bad_id,
    count(*) FILTER (class = 'good') AS n_good,
    n_good - count(DISTINCT raw_line) FILTER (class = 'good') AS n_repeats
FROM classed
GROUP BY feed, file_name, ending
