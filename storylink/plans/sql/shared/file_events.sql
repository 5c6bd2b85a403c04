SELECT file_name, raw_line,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]{1,18}') THEN (f[1])::BIGINT END AS event_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}')
        THEN try_strptime(f[2], '%Y%m%d')::DATE END AS event_date,
    nullif(f[7], '') AS actor1,
    nullif(f[17], '') AS actor2,
    CASE WHEN regexp_full_match(f[32], '-?[0-9]{1,18}') THEN (f[32])::BIGINT END AS n_mentions,
    CASE WHEN regexp_full_match(f[33], '-?[0-9]{1,18}') THEN (f[33])::BIGINT END AS n_sources,
    CASE WHEN regexp_full_match(f[34], '-?[0-9]{1,18}') THEN (f[34])::BIGINT END AS n_articles,
    nullif(f[61], '') AS url,
    concat_ws(',', actor1, actor2) AS keywords
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM event_lines)
WHERE ends_with(file_name, '.export.csv') AND len(f) = 61 AND event_id IS NOT NULL
