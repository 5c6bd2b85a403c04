SELECT file_name,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]{1,18}') THEN (f[1])::BIGINT END AS event_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{14}')
        THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS event_ts,
    CASE WHEN regexp_full_match(f[3], '[0-9]{14}')
        THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS mention_ts,
    nullif(f[5], '') AS source_name,
    nullif(f[6], '') AS mention_url
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM mention_lines)
WHERE ends_with(file_name, '.mentions.csv') AND len(f) = 16 AND event_id IS NOT NULL
