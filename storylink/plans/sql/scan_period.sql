-- uses: file_events, file_mentions
WITH choices AS (
    SELECT prefix, unnest(['events', 'mentions']) AS feed
    FROM (VALUES ('2015'), ('201508'), ('20150831'), ('20150831140000')) AS prefixes(prefix)
), kept AS (
    SELECT 'events' AS feed, file_name, event_id FROM file_events
    UNION ALL
    SELECT 'mentions', file_name, event_id FROM file_mentions
)
SELECT prefix, choices.feed,
    count(DISTINCT file_name) AS n_files, count(event_id) AS n_rows,
        count(DISTINCT event_id) AS n_events
FROM choices LEFT JOIN kept ON kept.feed = choices.feed AND starts_with(file_name, prefix)
GROUP BY ALL
