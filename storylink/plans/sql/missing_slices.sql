-- uses: known_events, mentions
WITH deliveries AS (
    SELECT 'events' AS feed, slice_ts FROM known_events
    UNION SELECT 'mentions', slice_ts FROM mentions
    UNION SELECT 'events', try_strptime(file_name[:14], '%Y%m%d%H%M%S')
          FROM event_lines WHERE regexp_full_match(file_name, '[0-9]{14}\.export\.csv')
    UNION SELECT 'mentions', try_strptime(file_name[:14], '%Y%m%d%H%M%S')
          FROM mention_lines WHERE regexp_full_match(file_name, '[0-9]{14}\.mentions\.csv')
), quarters AS (
    SELECT DISTINCT feed, time_bucket(INTERVAL 15 MINUTE, slice_ts) AS start
    FROM deliveries WHERE slice_ts IS NOT NULL
)
SELECT feed, start + INTERVAL 15 MINUTE AS first_missing,
    next_start - INTERVAL 15 MINUTE AS last_missing,
    date_sub('minute', start, next_start) // 15 - 1 AS n_missing
FROM (SELECT *, lead(start) OVER (PARTITION BY feed ORDER BY start) AS next_start FROM quarters)
WHERE n_missing > 0
