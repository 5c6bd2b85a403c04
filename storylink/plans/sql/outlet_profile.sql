-- uses: mentions
WITH reports AS (
    SELECT *, date_sub('minute', event_ts, mention_ts) AS lag,
        mention_ts = min(mention_ts) OVER of_event AS is_first,
        min(source_name) OVER of_event = max(source_name) OVER of_event AS is_alone
    FROM mentions
    WHERE source_name IS NOT NULL
    WINDOW of_event AS (PARTITION BY event_id)
)
SELECT source_name, count(*) AS n_reports, count(DISTINCT mention_url) AS n_urls,
    count(DISTINCT event_id) AS n_events,
    count(DISTINCT event_id) FILTER (is_first) AS n_first,
    count(DISTINCT event_id) FILTER (is_alone) AS n_alone,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_minutes
FROM reports
GROUP BY source_name
