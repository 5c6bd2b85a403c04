-- uses: latest_file_events, file_mentions
WITH reported AS (
    SELECT event_id, count(*) AS n_reports, count(DISTINCT source_name) AS n_outlets,
        max(date_sub('minute', event_ts, mention_ts)) AS coverage_minutes
    FROM file_mentions
    GROUP BY event_id
)
SELECT event_id, event_date, url, keywords, n_reports, n_outlets, coverage_minutes
FROM latest_file_events LEFT JOIN reported USING (event_id)
