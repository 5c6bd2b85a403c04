-- uses: result_messages
SELECT event_id, date_trunc('hour', post_ts) AS window_start, count(*) AS n_posts,
    max(n_reports) AS max_reports
FROM result_messages
WHERE post_ts IS NOT NULL AND event_id IS NOT NULL
GROUP BY event_id, window_start
