-- uses: matches, mentions
WITH activity AS (
    SELECT event_id, mention_ts::DATE AS activity_date, 'report' AS kind
    FROM mentions SEMI JOIN known_events USING (event_id)
    WHERE mention_ts IS NOT NULL
    UNION ALL
    SELECT event_id, post_ts::DATE, 'post' FROM matches
), daily AS (
    SELECT event_id, activity_date,
        count(*) FILTER (kind = 'report') AS n_reports, count(*) FILTER (kind = 'post') AS n_posts
    FROM activity
    GROUP BY event_id, activity_date
)
SELECT *, (sum(n_reports) OVER so_far)::BIGINT AS total_reports,
    (sum(n_posts) OVER so_far)::BIGINT AS total_posts
FROM daily
WINDOW so_far AS (PARTITION BY event_id ORDER BY activity_date)
