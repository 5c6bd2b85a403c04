-- uses: mentions, post_messages
WITH delays AS (
    SELECT 'posts' AS feed,
        date_sub('minute', post_ts AT TIME ZONE 'UTC', received_at AT TIME ZONE 'UTC') AS minutes
    FROM social_posts
    UNION ALL
    SELECT 'mentions', date_sub('minute', mention_ts, slice_ts) FROM mentions
    UNION ALL
    SELECT 'post_topic', date_sub('minute', post_ts, msg_time) FROM post_messages
), sorted AS (
    SELECT feed, list(minutes ORDER BY minutes) AS ascending,
        count(*) AS n_rows, count(*) FILTER (minutes < 0) AS n_early
    FROM delays
    WHERE minutes IS NOT NULL
    GROUP BY feed
)
SELECT feed, n_rows,
    ascending[(50 * n_rows + 99) // 100] AS p50_minutes,
    ascending[(95 * n_rows + 99) // 100] AS p95_minutes,
    ascending[(99 * n_rows + 99) // 100] AS p99_minutes,
    ascending[n_rows] AS p100_minutes,
    n_early
FROM sorted
