-- uses: matches, event_keywords
WITH activity AS (
    SELECT keyword, event_date AS trend_date, 'event' AS kind FROM event_keywords
    WHERE event_date IS NOT NULL
    UNION ALL
    SELECT keyword, post_ts::DATE, 'post' FROM matches JOIN event_keywords USING (event_id)
), daily AS (
    SELECT keyword, trend_date,
        count(*) FILTER (kind = 'event') AS n_events, count(*) FILTER (kind = 'post') AS n_posts
    FROM activity
    GROUP BY keyword, trend_date
)
SELECT today.*, coalesce(sum(earlier.n_events), 0)::BIGINT AS prior_events,
    coalesce(sum(earlier.n_posts), 0)::BIGINT AS prior_posts
FROM daily today
LEFT JOIN daily earlier
    ON earlier.keyword = today.keyword AND today.trend_date - earlier.trend_date BETWEEN 1 AND 7
GROUP BY ALL
