-- uses: matches
WITH oldest AS (
    SELECT url AS first_link, min(event_date) AS oldest_date FROM known_events GROUP BY url
)
SELECT received_date, outcome, count(*) AS n_posts
FROM (
    SELECT received_at::DATE AS received_date,
        CASE WHEN post_ts IS NULL THEN 'no_time'
             WHEN first_link IS NULL THEN 'no_link'
             WHEN post_id IN (SELECT post_id FROM matches) THEN 'matched'
             WHEN oldest_date IS NULL THEN 'unknown_url'
             WHEN post_ts::DATE - oldest_date > 7 THEN 'event_too_old'
             ELSE 'event_later' END AS outcome
    FROM posts LEFT JOIN oldest USING (first_link)
)
GROUP BY received_date, outcome
