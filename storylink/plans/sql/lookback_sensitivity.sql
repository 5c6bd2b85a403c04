-- uses: posts, known_events
WITH ages AS (
    SELECT post_id, min(post_ts::DATE - event_date) AS age
    FROM posts LEFT JOIN known_events ON url = first_link AND event_date <= post_ts::DATE
    WHERE post_ts IS NOT NULL AND first_link IS NOT NULL
    GROUP BY post_id
)
SELECT days::INTEGER AS lookback_days, count(post_id) AS n_matched,
    count(post_id) / nullif((SELECT count(*) FROM ages), 0) AS matched_share
FROM range(31) AS lookbacks(days) LEFT JOIN ages ON age <= days
GROUP BY days
