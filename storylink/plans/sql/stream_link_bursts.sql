-- uses: post_messages
WITH spaced AS (
    SELECT first_link, post_ts,
        post_ts > lag(post_ts)
            OVER (PARTITION BY first_link ORDER BY post_ts) + INTERVAL 30 MINUTE AS is_new
    FROM post_messages
    WHERE post_ts IS NOT NULL AND first_link IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY first_link ORDER BY post_ts) AS burst_no
    FROM spaced
)
SELECT first_link, min(post_ts) AS first_post_ts, max(post_ts) AS last_post_ts, count(*) AS n_posts
FROM numbered
GROUP BY first_link, burst_no
