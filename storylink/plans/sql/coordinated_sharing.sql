-- uses: posts
WITH spaced AS (
    SELECT *, post_ts > lag(post_ts) OVER in_order + INTERVAL 30 MINUTE AS is_new
    FROM posts
    WHERE post_ts IS NOT NULL AND first_link IS NOT NULL
        AND full_text IS NOT NULL AND user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY first_link, full_text ORDER BY post_ts)
), numbered AS (
    SELECT *,
        count(*) FILTER (is_new)
            OVER (PARTITION BY first_link, full_text ORDER BY post_ts) AS wave_no
    FROM spaced
)
SELECT first_link, min(post_id) AS first_post_id,
    min(post_ts) AS first_post_ts, max(post_ts) AS last_post_ts,
    count(*) AS n_posts, count(DISTINCT user_id) AS n_users
FROM numbered
GROUP BY first_link, full_text, wave_no
HAVING n_users >= 3
