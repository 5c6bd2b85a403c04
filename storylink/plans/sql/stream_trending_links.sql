-- uses: posts
WITH windowed AS (
    SELECT first_link, date_trunc('hour', post_ts) - to_hours(unnest(range(6))) AS window_start
    FROM posts
    WHERE first_link IS NOT NULL AND received_at <= post_ts + INTERVAL 24 HOUR
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, first_link)::INTEGER
        AS rank_no,
    first_link, n_posts
FROM (SELECT window_start, first_link, count(*) AS n_posts FROM windowed GROUP BY ALL)
QUALIFY rank_no <= 5
