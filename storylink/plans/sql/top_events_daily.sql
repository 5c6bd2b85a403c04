-- uses: matches
SELECT post_date,
    row_number() OVER (PARTITION BY post_date ORDER BY n_posts DESC, event_id)::INTEGER AS rank_no,
    event_id, url, keywords, n_posts,
        n_posts / sum(n_posts) OVER (PARTITION BY post_date) AS day_share
FROM (
    SELECT post_ts::DATE AS post_date, event_id, url, keywords, count(*) AS n_posts
    FROM matches GROUP BY ALL
)
QUALIFY rank_no <= 10
