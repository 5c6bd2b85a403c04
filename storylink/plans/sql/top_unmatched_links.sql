-- uses: matches
WITH shares AS (
    SELECT first_link, count(*) AS n_posts, count(DISTINCT user_id) AS n_users
    FROM posts ANTI JOIN matches USING (post_id)
    WHERE post_ts IS NOT NULL AND first_link IS NOT NULL
    GROUP BY first_link
)
SELECT row_number() OVER (ORDER BY n_posts DESC, first_link)::INTEGER AS rank_no, *,
    EXISTS (SELECT 1 FROM news_events WHERE url = first_link) AS in_catalog
FROM shares
QUALIFY rank_no <= 100
