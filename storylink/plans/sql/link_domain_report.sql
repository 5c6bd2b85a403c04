-- uses: posts
WITH links AS (
    SELECT post_id, user_id,
        regexp_extract(unnest(urls), '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1) AS name
    FROM posts
), named AS (
    SELECT *, regexp_replace(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '^www\.', '') AS host
    FROM (SELECT * FROM links UNION ALL BY NAME SELECT source_name AS name,
        event_id FROM news_mentions)
)
SELECT host, count(post_id) AS n_links, count(DISTINCT post_id) AS n_posts,
    count(DISTINCT user_id) AS n_users,
    count(event_id) AS n_reports, n_reports > 0 AS is_outlet
FROM named
WHERE host <> ''
GROUP BY host
HAVING n_links > 0
