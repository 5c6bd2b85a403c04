-- uses: posts, known_events
SELECT post_id, link_no::INTEGER AS link_no, url, event_id, event_date, keywords
FROM (
    SELECT post_id, post_ts, unnest(urls) AS url, generate_subscripts(urls, 1) AS link_no FROM posts
)
JOIN known_events USING (url)
WHERE post_ts::DATE - event_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY post_id, link_no ORDER BY event_date DESC, event_id) = 1
