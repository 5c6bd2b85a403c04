-- uses: file_posts
SELECT file_name, post_ts, n_links, links, urls[1] AS first_link, text,
    post_ts IS NOT NULL AND coalesce(n_links, 0) > 0 AS is_linked
FROM file_posts
