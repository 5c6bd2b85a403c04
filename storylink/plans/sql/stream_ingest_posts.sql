-- uses: file_posts
SELECT strftime(post_ts, '%Y%m%d %H:%M:%S') AS post_time, n_links, links, text
FROM file_posts
WHERE post_ts IS NOT NULL OR urls IS NOT NULL OR text IS NOT NULL
