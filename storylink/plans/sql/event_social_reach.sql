-- uses: matches, report_counts
SELECT event_id, coalesce(n_reports, 0) AS n_reports, coalesce(n_outlets, 0) AS n_outlets,
    count(post_id) AS n_posts, count(DISTINCT user_id) AS n_users,
    min(post_ts) AS first_post_ts, max(post_ts) AS last_post_ts
FROM known_events LEFT JOIN report_counts USING (event_id) LEFT JOIN matches USING (event_id)
GROUP BY ALL
