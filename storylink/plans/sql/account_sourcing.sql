-- uses: matches
SELECT user_id, count(*) AS n_posts,
    count(*) FILTER (post_ts IS NOT NULL AND first_link IS NOT NULL) AS n_linked,
    count(event_id) AS n_matched, count(DISTINCT event_id) AS n_events,
    n_matched / nullif(n_linked, 0) AS matched_share
FROM posts LEFT JOIN (SELECT post_id, event_id FROM matches) USING (post_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
