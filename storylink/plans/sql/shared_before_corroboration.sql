-- uses: matches, mentions, report_counts
WITH backing AS (
    SELECT post_id, matches.event_id, count(DISTINCT source_name) AS n_outlets_then
    FROM matches LEFT JOIN mentions
        ON mentions.event_id = matches.event_id AND mention_ts <= post_ts
    GROUP BY ALL
), shared AS (
    SELECT event_id, count(*) AS n_posts, count(*) FILTER (n_outlets_then < 2) AS n_early_posts
    FROM backing
    GROUP BY event_id
)
SELECT event_id, n_posts, n_early_posts,
    coalesce(n_outlets, 0) AS n_outlets, coalesce(n_outlets, 0) >= 2 AS is_corroborated
FROM shared LEFT JOIN report_counts USING (event_id)
WHERE n_early_posts > 0
