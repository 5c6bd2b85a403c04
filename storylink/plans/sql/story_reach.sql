-- uses: stories, matches
WITH spans AS (
    SELECT story_id, count(*) AS n_events, min(event_date) AS first_date,
        max(event_date) AS last_date
    FROM stories JOIN known_events USING (event_id)
    GROUP BY story_id
), in_news AS (
    SELECT story_id, count(slice_ts) AS n_reports, count(DISTINCT source_name) AS n_outlets
    FROM stories LEFT JOIN news_mentions USING (event_id)
    GROUP BY story_id
), in_posts AS (
    SELECT story_id, count(post_id) AS n_posts, count(DISTINCT user_id) AS n_users
    FROM stories LEFT JOIN matches USING (event_id)
    GROUP BY story_id
)
SELECT * FROM spans JOIN in_news USING (story_id) JOIN in_posts USING (story_id)
