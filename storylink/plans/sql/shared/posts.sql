SELECT DISTINCT post_id, urls, urls[1] AS first_link, full_text, user_id, reply_to_id,
    post_ts AT TIME ZONE 'UTC' AS post_ts,
    received_at AT TIME ZONE 'UTC' AS received_at
FROM social_posts
