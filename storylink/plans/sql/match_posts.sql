-- uses: matches, serving
SELECT matches.post_id, matches.post_ts, matches.full_text AS text, serving.*
FROM social_posts
JOIN matches ON matches.post_id = social_posts.post_id
JOIN serving ON serving.event_id = matches.event_id
