-- uses: matches
WITH RECURSIVE unmatched AS (
    SELECT post_id, reply_to_id FROM posts ANTI JOIN matches USING (post_id)
),
traced(post_id, origin_post_id, event_id, hops) AS (
    SELECT post_id, post_id, event_id, 0::BIGINT FROM matches
    UNION ALL
    SELECT reply.post_id, origin_post_id, event_id, hops + 1
    FROM traced JOIN unmatched reply ON reply.reply_to_id = traced.post_id
)
SELECT * FROM traced
