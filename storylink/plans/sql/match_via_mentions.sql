-- uses: posts, known_events
WITH articles AS (
    SELECT event_id, event_date, url, 'event_url' AS matched_by FROM known_events
    UNION
    SELECT event_id, event_date, mention_url, 'mention_url'
    FROM known_events JOIN news_mentions USING (event_id)
)
SELECT post_id, event_id, event_date, matched_by
FROM posts JOIN articles ON url = first_link AND post_ts::DATE - event_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY matched_by, event_date DESC, event_id) = 1
