-- uses: matches
WITH live AS (
    SELECT post_id, event_id AS live_event_id
    FROM posts JOIN known_events ON url = first_link AND post_ts::DATE - event_date BETWEEN 0 AND 7
    WHERE slice_ts <= received_at
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY event_date DESC, event_id) = 1
)
SELECT post_id, live_event_id, event_id,
    CASE WHEN live_event_id IS NULL THEN 'recovered'
         WHEN live_event_id <> event_id THEN 'replaced' ELSE 'kept' END AS outcome
FROM matches LEFT JOIN live USING (post_id)
