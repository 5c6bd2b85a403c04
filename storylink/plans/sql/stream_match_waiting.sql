-- uses: posts, known_events
SELECT post_id, event_id, slice_ts > received_at AS waited
FROM posts JOIN known_events ON url = first_link AND post_ts::DATE - event_date BETWEEN 0 AND 7
WHERE slice_ts <= received_at + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY event_date DESC, event_id) = 1
