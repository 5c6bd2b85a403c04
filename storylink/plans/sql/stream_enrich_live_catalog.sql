-- uses: post_messages, known_events
SELECT msg_partition, msg_offset, post_ts, event_id, keywords
FROM post_messages JOIN known_events
    ON url = first_link AND post_ts::DATE - event_date BETWEEN 0 AND 7
WHERE slice_ts <= msg_time
QUALIFY row_number()
    OVER (PARTITION BY msg_partition, msg_offset ORDER BY event_date DESC, event_id) = 1
