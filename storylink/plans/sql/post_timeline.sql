-- uses: result_messages
SELECT msg_partition, msg_offset, row_number() OVER (ORDER BY msg_offset, msg_partition) AS seq_no,
    post_ts, text, event_id
FROM result_messages
WHERE is_readable
