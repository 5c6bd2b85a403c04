-- uses: message_matches
SELECT 'resumed' AS consumer, msg_partition, msg_offset,
    CASE WHEN msg_time < TIMESTAMP '2015-08-07' THEN 1 ELSE 2 END AS run_no, event_id
FROM message_matches
UNION ALL
SELECT 'fresh', msg_partition, msg_offset, 1, event_id FROM message_matches
