-- uses: post_messages, result_messages
WITH messages AS (
    SELECT 'posts' AS topic, msg_partition, msg_offset, msg_time, msg_value, is_readable
    FROM post_messages
    UNION ALL
    SELECT 'results', msg_partition, msg_offset, msg_time, msg_value, is_readable
    FROM result_messages
), numbered AS (
    SELECT *, row_number()
        OVER (PARTITION BY topic, msg_value ORDER BY msg_time, msg_partition, msg_offset) AS copy_no
    FROM messages
)
SELECT topic, msg_partition, count(*) AS n_messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - n_messages AS n_skipped,
    count(*) FILTER (NOT is_readable) AS n_unreadable,
    count(*) FILTER (is_readable AND copy_no > 1) AS n_resent
FROM numbered
GROUP BY topic, msg_partition
