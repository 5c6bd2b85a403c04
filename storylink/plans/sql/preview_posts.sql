-- uses: post_messages
SELECT msg_partition, msg_offset, post_ts, first_link, text
FROM (SELECT * FROM post_messages ORDER BY msg_offset, msg_partition LIMIT 10)
WHERE post_ts IS NOT NULL AND len(urls) > 0
