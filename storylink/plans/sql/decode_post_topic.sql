-- uses: post_messages
SELECT msg_partition, msg_offset, msg_key, is_readable, post_ts, len(urls)::INTEGER AS n_links,
    links, text
FROM post_messages
