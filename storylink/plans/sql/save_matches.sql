-- uses: result_messages
SELECT msg_partition, msg_offset, post_ts, links, text, event_id, day, keywords,
    n_mentions, n_articles, url, n_reports, coverage_minutes, source_names, mention_urls
FROM result_messages
WHERE is_readable
