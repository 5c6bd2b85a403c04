-- uses: result_messages
SELECT msg_partition, msg_offset, event_id, post_ts, text, keywords, n_mentions, n_reports,
    coalesce(coverage_minutes, 0) / 1440 AS coverage_days,
    CASE WHEN coverage_days >= 1 THEN 'days' ELSE 'less than one day' END AS coverage_label,
    CASE WHEN mention_urls = ''
        THEN 0 ELSE len(string_split(mention_urls, chr(9))) END::INTEGER AS n_urls,
    mention_urls
FROM result_messages
WHERE is_readable
