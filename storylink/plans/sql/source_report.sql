-- uses: result_messages
WITH pieces AS (
    SELECT *, unnest(sources) AS source_url, generate_subscripts(sources, 1) AS place
    FROM (SELECT *, coalesce(string_split(nullif(mention_urls, ''), chr(9)), [NULL]) AS sources
          FROM result_messages WHERE is_readable)
)
SELECT msg_partition, msg_offset, CASE WHEN source_url IS NULL
    THEN 0 ELSE place END::INTEGER AS url_no,
    source_url, post_ts, first_link, text, event_id, keywords, n_mentions, n_articles, n_reports,
    coverage_minutes, source_names
FROM pieces
