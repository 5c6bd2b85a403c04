-- uses: file_posts, latest_file_events, file_mentions
WITH matched AS (
    SELECT post_ts, text, event_id, event_date, keywords, n_mentions, n_articles, url
    FROM file_posts JOIN latest_file_events
        ON url = urls[1] AND post_ts::DATE - event_date BETWEEN 0 AND 7
    QUALIFY row_number()
        OVER (PARTITION BY file_posts.file_name, line_no ORDER BY event_date DESC, event_id) = 1
), reported AS (
    SELECT event_id,
        count(*) AS n_reports,
        max(date_sub('minute', event_ts, mention_ts)) AS coverage_minutes,
        coalesce(string_agg(DISTINCT source_name, chr(9) ORDER BY source_name), '') AS source_names,
        coalesce(string_agg(mention_url, chr(9) ORDER BY mention_url), '') AS mention_urls
    FROM file_mentions
    GROUP BY event_id
)
SELECT post_ts, text, event_id, day(event_date)::INTEGER AS day, keywords, n_mentions, n_articles,
    url,
    n_reports, coverage_minutes, source_names, mention_urls
FROM matched LEFT JOIN reported USING (event_id)
