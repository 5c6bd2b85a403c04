-- uses: file_events, file_mentions
WITH latest AS (
    SELECT file_name[:6] AS period, *
    FROM file_events
    QUALIFY row_number()
        OVER (PARTITION BY period, event_id ORDER BY file_name DESC, raw_line DESC) = 1
), reported AS (
    SELECT file_name[:6] AS period, event_id, count(*) AS n_reports,
        coalesce(string_agg(mention_url, chr(9) ORDER BY mention_url), '') AS mention_urls,
        max(date_sub('day', event_ts, mention_ts)) AS max_lag_days
    FROM file_mentions
    GROUP BY period, event_id
)
SELECT period, event_id, event_date, n_mentions, n_sources, n_articles, url, keywords,
    n_reports, mention_urls, max_lag_days
FROM latest LEFT JOIN reported USING (period, event_id)
