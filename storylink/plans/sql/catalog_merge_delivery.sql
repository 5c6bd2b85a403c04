-- uses: known_events, mentions, latest_file_events, file_mentions
WITH all_events AS (
    SELECT * FROM latest_file_events
    UNION ALL BY NAME
    SELECT * FROM known_events ANTI JOIN latest_file_events USING (event_id)
), reported AS (
    SELECT event_id,
        count(*) AS n_reports,
        max(date_sub('minute', event_ts, mention_ts)) AS coverage_minutes,
        coalesce(string_agg(DISTINCT source_name, chr(9) ORDER BY source_name), '') AS source_names,
        coalesce(string_agg(mention_url, chr(9) ORDER BY mention_url), '') AS mention_urls
    FROM (SELECT * FROM mentions UNION ALL BY NAME SELECT * FROM file_mentions)
    GROUP BY event_id
)
SELECT event_id, event_date, day(event_date)::INTEGER AS day, keywords, n_mentions, n_articles, url,
    n_reports, coverage_minutes, source_names, mention_urls,
    CASE WHEN event_id NOT IN (SELECT event_id FROM known_events) THEN 'inserted'
         WHEN file_name IS NOT NULL OR event_id IN (SELECT event_id FROM file_mentions)
             THEN 'updated'
         ELSE 'kept' END AS change_kind
FROM all_events LEFT JOIN reported USING (event_id)
