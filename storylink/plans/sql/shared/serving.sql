-- uses: known_events, coverage
SELECT event_id, event_date, day(event_date)::INTEGER AS day, keywords, n_mentions, n_articles, url,
    n_reports, coverage_minutes, source_names, mention_urls
FROM known_events LEFT JOIN coverage USING (event_id)
