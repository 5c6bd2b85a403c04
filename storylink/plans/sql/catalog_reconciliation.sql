-- uses: known_events, report_counts
SELECT event_id,
    CASE WHEN slice_ts IS NULL THEN 'unknown_event'
         WHEN n_reports IS NULL THEN 'no_mentions'
         WHEN n_outlets < n_sources THEN 'fewer_outlets' END AS finding,
    n_sources, coalesce(n_outlets, 0) AS n_outlets, coalesce(n_reports, 0) AS n_reports
FROM known_events FULL JOIN report_counts USING (event_id)
WHERE finding IS NOT NULL
