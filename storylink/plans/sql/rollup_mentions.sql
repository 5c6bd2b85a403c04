-- uses: mentions, coverage
WITH lags AS (
    SELECT event_id, max(date_sub('day', event_ts, mention_ts)) AS max_lag_days,
        max(strftime(mention_ts, '%Y%m%d%H%M%S')::BIGINT
            - strftime(event_ts, '%Y%m%d%H%M%S')::BIGINT)
            // 86400 AS max_lag_legacy
    FROM mentions
    GROUP BY event_id
)
SELECT event_id, n_reports, source_names, mention_urls, coverage_minutes, max_lag_days,
    max_lag_legacy
FROM coverage JOIN lags USING (event_id)
