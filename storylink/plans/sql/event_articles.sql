-- uses: mentions
SELECT event_id, mention_url, count(*) AS n_reports,
    min(mention_ts) AS first_report_ts, max(mention_ts) AS last_report_ts
FROM mentions
WHERE mention_url IS NOT NULL
GROUP BY event_id, mention_url
