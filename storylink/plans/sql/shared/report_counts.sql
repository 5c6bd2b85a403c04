SELECT event_id, count(*) AS n_reports, count(DISTINCT source_name) AS n_outlets
FROM news_mentions
GROUP BY event_id
