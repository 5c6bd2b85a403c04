SELECT url, event_date, min(event_id) AS event_id, count(DISTINCT event_id) AS n_events
FROM news_events
WHERE url IS NOT NULL AND event_date IS NOT NULL
GROUP BY url, event_date
