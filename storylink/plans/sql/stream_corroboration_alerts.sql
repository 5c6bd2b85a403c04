-- uses: mentions
SELECT event_id, min(joined) AS first_ts, list(joined ORDER BY joined)[5] AS alert_ts
FROM (
    SELECT event_id, min(slice_ts) AS joined FROM mentions
    WHERE source_name IS NOT NULL GROUP BY event_id, source_name
)
GROUP BY event_id
HAVING count(*) >= 5
