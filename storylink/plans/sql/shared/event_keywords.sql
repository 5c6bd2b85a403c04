-- uses: known_events
SELECT DISTINCT event_id, event_date, keyword
FROM (SELECT event_id, event_date, unnest([actor1, actor2]) AS keyword FROM known_events)
WHERE keyword IS NOT NULL
