-- uses: requests, known_events
SELECT lookup_id, event_id, url, keywords
FROM requests JOIN known_events USING (url)
WHERE event_date BETWEEN date_from AND date_to
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY event_date DESC, event_id) = 1
