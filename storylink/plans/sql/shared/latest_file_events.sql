-- uses: file_events
SELECT *
FROM file_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, raw_line DESC) = 1
