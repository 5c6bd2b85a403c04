-- uses: file_events
SELECT * EXCLUDE (raw_line, keywords) FROM file_events
