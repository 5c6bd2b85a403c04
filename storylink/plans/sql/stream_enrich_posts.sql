-- uses: message_matches, serving
SELECT post_ts, links, text, serving.* EXCLUDE (event_date)
FROM message_matches JOIN serving ON serving.event_id = message_matches.event_id
