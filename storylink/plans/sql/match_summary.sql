-- uses: message_matches
SELECT post_ts, first_link, text, keywords, event_id FROM message_matches
