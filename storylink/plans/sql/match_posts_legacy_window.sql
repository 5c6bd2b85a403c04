-- uses: posts, known_events
SELECT post_id, greatest(day(post_ts) - 7, 0)::INTEGER AS day_from, day(post_ts)::INTEGER AS day_to,
    event_id, event_date
FROM posts JOIN known_events ON url = first_link
WHERE strftime(event_date, '%Y%m') = '201508' AND day(event_date) BETWEEN day_from AND day_to
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY event_date DESC, event_id) = 1
