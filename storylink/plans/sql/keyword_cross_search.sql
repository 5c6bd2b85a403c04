-- uses: posts, event_keywords
WITH phrases AS (
    SELECT DISTINCT keyword,
        ' ' || lower(array_to_string(regexp_extract_all(keyword, '[\p{L}\p{N}]+'), ' '))
            || ' ' AS phrase
    FROM event_keywords
), texts AS (
    SELECT post_id, post_ts,
        ' ' || lower(array_to_string(regexp_extract_all(full_text, '[\p{L}\p{N}]+'), ' '))
            || ' ' AS words
    FROM posts
), named AS MATERIALIZED (
    SELECT post_id, post_ts, keyword
    FROM texts JOIN phrases ON contains(words, phrase) AND trim(phrase) <> ''
)
SELECT post_id, keyword, count(*) AS n_events,
    first(event_id ORDER BY event_date DESC, event_id) AS event_id
FROM named JOIN event_keywords USING (keyword)
WHERE post_ts::DATE - event_date BETWEEN 0 AND 7
GROUP BY post_id, keyword
