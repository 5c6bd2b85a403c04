-- uses: posts, known_events
WITH parts AS (
    SELECT raw, regexp_extract(trim(raw, ' '),
        '(?s)^(?:[hH][tT][tT][pP][sS]?://)?([^/?#]*)([^?#]*)\??([^#]*)',
                               ['host', 'path', 'query']) AS part
    FROM (SELECT first_link AS raw FROM posts UNION SELECT url FROM known_events)
), spellings AS (
    SELECT raw,
        regexp_replace(translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '^www\.', '')
        || rtrim(part.path, '/')
        || coalesce('?' || nullif(array_to_string(
            [piece FOR piece IN string_split(part.query, '&') IF piece <> ''
                AND NOT starts_with(piece, 'utm_')],
            '&'), ''), '') AS normal_url
    FROM parts
)
SELECT post_id, normal_url, event_id, first_link = url AS is_exact
FROM (SELECT * FROM posts JOIN spellings ON raw = first_link)
JOIN (SELECT * FROM known_events JOIN spellings ON raw = url) USING (normal_url)
WHERE normal_url <> '' AND post_ts::DATE - event_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY event_date DESC, event_id) = 1
