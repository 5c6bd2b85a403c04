-- uses: known_events, file_events
WITH versions AS (
    SELECT * FROM file_events
    QUALIFY row_number() OVER (PARTITION BY event_id, file_name ORDER BY raw_line DESC) = 1
    UNION ALL BY NAME
    SELECT *, '' AS file_name FROM known_events
)
SELECT later.event_id, later.file_name, earlier.file_name AS previous_file,
    concat_ws(',',
        CASE WHEN later.event_date IS DISTINCT FROM earlier.event_date THEN 'event_date' END,
        CASE WHEN later.actor1 IS DISTINCT FROM earlier.actor1 THEN 'actor1' END,
        CASE WHEN later.actor2 IS DISTINCT FROM earlier.actor2 THEN 'actor2' END,
        CASE WHEN later.n_mentions IS DISTINCT FROM earlier.n_mentions THEN 'n_mentions' END,
        CASE WHEN later.n_sources IS DISTINCT FROM earlier.n_sources THEN 'n_sources' END,
        CASE WHEN later.n_articles IS DISTINCT FROM earlier.n_articles THEN 'n_articles' END,
        CASE WHEN later.url IS DISTINCT FROM earlier.url THEN 'url' END) AS changed
FROM versions later
ASOF JOIN versions earlier
    ON later.event_id = earlier.event_id AND later.file_name > earlier.file_name
