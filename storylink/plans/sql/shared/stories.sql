-- uses: known_events
WITH RECURSIVE articles AS (
    SELECT event_id, url FROM known_events WHERE url <> ''
    UNION
    SELECT event_id, mention_url FROM news_mentions SEMI JOIN known_events USING (event_id)
    WHERE mention_url <> ''
), neighbours AS (
    SELECT DISTINCT a.event_id AS here, b.event_id AS there
    FROM articles a JOIN articles b USING (url)
), reachable(event_id, other_id) AS (
    SELECT event_id, event_id FROM known_events
    UNION
    SELECT event_id, there FROM reachable JOIN neighbours ON here = other_id
)
SELECT event_id, min(other_id) AS story_id, count(*) AS story_size FROM reachable GROUP BY event_id
