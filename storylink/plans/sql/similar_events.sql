WITH articles AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS size
    FROM (SELECT DISTINCT event_id, mention_url FROM news_mentions WHERE mention_url IS NOT NULL)
    QUALIFY size >= 3
)
SELECT a.event_id AS event_a, b.event_id AS event_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM articles a JOIN articles b ON a.mention_url = b.mention_url AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
