WITH reported AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS size
    FROM (SELECT DISTINCT source_name, event_id FROM news_mentions WHERE source_name IS NOT NULL)
), pairs AS (
    SELECT a.source_name, b.source_name AS partner_name, count(*) AS n_shared,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM reported a JOIN reported b ON a.event_id = b.event_id AND a.source_name <> b.source_name
    GROUP BY a.source_name, b.source_name, a.size, b.size
)
SELECT source_name,
    row_number() OVER (PARTITION BY source_name ORDER BY jaccard DESC, partner_name)::INTEGER
        AS rank_no,
    partner_name, n_shared, jaccard
FROM pairs
QUALIFY rank_no <= 5
