-- uses: known_events, mentions
WITH units(batch_unit, n_characters)
    AS (VALUES ('year', 4), ('month', 7), ('day', 10), ('slice', 16)),
per_event AS (
    SELECT batch_unit, event_id, count(*) AS n,
        count(*) FILTER (left(time_bucket(INTERVAL 15 MINUTE, m.slice_ts)::VARCHAR, n_characters)
                      <> left(time_bucket(INTERVAL 15 MINUTE, e.slice_ts)::VARCHAR, n_characters))
                          AS lost
    FROM mentions m JOIN known_events e USING (event_id), units
    GROUP BY batch_unit, event_id
)
SELECT batch_unit, coalesce(sum(n), 0)::BIGINT AS n_reports,
    coalesce(sum(lost), 0)::BIGINT AS n_lost,
    count(*) FILTER (lost > 0) AS n_events_cut, count(*) FILTER (lost = n) AS n_events_emptied
FROM units LEFT JOIN per_event USING (batch_unit)
GROUP BY batch_unit
