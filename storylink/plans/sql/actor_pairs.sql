-- uses: known_events, report_counts
SELECT least(actor1, actor2) AS actor_a, greatest(actor1, actor2) AS actor_b, count(*) AS n_events,
    coalesce(sum(n_reports), 0)::BIGINT AS n_reports, min(event_date) AS first_date,
        max(event_date) AS last_date
FROM known_events LEFT JOIN report_counts USING (event_id)
WHERE actor1 <> actor2
GROUP BY actor_a, actor_b
