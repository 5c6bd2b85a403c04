-- uses: matches
SELECT event_date, count(*) AS n_posts, count(*) FILTER (delay < 0) AS n_ahead,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM (SELECT event_date, date_sub('second', slice_ts, post_ts) AS delay FROM matches)
GROUP BY event_date
