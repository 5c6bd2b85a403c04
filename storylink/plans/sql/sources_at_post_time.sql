-- uses: matches, mentions
SELECT post_id, post_ts, matches.event_id, count(mention_ts) AS n_reports,
    count(DISTINCT source_name) AS n_outlets, max(mention_ts) AS last_report_ts
FROM matches LEFT JOIN mentions ON mentions.event_id = matches.event_id AND mention_ts <= post_ts
GROUP BY ALL
