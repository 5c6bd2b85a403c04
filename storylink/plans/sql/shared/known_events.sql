SELECT DISTINCT * REPLACE (slice_ts AT TIME ZONE 'UTC' AS slice_ts),
    concat_ws(',', actor1, actor2) AS keywords
FROM news_events
