SELECT msg_partition, msg_offset, msg_key, msg_value, msg_time AT TIME ZONE 'UTC' AS msg_time,
    slots IS NOT NULL AS is_readable,
    CASE WHEN regexp_full_match(slots ->> '$[0]', '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(slots ->> '$[0]', '%Y%m%d %H:%M:%S') END AS post_ts,
    CASE WHEN json_type(slots, '$[1]') = 'ARRAY'
         THEN [CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END
               FOR entry IN json_extract(slots, '$[1][*]')] END AS urls,
    urls[1] AS first_link,
    array_to_string([coalesce(entry, '') FOR entry IN urls], chr(9)) AS links,
    CASE WHEN json_type(slots, '$[2]') = 'VARCHAR' THEN slots ->> '$[2]' END AS text
FROM (
    SELECT *, CASE WHEN NOT json_valid(msg_value) THEN NULL
                   WHEN json_array_length(msg_value) = 3 THEN msg_value::JSON END AS slots
    FROM post_topic
)
