SELECT msg_partition, msg_offset, msg_value, msg_time AT TIME ZONE 'UTC' AS msg_time,
    slots IS NOT NULL AS is_readable,
    CASE WHEN regexp_full_match(slots ->> '$[0]', '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(slots ->> '$[0]', '%Y%m%d %H:%M:%S') END AS post_ts,
    CASE WHEN json_type(slots, '$[1]') = 'ARRAY'
         THEN [CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END
               FOR entry IN json_extract(slots, '$[1][*]')] END AS urls,
    urls[1] AS first_link,
    array_to_string([coalesce(entry, '') FOR entry IN urls], chr(9)) AS links,
    CASE WHEN json_type(slots, '$[2]') = 'VARCHAR' THEN slots ->> '$[2]' END AS text,
    CASE WHEN regexp_full_match(slots ->> '$[3]', '-?[0-9]{1,18}')
        THEN (slots ->> '$[3]')::BIGINT END AS event_id,
    CASE WHEN regexp_full_match(slots ->> '$[4]', '-?[0-9]{1,18}')
        THEN (slots ->> '$[4]')::BIGINT END AS day,
    CASE WHEN json_type(slots, '$[5]') = 'VARCHAR' THEN slots ->> '$[5]' END AS keywords,
    CASE WHEN regexp_full_match(slots ->> '$[6]', '-?[0-9]{1,18}')
        THEN (slots ->> '$[6]')::BIGINT END AS n_mentions,
    CASE WHEN regexp_full_match(slots ->> '$[7]', '-?[0-9]{1,18}')
        THEN (slots ->> '$[7]')::BIGINT END AS n_articles,
    CASE WHEN json_type(slots, '$[8]') = 'VARCHAR' THEN slots ->> '$[8]' END AS url,
    CASE WHEN regexp_full_match(slots ->> '$[9]', '-?[0-9]{1,18}')
        THEN (slots ->> '$[9]')::BIGINT END AS n_reports,
    CASE WHEN regexp_full_match(slots ->> '$[10]', '-?[0-9]{1,18}')
        THEN (slots ->> '$[10]')::BIGINT END AS coverage_minutes,
    CASE WHEN json_type(slots, '$[11]') = 'VARCHAR' THEN slots ->> '$[11]' END AS source_names,
    CASE WHEN json_type(slots, '$[12]') = 'VARCHAR' THEN slots ->> '$[12]' END AS mention_urls
FROM (
    SELECT *, CASE WHEN NOT json_valid(msg_value) THEN NULL
                   WHEN json_array_length(msg_value) = 13 THEN msg_value::JSON END AS slots
    FROM result_topic
)
