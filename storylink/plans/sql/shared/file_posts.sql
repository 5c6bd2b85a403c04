SELECT file_name,
    CASE WHEN regexp_full_match(post ->> '$.created_at',
        '[A-Z][a-z]{2} [A-Z][a-z]{2} \d\d [0-9:]{8} [+-]\d{4} \d{4}')
         THEN try_strptime((post ->> '$.created_at')[5:],
             '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' END AS post_ts,
    CASE WHEN json_type(post, '$.entities.urls') = 'ARRAY'
         THEN [CASE WHEN json_type(entry, '$.expanded_url') = 'VARCHAR'
             THEN entry ->> '$.expanded_url' END
               FOR entry IN json_extract(post, '$.entities.urls[*]')] END AS urls,
    len(urls)::INTEGER AS n_links,
    array_to_string([coalesce(entry, '') FOR entry IN urls], chr(9)) AS links,
    CASE WHEN json_type(post, '$.full_text') = 'VARCHAR' THEN post ->> '$.full_text' END AS text,
    line_no
FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS post FROM post_lines)
WHERE trim(raw_line, ' ' || chr(9)) <> ''
