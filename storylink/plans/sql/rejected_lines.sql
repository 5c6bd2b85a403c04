SELECT file_name,
    CASE WHEN len(string_split(raw_line, chr(9))) <> width THEN 'bad_width'
         WHEN NOT regexp_full_match(split_part(raw_line, chr(9), 1), '-?[0-9]{1,18}') THEN 'bad_id'
    END AS reason,
    raw_line
FROM (
    SELECT 61 AS width, * FROM event_lines WHERE ends_with(file_name, '.export.csv')
    UNION ALL
    SELECT 16, * FROM mention_lines WHERE ends_with(file_name, '.mentions.csv')
)
WHERE raw_line <> '' AND reason IS NOT NULL
