-- How each file's header compares with its feed's columns.
SELECT feed, file_name, len(found)::INTEGER AS field_count,
    CASE
        WHEN len(found) <> len(names) THEN 'wrong_count'
        WHEN found = names THEN 'ok'
        WHEN list_sort(found) = list_sort(names) THEN 'reordered'
        ELSE 'renamed'
    END AS status,
    (SELECT count(*) FROM ${csv_fields} AS line WHERE line.file_name = header.file_name) AS data_lines
FROM (
    SELECT *, [trim(name, ' ') FOR name IN string_split(lower(line_text), ',')] AS found
    FROM feed_lines WHERE line_no = 1
) AS header
JOIN ${feed_layouts} USING (feed)
