-- The data lines of the archived files, each split into its fields. An empty field is null.
SELECT *, [
    nullif(CASE WHEN regexp_full_match(field, '"(?:[^"\\]|\\.)*"')
                THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '')
    FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
] AS texts
FROM feed_lines
WHERE line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]')
