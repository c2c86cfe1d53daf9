-- The data lines that do not fit their feed's schema.
SELECT line_id, feed, file_name, line_no, line_text,
    CASE sign(len(texts) - len(names)) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_value' END
        AS reason,
    bad_columns
FROM (
    SELECT *, coalesce(array_to_string([
        names[i] FOR i IN generate_series(1, len(names))
        IF texts[i] IS NOT NULL AND CASE kinds[i]
            WHEN 'B' THEN ids[i] IS NULL WHEN 'I' THEN integers[i] IS NULL WHEN 'D' THEN dates[i] IS NULL
        END
    ], ','), '') AS bad_columns
    FROM ${csv_values} JOIN ${feed_layouts} USING (feed)
)
WHERE len(texts) <> len(names) OR bad_columns <> ''
