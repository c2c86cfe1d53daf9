-- All pairs with a birthdate in common and names at most two edits apart. DuckDB counts edits in bytes, so
-- the characters of each pair are first mapped to single bytes.
WITH people AS (SELECT cst_id, bdate, string_split(first_name || ' ' || last_name, '') AS name FROM ${personal_details})
SELECT DISTINCT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b,
    levenshtein(
        array_to_string([chr(list_position(list_distinct(a.name || b.name), letter)) FOR letter IN a.name], ''),
        array_to_string([chr(list_position(list_distinct(a.name || b.name), letter)) FOR letter IN b.name], '')
    )::INTEGER AS edit_distance
FROM people AS a JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
WHERE edit_distance <= 2
