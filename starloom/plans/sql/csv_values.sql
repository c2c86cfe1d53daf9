-- Each data line's fields read as every type that a feed uses; null where they do not parse.
SELECT *,
    [TRY_CAST(regexp_extract(t, '^[+-]?[0-9]+$') AS BIGINT) FOR t IN texts] AS ids,
    [TRY_CAST(regexp_extract(t, '^[+-]?[0-9]+$') AS INTEGER) FOR t IN texts] AS integers,
    [TRY_CAST(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) FOR t IN texts] AS dates
FROM ${csv_fields}
