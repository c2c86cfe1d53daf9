-- The maintenance flags in silver.
SELECT DISTINCT maintenance FROM ${silver_categories} ORDER BY ALL NULLS FIRST
