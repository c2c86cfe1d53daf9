-- The ERP's genders in silver.
SELECT DISTINCT gen FROM ${silver_demographics} ORDER BY ALL NULLS FIRST
