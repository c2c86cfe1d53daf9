-- The countries in silver.
SELECT DISTINCT cntry FROM ${silver_locations} ORDER BY ALL NULLS FIRST
