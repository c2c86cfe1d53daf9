-- Defects of the delivered sales lines per hour of arrival.
WITH crm_sales_details AS (SELECT *, sls_ord_num IS NOT NULL AS kept FROM crm_sales_delta)
SELECT to_timestamp(floor(epoch(ingestion_timestamp) / 3600) * 3600) AS hour_start, count(*) AS line_count,
    count(*) FILTER (NOT kept) AS dropped_lines,
    count(*) FILTER (kept AND order_date IS NULL) AS undated_lines,
    count(*) FILTER (kept AND amount IS DISTINCT FROM sls_sales) AS repaired_amounts,
    count(*) FILTER (kept AND bad_dates) AS bad_dates,
    count(*) FILTER (kept AND bad_amounts) AS bad_amounts
FROM ${judged_sales} GROUP BY ALL
