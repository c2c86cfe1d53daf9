-- The open and the overdue lines on each day, found by listing every day on which a line is open.
WITH open_days AS (
    SELECT sls_sales, sls_due_dt, unnest(range(
        greatest(sls_order_dt, DATE '2021-01-01'), least(sls_ship_dt, DATE '2025-01-01'), INTERVAL 1 DAY
    ))::DATE AS open_day
    FROM ${silver_sales} WHERE sls_order_dt IS NOT NULL
)
SELECT calendar_day, count(open_day) AS open_lines, coalesce(sum(sls_sales), 0)::BIGINT AS open_amount,
    count(*) FILTER (sls_due_dt < open_day) AS overdue_lines
FROM (SELECT unnest(range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS calendar_day)
LEFT JOIN open_days ON open_day = calendar_day
GROUP BY ALL
