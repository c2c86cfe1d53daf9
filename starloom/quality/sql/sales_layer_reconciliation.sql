-- Lines and revenue per order month in each layer.
SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (layer = 'bronze') AS bronze_lines,
    coalesce(sum(amount) FILTER (layer = 'bronze'), 0)::BIGINT AS bronze_amount,
    count(*) FILTER (layer = 'silver') AS silver_lines,
    coalesce(sum(amount) FILTER (layer = 'silver'), 0)::BIGINT AS silver_amount,
    count(*) FILTER (layer = 'gold') AS gold_lines,
    coalesce(sum(amount) FILTER (layer = 'gold'), 0)::BIGINT AS gold_amount,
    count(*) FILTER (layer = 'orphan') AS orphan_lines,
    coalesce(sum(amount) FILTER (layer = 'orphan'), 0)::BIGINT AS orphan_amount
FROM (
    SELECT 'bronze' AS layer, order_date, sls_sales AS amount FROM ${repaired_sales}
    UNION ALL SELECT 'silver', sls_order_dt, sls_sales FROM ${silver_sales}
    UNION ALL SELECT 'gold', order_date, sales_amount FROM ${gold_fact_sales}
    UNION ALL SELECT 'orphan', order_date, sales_amount FROM ${dq_fact_orphans}
)
GROUP BY ALL
