-- The sales values that cleansing changed, by column and cause.
WITH kept AS (SELECT * FROM ${repaired_sales} WHERE sls_ord_num IS NOT NULL),
    days AS (
        SELECT 'sls_order_dt' AS column_name, sls_order_dt AS given, order_date AS clean FROM kept
        UNION ALL SELECT 'sls_ship_dt', sls_ship_dt, shipping_date FROM kept
        UNION ALL SELECT 'sls_due_dt', sls_due_dt, due_date FROM kept
    ),
    money AS (
        SELECT 'sls_sales' AS column_name, sls_sales AS given, amount AS clean,
            coalesce(amount, 0)::BIGINT - coalesce(sls_sales, 0) AS gain
        FROM kept
        UNION ALL SELECT 'sls_price', sls_price, price, NULL FROM kept
    )
SELECT column_name,
    CASE WHEN given = 0 THEN 'zero' WHEN given BETWEEN 10000000 AND 99999999 THEN 'impossible_day' ELSE 'wrong_form' END
        AS cause,
    count(*) AS changed_count, count(*) AS now_null_count, NULL::BIGINT AS amount_change
FROM days WHERE given IS NOT NULL AND clean IS NULL GROUP BY ALL
UNION ALL
SELECT column_name,
    CASE
        WHEN given IS NULL THEN 'missing' WHEN given = 0 THEN 'zero' WHEN given < 0 THEN 'negative' ELSE 'mismatch'
    END,
    count(*), count(*) - count(clean), sum(gain)::BIGINT
FROM money WHERE given IS DISTINCT FROM clean GROUP BY ALL
