-- The true number of buyers per day, month and year.
SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS line_count,
    count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM ${dated_purchases}) GROUP BY ALL
