-- Days to ship and late lines per country and month.
SELECT country, order_month, len(waits) AS line_count, late_lines, list_avg(waits) AS mean_days,
    waits[(len(waits) * 50 + 99) // 100] AS median_days, waits[(len(waits) * 95 + 99) // 100] AS p95_days
FROM (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month,
        count(*) FILTER (shipping_date > due_date) AS late_lines,
        list_sort(list((shipping_date - order_date)::INTEGER)) AS waits
    FROM ${gold_layer_build} WHERE order_date <= shipping_date AND order_date <= due_date GROUP BY ALL
)
