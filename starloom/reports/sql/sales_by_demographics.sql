-- Sales by the buyer's age, gender and marital status and by product line.
SELECT
    CASE WHEN birthdate BETWEEN DATE '1924-01-01' AND order_date
        THEN (strftime(order_date, '%Y%m%d')::INTEGER - strftime(birthdate, '%Y%m%d')::INTEGER) // 100000 * 10
    END AS age_decade,
    gender, marital_status, product_line, count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM ${gold_layer_build} WHERE customer_key IS NOT NULL GROUP BY ALL
