-- Lines, buyers and revenue per country and category.
SELECT country, category, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM ${gold_layer_build} GROUP BY ALL
