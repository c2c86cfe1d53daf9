"""Tests that product totals count distinct orders and customers without buffering them per input partition."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from starloom.reports.products import product_totals
from tests.support import to_multiset, get_query_plan


def test_distinct_counts_are_exact_and_skip_map_side_aggregation(spark):
    fact_df = spark.range(3000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 1, nullif(id % 7, 0)) AS product_key",
        "string(id % 400) AS order_number",
        "nullif(id % 90, 0) AS customer_key",
        "int(nullif(id % 5, 0)) AS quantity",
        "int(nullif(id % 11, 0) - 3) AS sales_amount",
    )
    distinct_counts = count_distinct("order_number"), count_distinct("customer_key")
    expected_df = fact_df.groupBy("product_key").agg(
        *distinct_counts, F.sum("quantity"), F.sum("sales_amount")
    )
    totals_df = product_totals(fact_df, 3000)
    plan = get_query_plan(totals_df)

    assert to_multiset(
        totals_df.drop("costed_quantity", "costed_amount")
    ) == to_multiset(expected_df)
    assert (
        plan.count("Exchange") == 2
        and "Aggregate" not in plan.rpartition("Exchange")[2]
    )
