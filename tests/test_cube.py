"""Tests that the sales cube counts distinct orders and scales its partition count with data volume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    grouping_id,
    spark_partition_id,
    year,
)

from starloom.operators.gathering import (
    ROWS_PER_TASK_SETTING,
    repartition_by_keys,
    repartition_with_salt,
)
from starloom.reports.sales import CUBE_COLUMNS, cube
from tests.support import to_multiset, configured, get_query_plan


def generate_sales_lines(spark, hot_thirds):
    return spark.range(6000, numPartitions=16).selectExpr(
        f"if(id % 3 < {hot_thirds}, 'bulk', string(id div 2)) AS order_number",
        "date_add(DATE '2022-01-01', int(nullif(id % 700, 0))) AS order_date",
        "string(nullif(id % 5, 0)) AS country",
        "string(nullif(id div 4 % 7, 0)) AS category",
        "int(id % 4) AS quantity",
        "int(id % 11 - 2) AS sales_amount",
    )


@pytest.mark.parametrize("hot_thirds", [0, 2])
def test_counts_distinct_orders_with_one_shuffle_on_order_number(spark, hot_thirds):
    sales_df = generate_sales_lines(spark, hot_thirds)
    aggregations = (
        count("*"),
        count_distinct("order_number"),
        F.sum("quantity"),
        F.sum("sales_amount"),
    )
    expected_df = (
        sales_df.withColumn("order_year", year("order_date"))
        .cube(*CUBE_COLUMNS)
        .agg(grouping_id(), *aggregations)
    )
    result_df = cube(sales_df)

    assert get_query_plan(result_df).count("hashpartitioning(order_number") == 1
    assert to_multiset(
        result_df.select(*CUBE_COLUMNS, *result_df.drop(*CUBE_COLUMNS).columns)
    ) == to_multiset(expected_df)


def test_salting_spreads_hot_key_across_partitions(spark):
    with configured(spark, {ROWS_PER_TASK_SETTING: "300"}):
        hot_key_df = repartition_with_salt(
            generate_sales_lines(spark, 2), "order_number"
        ).filter("order_number = 'bulk'")
    assert len(to_multiset(hot_key_df.select(spark_partition_id()))) > 4


def test_partition_count_scales_with_row_count(spark):
    assert ", 5000)" in get_query_plan(
        repartition_by_keys(spark.range(9), ["id"], 5 * 10**9)
    )
