"""Test that duplicate sales lines are counted after the shuffle, even when an order spans multiple tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from starloom.quality.audits import find_duplicate_lines
from starloom.sources.feeds import Feed
from tests.support import to_multiset, get_query_plan


@pytest.mark.parametrize(
    "order", ["string(line)", "if(line % 4 = 0, string(line), 'bulk')"]
)
def test_counts_duplicates_across_partitions(spark, order):
    line_ids_df = spark.range(4000, numPartitions=8).select(
        (col("id") % 3000).alias("line")
    )
    other_column_exprs = (
        f"nullif(line, 7) AS {name}" for name in Feed.SALES.columns[1:]
    )
    sales_df = line_ids_df.selectExpr(f"{order} AS sls_ord_num", *other_column_exprs)
    duplicates_df = find_duplicate_lines(sales_df)

    assert "Aggregate" not in get_query_plan(duplicates_df).rpartition("Exchange")[2]
    assert to_multiset(duplicates_df.drop("surplus_amount")) == to_multiset(
        sales_df.groupBy(sales_df.columns).count().filter("count > 1")
    )
