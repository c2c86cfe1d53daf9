"""Test that ``wide_sales`` broadcasts the hot keys of a large product dimension and preserves all fact rows."""

from __future__ import annotations

from starloom.operators.lookup import estimated_bytes
from starloom.plans import gold
from starloom.sources.scratch import materialise
from tests.support import to_multiset, configured, get_query_plan


def table(spark, num_rows, columns, **key_exprs):
    column_exprs = {name: f"md5(concat(id, '{name}'))" for name in columns} | key_exprs
    ids_df = spark.range(num_rows, numPartitions=2)
    return materialise(
        ids_df.selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    )


def test_product_join_broadcasts_hot_keys_and_shuffles_only_remaining_rows(spark):
    customers_df = table(spark, 2000, gold.CUSTOMER_COLUMNS, customer_key="id")
    products_df = table(spark, 2000, gold.PRODUCT_COLUMNS, product_key="id")
    key_exprs = {
        "product_key": "nullif(if(id % 3 = 0, id, id % 10), 1)",
        "customer_key": "nullif(id div 2, 5)",
    }
    fact_df = table(spark, 4500, gold.FACT_COLUMNS, **key_exprs)
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(estimated_bytes(products_df) // 3)
    }

    with configured(
        spark, broadcast_conf | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        wide_df = gold.wide_sales(
            dict(zip(gold.GOLD_TABLES, (customers_df, products_df, fact_df))).get
        )
        product_joins = [
            line
            for line in get_query_plan(wide_df).splitlines()
            if "Join [product_key" in line and "LeftOuter" in line
        ]
        expected_df = fact_df.join(customers_df, "customer_key", "left").join(
            products_df, "product_key", "left"
        )

        assert ["Broadcast" in join for join in product_joins] == [True, False]
        assert (
            get_query_plan(wide_df.filter("order_number = 'A'")).count(
                "EqualTo(order_number,A)"
            )
            == 2
        )
        assert to_multiset(wide_df) == to_multiset(expected_df.select(wide_df.columns))
