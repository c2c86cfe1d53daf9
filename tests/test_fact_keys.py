"""Tests that surrogate key lookups on large dimensions limit fact table shuffles and match plain join results."""

from __future__ import annotations

import re

import pytest

from starloom.operators.lookup import estimated_bytes
from starloom.operators.packing import MAX_BLOCK_ROWS, pack_numbers
from starloom.plans import gold
from starloom.plans.silver import cleanse_sales
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from tests.support import (
    to_multiset,
    configured,
    create_dataframe,
    get_query_plan,
    make_sales_row,
)

EDGE_CASE_IDS = [-(2**63), -129, -128, -1, -1, 0, 127, 127, 127, 128, 2**63 - 1]


def create_materialised_df(spark, schema, rows):
    return materialise(create_dataframe(spark, schema, rows).coalesce(1))


def create_customer_dimension(spark, customer_ids):
    return create_materialised_df(
        spark, "customer_key long, customer_id long", enumerate(customer_ids, 1)
    )


@pytest.mark.parametrize(
    ("id_step", "product_count", "shuffled_by"),
    [(2, 5, []), (2, 20_000, ["sls_prd_key"]), (1000, 5, ["sls_cust_id"])],
    ids=["many customers", "many products too", "ids far apart"],
)
def test_sales_are_shuffled_only_for_lookups_that_cannot_be_broadcast(
    spark, id_step, product_count, shuffled_by
):
    customers_df = create_customer_dimension(
        spark, sorted([*EDGE_CASE_IDS, *range(0, 20_000 * id_step, id_step)])
    )
    product_numbers = ["P1", *(f"P{i}" for i in range(product_count))]
    products_df = create_materialised_df(
        spark, "product_key long, product_number string", enumerate(product_numbers, 1)
    )
    customer_ids = [*EDGE_CASE_IDS, None, 10**12, *range(600)]
    sales_rows = [
        make_sales_row("A", [f"P{i}", "P1", None][i % 3], customer_id)
        for i, customer_id in enumerate(customer_ids)
    ] * 2
    sales_df = cleanse_sales(
        create_materialised_df(spark, Feed.SALES.schema, sales_rows)
    )
    expected_df = sales_df.join(
        customers_df, sales_df.sls_cust_id == customers_df.customer_id, "left"
    )
    expected_df = expected_df.join(
        products_df, sales_df.sls_prd_key == products_df.product_number, "left"
    )

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimated_bytes(customers_df) // 8
            )
        },
    ):
        fact_df = gold.fact_sales(sales_df, customers_df, products_df)
        assert (
            re.findall(
                r"(?:SortMerge|ShuffledHash)Join \[(\w+)", get_query_plan(fact_df)
            )
            == shuffled_by
        )
        assert re.search(
            r"BroadcastHashJoin \[sls_prd_key.*LeftOuter", get_query_plan(fact_df)
        )
        assert to_multiset(fact_df) == to_multiset(
            expected_df.select(*gold.FACT_COLUMNS.values())
        )


@pytest.mark.parametrize(
    "ids",
    [[1, 3, 2], [1, 500, 2], [7] * (MAX_BLOCK_ROWS + 1), [None]],
    ids=["out of order", "gap in a block", "hot id", "no id"],
)
def test_pack_numbers_returns_none_when_keys_cannot_be_block_encoded(spark, ids):
    assert (
        pack_numbers(
            create_customer_dimension(spark, ids), "customer_id", "customer_key", 10**6
        )
        is None
    )
