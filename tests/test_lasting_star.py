"""Tests that an incremental star schema update writes the fact table only once."""

from __future__ import annotations

import pytest

from starloom.incremental.star import IncrementalStarSchema
from starloom.plans.gold import FACT_SALES
from starloom.plans.silver import cleanse
from starloom.sources.feeds import Feed
from tests.support import (
    RUN_TIME,
    to_multiset,
    create_dataframe,
    january_timestamp,
    make_sales_row,
)


@pytest.mark.parametrize("new_orders", [["C"], []])
def test_late_arriving_keys_and_new_orders_are_applied_in_one_write(
    spark, store, monkeypatch, new_orders
):
    initial_rows = {
        Feed.SALES: [
            make_sales_row("A", customer=2, order_dt=20230310),
            make_sales_row("B", customer=3),
        ]
    }
    delivery_rows = {
        Feed.CUSTOMERS: [
            (2, "K2", None, None, "S", "F", RUN_TIME.date(), january_timestamp(2))
        ],
        Feed.PRODUCTS: [],
        Feed.SALES: [
            (*make_sales_row(order, customer=2), january_timestamp(2))
            for order in new_orders
        ],
    }
    star = IncrementalStarSchema(store)
    original_rewrite = store.rewrite
    rewritten_tables = []

    def get_silver_df(feed):
        return cleanse(
            feed,
            create_dataframe(spark, feed.schema, initial_rows.get(feed, [])),
            RUN_TIME,
        )

    def spy_rewrite(layer, name, *args):
        rewritten_tables.append(name)
        original_rewrite(layer, name, *args)

    star.create(get_silver_df)
    monkeypatch.setattr(store, "rewrite", spy_rewrite)
    star.update(
        {
            feed: create_dataframe(spark, feed.delivery_schema, rows)
            for feed, rows in delivery_rows.items()
        },
        get_silver_df,
    )

    fact_keys_df = star.fact.read().select("order_number", "customer_key")
    assert to_multiset(fact_keys_df) == to_multiset(
        [("A", 1), ("B", None), *((order, 1) for order in new_orders)]
    )
    assert rewritten_tables == [FACT_SALES]
