"""Tests that merges shuffle only incoming rows, not rows already in the target table."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.incremental import merges, tables
from starloom.operators.lookup import estimated_bytes
from starloom.plans.silver import cleanse_sales
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from starloom.sources.stores import SILVER
from tests.support import (
    to_multiset,
    configured,
    create_dataframe,
    get_query_plan,
    make_sales_row,
)


@pytest.fixture
def rewrites(store, monkeypatch):
    """Capture the query plan of each ``store.rewrite`` call."""
    plans, original_rewrite = [], store.rewrite

    def spy_rewrite(layer, name, df, *args):
        plans.append(get_query_plan(df))
        original_rewrite(layer, name, df, *args)

    monkeypatch.setattr(store, "rewrite", spy_rewrite)
    return plans


def test_refreshed_sales_are_partitioned_by_month_without_shuffle(
    spark, store, rewrites
):
    sales_rows = [
        make_sales_row("A", order_dt=20240005 + 100 * month) for month in range(13)
    ] * 2
    store.replace(
        SILVER,
        Feed.SALES,
        cleanse_sales(create_dataframe(spark, Feed.SALES.schema, sales_rows)),
    )
    table = merges.get_sales_table(store)
    months = [None, *(date(2024, month, 1) for month in range(1, 13))]

    assert to_multiset(table.index()) == to_multiset(
        ("A", month, None) for month in months
    )
    assert to_multiset(table.read().select(tables.ORDER_MONTH)) == to_multiset(
        zip(months * 2)
    )
    assert ["Exchange" in plan for plan in rewrites] == [False]


def test_upsert_into_large_table_shuffles_only_changed_rows(spark, store, rewrites):
    table = tables.BucketedTable(store, SILVER, "things", "id")
    table.create(spark.range(1000).selectExpr("id", "false AS changed"))
    changes_df = materialise(
        spark.range(990, 1010, numPartitions=1).selectExpr("id", "true AS changed")
    )
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(estimated_bytes(changes_df))},
    ):
        table.upsert(changes_df)

    assert to_multiset(table.read()) == to_multiset(
        (row_id, row_id >= 990) for row_id in range(1010)
    )
    assert [plan.count("- Exchange") for plan in rewrites] == [1]
    assert (
        rewrites[0].index("Union")
        < rewrites[0].index("- Exchange")
        < rewrites[0].index("LeftAnti")
    )
