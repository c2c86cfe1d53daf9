"""Tests that existing fact rows in an incremental star schema are not sorted during an update or when read back."""

from __future__ import annotations

import pytest

from starloom.incremental.star import IncrementalStarSchema
from starloom.incremental.tables import CONCURRENT_WRITER_SETTINGS
from starloom.operators import lookup
from starloom.plans.silver import cleanse
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from tests.support import (
    LARGE_TABLE_SETTINGS,
    RUN_TIME,
    to_multiset,
    configured,
    create_dataframe,
    january_timestamp,
    get_query_plan,
    make_sales_row,
)

VALID_LINE_COUNT = 500


def get_last_execution_stats(spark):
    """Return the latest SQL execution's operator names (root first) and number of shuffle records written."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava
    execution_id = status_store.executionsList().last().executionId()
    nodes = list(as_java(status_store.planGraph(execution_id).allNodes()))
    metric_values = {
        entry._1(): entry._2()
        for entry in as_java(status_store.executionMetrics(execution_id).toList())
    }
    metrics = [metric for node in nodes for metric in as_java(node.metrics())]
    shuffle_metric_ids = {
        metric.accumulatorId()
        for metric in metrics
        if metric.name() == "shuffle records written"
    }
    return [node.name() for node in nodes], sum(
        int(metric_values.get(metric_id, "0").replace(",", ""))
        for metric_id in shuffle_metric_ids
    )


def test_resolved_fact_rows_in_updated_month_are_not_shuffled_or_sorted(
    spark, store, as_if_large
):
    march_rows = [make_sales_row("sound", order_dt=20230310)] * VALID_LINE_COUNT + [
        make_sales_row("late", customer=2, order_dt=20230310)
    ] * 2
    undated_rows = [
        make_sales_row("late", None, 2, order_dt=0),
        make_sales_row("nobody", customer=None, order_dt=0),
        make_sales_row("resent", order_dt=0),
    ]
    initial_rows = {
        Feed.CUSTOMERS: [(1, *[None] * 6)],
        Feed.PRODUCTS: [(1, "AA-BB-P1", *[None] * 5)],
        Feed.SALES: [*march_rows, *undated_rows, make_sales_row("resent", customer=2)],
    }
    incremental_rows = {
        Feed.CUSTOMERS: [(2, *[None] * 6, january_timestamp(2))] * 2,
        Feed.PRODUCTS: [],
        Feed.SALES: [
            (*make_sales_row(order, customer=3), january_timestamp(2))
            for order in ("resent", None)
        ],
    }

    def read_silver(feed):
        return cleanse(
            feed,
            create_dataframe(spark, feed.schema, initial_rows.get(feed, [])),
            RUN_TIME,
        )

    star_schema = IncrementalStarSchema(store)
    star_schema.create(read_silver)
    star_schema.update(
        {
            feed: create_dataframe(spark, feed.delivery_schema, rows)
            for feed, rows in incremental_rows.items()
        },
        read_silver,
    )
    operators, shuffled_row_count = get_last_execution_stats(spark)

    assert operators[operators.index("WriteFiles") + 1] == "Union"
    assert 0 < shuffled_row_count < VALID_LINE_COUNT
    assert not any(
        spark.conf.get(name) == value
        for name, value in CONCURRENT_WRITER_SETTINGS.items()
    )
    assert to_multiset(
        star_schema.fact.read().select("order_number", "product_key", "customer_key")
    ) == to_multiset(
        [("sound", 1, 1)] * VALID_LINE_COUNT
        + [
            ("late", 1, 2),
            ("late", 1, 2),
            ("late", None, 2),
            ("nobody", 1, None),
            ("resent", 1, None),
        ]
    )


def test_uses_shuffled_hash_join_only_if_too_large_to_broadcast_and_partitions_fit(
    spark, monkeypatch
):
    fact_df = spark.range(3000).selectExpr("nullif(id % 120, 7) AS key")
    lookup_df = materialise(
        spark.range(110).selectExpr("nullif(id % 100, 9) AS key", "id AS number")
    )

    def build_join():
        return lookup.lookup(
            fact_df,
            lookup.prefer_hash_join(lookup_df, lookup_df.columns),
            "key",
            few_matches=True,
        )

    assert "BroadcastHashJoin" in get_query_plan(build_join())
    with configured(spark, LARGE_TABLE_SETTINGS):
        hash_join_df = build_join()
        assert "ShuffledHashJoin" in get_query_plan(
            hash_join_df
        ) and "Sort" not in get_query_plan(hash_join_df)
        assert to_multiset(hash_join_df) == to_multiset(
            fact_df.join(lookup_df, "key", "left")
        )

        monkeypatch.setattr(lookup, "HASH_TABLE_BYTES", 100)
        assert "SortMergeJoin" in get_query_plan(build_join())
