"""Tests for merges, the key registry and held sales, including idempotency and late or empty batches."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.incremental import key_registry, late_dimensions, merges, tables
from starloom.incremental.star import IncrementalStarSchema
from starloom.plans.silver import cleanse
from starloom.sources.feeds import Feed
from starloom.sources.stores import SILVER
from tests.support import (
    RUN_TIME,
    to_multiset,
    create_dataframe,
    january_timestamp,
    make_sales_row,
)


def customer(customer_id, name=None, year=None):
    return (customer_id, None, name, None, None, None, year and date(year, 1, 1))


def version(version_id, number, year):
    return (
        version_id,
        number and f"AA-BB-{number}",
        None,
        None,
        None,
        date(year, 1, 1),
        None,
    )


def silver(spark, feed, rows):
    return cleanse(feed, create_dataframe(spark, feed.schema, rows), RUN_TIME)


def create_delivery_df(spark, feed, day, *rows):
    return create_dataframe(
        spark, feed.delivery_schema, [(*row, january_timestamp(day)) for row in rows]
    )


def get_silver_files(store, feed):
    return set(store.read(SILVER, feed).inputFiles())


def test_customer_merge_ignores_stale_and_replayed_records(spark, store):
    feed = Feed.CUSTOMERS
    store.replace(
        SILVER,
        feed,
        silver(spark, feed, [customer(1, "kept", 2022), customer(2, "undated")]),
    )
    batch_df = create_delivery_df(
        spark,
        feed,
        2,
        customer(1, "stale", 2021),
        customer(2, "dated", 2000),
        customer(3),
        customer(None),
    )

    merges.merge_customer_records(store, batch_df, RUN_TIME)
    files_after_merge = get_silver_files(store, feed)
    merges.merge_customer_records(store, batch_df, january_timestamp(3))

    names_df = store.read(SILVER, feed).select("cst_id", "cst_firstname")
    assert to_multiset(names_df) == to_multiset([(1, "kept"), (2, "dated"), (3, None)])
    assert get_silver_files(store, feed) == files_after_merge


def test_reassigning_product_version_reopens_previous_version(
    spark, store, as_if_large
):
    feed = Feed.PRODUCTS
    initial_rows = [version(1, "P", 2020), version(2, "P", 2022), version(3, "Q", 2021)]
    store.replace(SILVER, feed, silver(spark, feed, initial_rows))

    merges.merge_product_versions(
        store, create_delivery_df(spark, feed, 9, version(2, "Q", 2023)), RUN_TIME
    )
    merges.merge_product_versions(
        store,
        create_delivery_df(spark, feed, 5, version(2, "overtaken", 2019)),
        RUN_TIME,
    )

    assert to_multiset(
        store.read(SILVER, feed).select("prd_id", "prd_key", "prd_end_dt")
    ) == to_multiset([(1, "P", None), (3, "Q", date(2022, 12, 31)), (2, "Q", None)])


def test_redelivered_order_moves_partitions_without_rewriting_unaffected_months(
    spark, store
):
    feed = Feed.SALES
    sales_rows = [
        make_sales_row(order, order_dt=day)
        for order, day in [("A", 20240105), ("A", 0), ("B", 20240205), ("C", 20240305)]
    ]
    merges.get_sales_table(store).create(silver(spark, feed, sales_rows))
    february_files = {
        path for path in get_silver_files(store, feed) if "2024-02-01" in path
    }
    batch_df = create_delivery_df(
        spark,
        feed,
        9,
        *[make_sales_row("A", order_dt=20240306)] * 2,
        make_sales_row(None),
    )

    merges.merge_sales_orders(store, batch_df, RUN_TIME)
    files_after_merge = get_silver_files(store, feed)
    for noop_batch_df in (
        batch_df,
        create_delivery_df(spark, feed, 5, make_sales_row("A")),
        create_delivery_df(spark, feed, 10),
    ):
        merges.merge_sales_orders(store, noop_batch_df, RUN_TIME)

    assert to_multiset(
        store.read(SILVER, feed).select("sls_ord_num", "order_month", "delivered_at")
    ) == to_multiset(
        [("A", date(2024, 3, 1), january_timestamp(9))] * 2
        + [("B", date(2024, 2, 1), None), ("C", date(2024, 3, 1), None)]
    )
    assert february_files and february_files <= files_after_merge
    assert get_silver_files(store, feed) == files_after_merge


@pytest.mark.parametrize(
    ("feed", "record", "table", "merge"),
    [
        (
            Feed.CUSTOMERS,
            customer,
            merges.customer_table,
            merges.merge_customer_records,
        ),
        (Feed.PRODUCTS, version, merges.product_table, merges.merge_product_versions),
    ],
)
def test_single_row_merge_rewrites_one_file_once(
    spark, store, tmp_path, feed, record, table, merge
):
    table(store).create(
        silver(spark, feed, [record(i, f"N{i}", 2020) for i in range(200)])
    )
    table_files_before = get_silver_files(store, feed)
    disk_files_before = set(tmp_path.rglob("*.parquet"))
    merge(store, create_delivery_df(spark, feed, 2, record(7, "N7", 2024)), RUN_TIME)

    assert (
        len(table_files_before) == 16
        and len(table_files_before - get_silver_files(store, feed)) == 1
    )
    assert len(set(tmp_path.rglob("*.parquet")) - disk_files_before) == 1
    assert table(store).read().count() == 200


def test_upsert_rebuckets_table_when_bucket_size_is_exceeded(spark, store, monkeypatch):
    table = tables.BucketedTable(store, SILVER, "things", "id")
    table.upsert(spark.range(100))
    monkeypatch.setattr(tables, "BUCKET_BYTES", 200)
    table.upsert(spark.range(99, 102))

    assert store.manifest(SILVER, "things").partition_by == "bucket_of_64"
    assert to_multiset(table.read()) == to_multiset(spark.range(102))


def test_sales_merge_is_atomic_on_failure_after_indexing(spark, store, monkeypatch):
    feed = Feed.SALES
    merges.get_sales_table(store).create(
        silver(spark, feed, [make_sales_row("A"), make_sales_row("B")])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "rewrite", lambda *_: 1 / 0)
        merges.merge_sales_orders(
            store,
            create_delivery_df(spark, feed, 9, make_sales_row("A", order_dt=20240601)),
            RUN_TIME,
        )
    merges.merge_sales_orders(
        store,
        create_delivery_df(spark, feed, 5, make_sales_row("A", order_dt=20240301)),
        RUN_TIME,
    )

    assert to_multiset(
        store.read(SILVER, feed).select("sls_ord_num", "delivered_at")
    ) == to_multiset([("A", january_timestamp(5)), ("B", None)])


def test_star_update_adds_dimension_members_and_resolves_keys_idempotently(
    spark, store, tmp_path
):
    initial_rows = {
        Feed.CUSTOMERS: [customer(50)],
        Feed.PRODUCTS: [version(1, "P", 2020)],
        Feed.SALES: [
            make_sales_row("waiting", "A", 3, order_dt=20230105),
            make_sales_row("resent", "P", 50),
            make_sales_row("resent", "P", 50),
        ],
    }
    get_silver_df = {
        feed: silver(spark, feed, initial_rows.get(feed, [])) for feed in Feed
    }.get
    deliveries = {
        Feed.CUSTOMERS: create_delivery_df(
            spark,
            Feed.CUSTOMERS,
            2,
            customer(9),
            customer(3),
            customer(50, "renamed", 2024),
        ),
        Feed.PRODUCTS: create_delivery_df(
            spark, Feed.PRODUCTS, 2, version(None, "A", 2019), version(2, None, 2019)
        ),
        Feed.SALES: create_delivery_df(
            spark, Feed.SALES, 2, make_sales_row("resent", "unknown", 9)
        ),
    }
    star = IncrementalStarSchema(store)
    star.create(get_silver_df)
    star.update(deliveries, get_silver_df)
    files_after_update = set(tmp_path.rglob("*.parquet"))
    star.update(deliveries, get_silver_df)

    fact_keys_df = star.fact.read().select(
        "order_number", "product_key", "customer_key"
    )
    assert to_multiset(fact_keys_df) == to_multiset(
        [("waiting", 2, 2), ("resent", None, 3)]
    )
    assert set(tmp_path.rglob("*.parquet")) == files_after_update


def test_surrogate_keys_are_assigned_once_without_gaps(spark, store):
    feed = Feed.CUSTOMERS
    export_df = create_dataframe(
        spark, feed.schema, [customer(50), customer(10), customer(10), customer(None)]
    )
    batch_df = create_delivery_df(spark, feed, 3, customer(1), customer(50)).union(
        create_delivery_df(spark, feed, 2, customer(99))
    )

    key_registry.create_registry(store, export_df)
    key_registry.extend_registry(store, batch_df)
    key_registry.create_registry(store, export_df)
    key_registry.extend_registry(
        store, batch_df.union(create_delivery_df(spark, feed, 4, customer(20)))
    )

    assert to_multiset(key_registry.read_registry(store)) == to_multiset(
        [
            (10, 1, None),
            (50, 2, None),
            (99, 3, january_timestamp(2)),
            (1, 4, january_timestamp(3)),
            (20, 5, january_timestamp(4)),
        ]
    )


def test_held_sale_is_released_when_last_missing_dimension_arrives(spark, store):
    sales_rows = [
        make_sales_row("sound", "P", 1),
        make_sales_row("needs both", "Q", 2),
        make_sales_row("needs one", "P", 2),
        make_sales_row("lost", None, 2),
    ]
    dimension_dfs = silver(spark, Feed.CUSTOMERS, [customer(1)]), silver(
        spark, Feed.PRODUCTS, [version(1, "P", 2020)]
    )
    late_dimensions.hold_unmatched_sales(
        store, silver(spark, Feed.SALES, sales_rows), *dimension_dfs
    )

    for day, product_rows in (
        (3, [version(1, "P", 2021)]),
        (8, [version(2, "Q", 2021)]),
        (9, [version(2, "Q", 2021)]),
    ):
        customers_df = create_delivery_df(spark, Feed.CUSTOMERS, day - 1, customer(2))
        late_dimensions.release_sales(
            store,
            customers_df,
            create_delivery_df(spark, Feed.PRODUCTS, day, *product_rows),
        )

    held_df = store.read(SILVER, late_dimensions.HELD_SALES)
    assert to_multiset(
        held_df.select(
            "sls_ord_num", "customer_status", "product_status", "released_at", "state"
        )
    ) == to_multiset(
        [
            ("needs both", "late", "late", january_timestamp(8), "released"),
            ("needs one", "late", "known", january_timestamp(2), "released"),
            ("lost", "late", "missing", None, "parked"),
        ]
    )
