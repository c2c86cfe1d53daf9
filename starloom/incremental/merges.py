"""Merge deliveries into stored silver tables, with the same result as a full rebuild.

Each merge first identifies the keys that changed. It skips the write if there are none, and otherwise rewrites only
the buckets or monthly partitions that contain those keys.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starloom.incremental.tables import (
    DELIVERED_AT,
    Amendment,
    BucketedTable,
    MonthlyTable,
    with_delivery_time,
)
from starloom.operators.lookup import flag_matching_keys, lookup
from starloom.plans import silver
from starloom.sources.feeds import INGESTED_AT, Feed
from starloom.sources.scratch import materialise
from starloom.sources.stores import SILVER, ParquetStore


def customer_table(store: ParquetStore) -> BucketedTable:
    """Return the silver customers merge target, bucketed by customer id."""
    return BucketedTable(store, SILVER, Feed.CUSTOMERS, "cst_id")


def product_table(store: ParquetStore) -> BucketedTable:
    """Return the silver products merge target. All versions of a product share a bucket."""
    return BucketedTable(store, SILVER, Feed.PRODUCTS, "prd_key")


def get_sales_table(store: ParquetStore) -> MonthlyTable:
    """Return the silver sales merge target, partitioned by order month."""
    return MonthlyTable(store, SILVER, Feed.SALES, "sls_ord_num", "sls_order_dt")


def merge_customer_records(
    store: ParquetStore, deliveries: DataFrame, run_time: datetime
) -> None:
    """Upsert customers, replacing a record only with one of higher precedence, regardless of arrival order."""
    table = customer_table(store)
    precedence = struct(*silver.CUSTOMER_PRECEDENCE)
    stored = table.read(table.buckets_of(deliveries)).join(
        deliveries.select("cst_id").distinct(), "cst_id", "semi"
    )
    changes = (
        silver.cleanse(Feed.CUSTOMERS, deliveries, run_time)
        .join(stored.select("cst_id", precedence.alias("held")), "cst_id", "left")
        .filter(col("held").isNull() | (precedence > col("held")))
        .drop("held")
    )
    table.upsert(materialise(changes))


def merge_product_versions(
    store: ParquetStore, deliveries: DataFrame, run_time: datetime
) -> None:
    """Upsert each product version from its latest delivery and recompute the affected validity ranges."""
    table = product_table(store)
    version_index = with_delivery_time(table.read()).select(
        "prd_id", "prd_key", DELIVERED_AT
    )
    superseded, latest = _get_stored_and_newer_rows(version_index, deliveries, "prd_id")
    incoming = materialise(
        silver.add_audit_timestamp(silver.standardise_products(latest), run_time)
    )

    # A correction may move a version to another product, so the original product's history must be updated too.
    if buckets := table.buckets_of(
        superseded.select("prd_key").union(incoming.select("prd_key"))
    ):
        stored = with_delivery_time(table.read(buckets))
        flagged = flag_matching_keys(
            stored, superseded.select("prd_id").distinct(), "replaced"
        )
        versions = flagged.filter("NOT replaced").drop("replaced").unionByName(incoming)
        table.rewrite(buckets, silver.close_product_histories(versions))


def merge_sales_orders(
    store: ParquetStore, deliveries: DataFrame, run_time: datetime
) -> None:
    """Replace each order's lines with those of its latest delivery, rewriting only the affected monthly partitions."""
    merge_orders(
        get_sales_table(store),
        deliveries,
        lambda lines: silver.add_audit_timestamp(lines, run_time),
    )


def merge_orders(
    table: MonthlyTable,
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    amendment: Amendment | None = None,
) -> None:
    """Merge raw sales deliveries into any table of sales lines. ``transform`` maps cleansed lines to its schema.

    An ``amendment`` to the stored lines is applied in the same write, even if no order changes.
    """
    index = table.index().withColumnRenamed(table.order, "sls_ord_num")
    superseded, latest = _get_stored_and_newer_rows(index, deliveries, "sls_ord_num")
    incoming = materialise(transform(silver.cleanse_sales(latest)))
    if not incoming.isEmpty():
        table.replace_orders(
            superseded.withColumnRenamed("sls_ord_num", table.order),
            incoming,
            amendment,
        )
    elif amendment:
        table.rewrite(amendment.months, amendment.apply(table.read(amendment.months)))


def _get_stored_and_newer_rows(
    stored: DataFrame, deliveries: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows and the latest delivered rows for non-null keys that are new or have a newer delivery."""
    latest_times = materialise(
        deliveries.dropna(subset=key)
        .groupBy(key)
        .agg(F.max(INGESTED_AT).alias("latest"))
    )
    matched = materialise(stored.join(latest_times, key))
    up_to_date_keys = (
        matched.filter(col(DELIVERED_AT) >= col("latest")).select(key).distinct()
    )

    candidates = lookup(
        deliveries,
        latest_times.join(up_to_date_keys, key, "left_anti"),
        key,
        few_matches=True,
    )
    incoming = candidates.filter(col(INGESTED_AT) == col("latest")).select(
        deliveries.columns
    )
    return matched.join(up_to_date_keys, key, "left_anti"), incoming.withColumnRenamed(
        INGESTED_AT, DELIVERED_AT
    )
