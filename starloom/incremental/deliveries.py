"""Load deliveries through bronze into silver, so that silver can always be rebuilt from bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.incremental import merges
from starloom.plans.bronze import DELIVERY_SOURCE, is_delivered
from starloom.sources.feeds import INGESTED_AT, Feed
from starloom.sources.stores import BRONZE, ParquetStore, TableStore

MERGES = {
    Feed.CUSTOMERS: merges.merge_customer_records,
    Feed.PRODUCTS: merges.merge_product_versions,
    Feed.SALES: merges.merge_sales_orders,
}


def apply_deliveries(
    store: ParquetStore,
    feed: Feed,
    deliveries: DataFrame,
    source: str,
    run_time: datetime,
) -> None:
    """Append the deliveries to bronze and merge them into silver.

    Deliveries are identified by ingestion timestamp, and those already in bronze are not appended again. This makes
    it safe to rerun a load, including on a folder that has received new deliveries since the last run.
    """
    loaded_timestamps = (
        store.read(BRONZE, feed).filter(is_delivered()).select(INGESTED_AT).distinct()
    )
    new_rows = deliveries.join(loaded_timestamps, INGESTED_AT, "left_anti")
    if not new_rows.isEmpty():
        store.save_state(f"{feed}.deliveries", {"any": True})
        lineage = INGESTED_AT, lit(DELIVERY_SOURCE + source).alias("source")
        store.append(BRONZE, feed, new_rows.select(*feed.columns, *lineage))
    MERGES[feed](store, deliveries, run_time)


def replay_deliveries(store: TableStore, run_time: datetime) -> None:
    """Merge all deliveries stored in bronze into silver tables that were just rebuilt without them."""
    for feed, merge in MERGES.items():
        if isinstance(store, ParquetStore) and store.load_state(f"{feed}.deliveries"):
            deliveries = store.read(BRONZE, feed).filter(is_delivered()).drop("source")
            if not deliveries.isEmpty():
                merge(store, deliveries, run_time)
