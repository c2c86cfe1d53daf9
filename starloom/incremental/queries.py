"""Incremental jobs. Each loads the full export from a folder and then applies its deliveries."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental import (
    change_feed,
    erasure,
    history,
    key_registry,
    late_dimensions,
    merges,
)
from starloom.incremental.runs import LoggedWarehouse
from starloom.incremental.star import IncrementalStarSchema
from starloom.incremental.tables import DELIVERED_AT, ORDER_MONTH
from starloom.operators.changes import compare_snapshots
from starloom.plans.gold import FACT_COLUMNS, dim_customers, wide_sales
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.silver import CREATED_AT, cleanse_customers
from starloom.plans.warehouse import DELIVERY_TABLES, Export
from starloom.session import run_concurrently
from starloom.sources.feeds import Feed
from starloom.sources.stores import SILVER, ParquetStore

# Personal data is retained for this many full calendar years after a customer was last active.
RETENTION_YEARS = 3


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer deliveries into silver and return each customer with its change type."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    before = export.silver(Feed.CUSTOMERS)
    merges.customer_table(store).create(before)
    for deliveries in export.delivery_runs(Feed.CUSTOMERS):
        merges.merge_customer_records(store, deliveries, export.run_time)
    after = merges.customer_table(store).read().drop(CREATED_AT)
    return compare_snapshots(before, after, "cst_id", after.columns).select(
        "new.*", "change_type"
    )


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, backdated and corrected product versions into silver and recompute their validity ranges."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    merges.product_table(store).create(export.silver(Feed.PRODUCTS))
    for deliveries in export.delivery_runs(Feed.PRODUCTS):
        merges.merge_product_versions(store, deliveries, export.run_time)
    return merges.product_table(store).read().drop(CREATED_AT, DELIVERED_AT)


def merge_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new and redelivered orders into the silver sales table, partitioned by order month."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    merges.get_sales_table(store).create(export.silver(Feed.SALES))
    for deliveries in export.delivery_runs(Feed.SALES):
        merges.merge_sales_orders(store, deliveries, export.run_time)
    return store.read(SILVER, Feed.SALES).select(
        *Feed.SALES.columns, ORDER_MONTH, DELIVERED_AT
    )


def merge_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the deliveries to a star schema with stable surrogate keys and return its fact rows."""
    export = Export(spark, folder)
    star = IncrementalStarSchema(ParquetStore.temporary(spark))
    star.create(export.silver)
    for deliveries in _get_delivery_runs(export):
        star.update(deliveries, export.silver)
    denormalised = wide_sales(star.for_key_lookups, DELIVERED_AT)
    return denormalised.select(
        *FACT_COLUMNS, "customer_id", "product_number", DELIVERED_AT
    )


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh, load the deliveries incrementally through all layers, and return the run log."""
    export = Export(spark, folder)
    warehouse = LoggedWarehouse(ParquetStore.temporary(spark), export.land_tables())
    warehouse.load(1, export.run_time)
    for run_no, deliveries in enumerate(_get_delivery_runs(export), 2):
        warehouse.update(run_no, export.run_time, deliveries, export.folder)
    return warehouse.log()


def sales_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a change feed of each delivery's net sales line inserts and deletes, to trace restated revenue."""
    export = Export(spark, folder)
    changes = change_feed.compute_line_changes(
        export.raw(Feed.SALES), export.deliveries(Feed.SALES)
    )
    return ParquetStore.temporary(spark).publish(
        SILVER, change_feed.SALES_CHANGES, changes
    )


def erase_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a warehouse, erase names and birthdates past the retention period, and return the remaining PII."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    refresh_warehouse(store, export.land_tables(), export.run_time)
    erasure.erase_inactive(store, date(export.today.year - RETENTION_YEARS, 1, 1))
    return erasure.read_personal_data(store)


def stable_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build a registry of customer surrogate keys that later deliveries extend but never renumber."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    key_registry.create_registry(store, export.raw(Feed.CUSTOMERS))
    for deliveries in export.delivery_runs(Feed.CUSTOMERS):
        key_registry.extend_registry(store, deliveries)
    return key_registry.read_registry(store)


def late_dimension_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Hold sales lines with an unknown customer or product, and release those that later deliveries resolve."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    late_dimensions.hold_unmatched_sales(
        store, *map(export.silver, (Feed.SALES, Feed.CUSTOMERS, Feed.PRODUCTS))
    )
    late_dimensions.release_sales(
        store, export.deliveries(Feed.CUSTOMERS), export.deliveries(Feed.PRODUCTS)
    )
    return store.read(SILVER, late_dimensions.HELD_SALES).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_sales",
        "customer_status",
        "product_status",
        "released_at",
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of every customer with its validity range (SCD Type 2)."""
    return history.build_customer_versions(
        Export(spark, folder).all_records(Feed.CUSTOMERS)
    )


def sales_at_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line with the customer's attributes as of the order date."""
    sales = Export(spark, folder).silver(Feed.SALES)
    return history.join_customer_as_of_order_date(
        sales, customer_history(spark, folder)
    )


def dim_customers_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers that are added, changed or rekeyed when a full refresh includes the deliveries."""
    export = Export(spark, folder)
    erp_tables = export.silver(Feed.DEMOGRAPHICS), export.silver(Feed.LOCATIONS)
    snapshots = export.raw(Feed.CUSTOMERS), export.all_records(Feed.CUSTOMERS)
    tasks = [
        partial(dim_customers, cleanse_customers(records), *erp_tables)
        for records in snapshots
    ]
    return history.diff_dimensions(*run_concurrently(spark, tasks))


def _get_delivery_runs(export: Export) -> list[dict[Feed, DataFrame]]:
    return [
        dict(zip(DELIVERY_TABLES, run))
        for run in zip(*map(export.delivery_runs, DELIVERY_TABLES))
    ]
