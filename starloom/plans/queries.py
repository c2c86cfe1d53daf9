"""Jobs for each warehouse layer. Each reads an export folder and writes its tables to a temporary warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.frames import union_all
from starloom.operators.profiling import preview_rows, null_counts, row_count
from starloom.plans import gold
from starloom.plans.refresh import LAYER_TABLES, refresh_warehouse
from starloom.plans.silver import CREATED_AT, build_silver
from starloom.plans.warehouse import Export, open_warehouse
from starloom.session import run_concurrently
from starloom.sources.feeds import Feed
from starloom.sources.jdbc import JdbcSettings, JdbcStore
from starloom.sources.scratch import materialise_all
from starloom.sources.stores import (
    BRONZE,
    GOLD,
    PREVIEW_ROWS,
    SILVER,
    CatalogStore,
    ParquetStore,
    TableStore,
)

PREVIEW_COLUMNS = ("layer", "table_name", "row_no", "content")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the six CSV feeds and return each table's row count."""
    export = Export(spark, folder)
    return refresh_warehouse(
        ParquetStore.temporary(spark), export.land_tables(), export.run_time
    )


def warehouse_refresh_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the archived, partly malformed files and return the resulting sales."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    refresh_warehouse(store, export.land_archive(), export.run_time)
    attributes = ["customer_id", "country", "gender", "product_number", "category"]
    return gold.wide_sales(store.layer(GOLD)).select(*gold.FACT_COLUMNS, *attributes)


def warehouse_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of all 15 tables: the first five rows of each in sort order, as JSON."""
    warehouse = open_warehouse(spark, folder)
    readers = {BRONZE: warehouse.raw, SILVER: warehouse.silver, GOLD: warehouse.gold}
    return union_all(
        preview_rows(readers[layer](name), PREVIEW_ROWS)
        .select(lit(layer), lit(name), "*")
        .toDF(*PREVIEW_COLUMNS)
        for layer, names in LAYER_TABLES.items()
        for name in names
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest cleansed record for each customer."""
    return _publish_silver_table(spark, folder, Feed.CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write every product version with its key split and its validity range rebuilt."""
    return _publish_silver_table(spark, folder, Feed.PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales lines with dates parsed and amounts and prices repaired."""
    return _publish_silver_table(spark, folder, Feed.SALES)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ERP demographics, keyed by CRM customer number."""
    return _publish_silver_table(spark, folder, Feed.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standardised ERP countries, keyed by CRM customer number."""
    return _publish_silver_table(spark, folder, Feed.LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ERP categories unchanged, with an audit timestamp."""
    return _publish_silver_table(spark, folder, Feed.CATEGORIES)


def gold_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the star schema, then return it as one denormalised DataFrame."""
    return gold.wide_sales(Export(spark, folder).stored_gold())


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension."""
    return _publish_dimension_table(spark, folder, gold.DIM_CUSTOMERS)


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product dimension."""
    return _publish_dimension_table(spark, folder, gold.DIM_PRODUCTS)


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write both dimensions, then the sales fact table with their surrogate keys."""
    read_gold = Export(spark, folder).stored_gold()
    return read_gold(gold.FACT_SALES)


def catalog_publish_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema in the session catalog and read it back by table name."""
    store = CatalogStore.configured(spark)
    Export(spark, folder).build_star(store)
    return gold.wide_sales(store.layer(GOLD))


def database_publish_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema over JDBC and read the sales back with selected dimension attributes."""
    database = _open_jdbc_store(spark)
    gold.publish_star(Export(spark, folder).stored_gold(), database)
    # Materialise each table so it is fetched from the database only once, however often the joins scan it.
    tables = dict(
        zip(
            gold.GOLD_TABLES,
            materialise_all(*map(database.layer(GOLD), gold.GOLD_TABLES)),
        )
    )
    attributes = ["customer_number", "last_name", "birthdate", "product_name"]
    return gold.wide_sales(tables.get).select(*gold.FACT_COLUMNS, *attributes)


def _publish_silver_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return ParquetStore.temporary(spark).publish(
        SILVER, feed, Export(spark, folder).silver(feed)
    )


def _publish_dimension_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ParquetStore.temporary(spark).publish(
        GOLD, name, gold.dimension(name, Export(spark, folder).silver)
    )


def _open_jdbc_store(spark: SparkSession) -> JdbcStore:
    return JdbcStore(
        spark, JdbcSettings.configured(spark) or JdbcSettings.embedded(spark)
    )
