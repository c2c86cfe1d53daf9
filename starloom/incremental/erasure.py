"""Erase the PII (names and birthdates) of inactive customers from every layer of a stored warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starloom.operators.lookup import flag_matching_keys
from starloom.plans.gold import DIM_CUSTOMERS
from starloom.plans.silver import normalise_erp_customer_number
from starloom.session import run_concurrently
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from starloom.sources.stores import BRONZE, GOLD, SILVER, ParquetStore

PII_TABLES = (
    (BRONZE, Feed.CUSTOMERS),
    (BRONZE, Feed.DEMOGRAPHICS),
    (SILVER, Feed.CUSTOMERS),
    (SILVER, Feed.DEMOGRAPHICS),
    (GOLD, DIM_CUSTOMERS),
)
# Maps the PII columns of the source feeds to their names in gold.
GOLD_COLUMN_NAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cid": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "bdate": "birthdate",
}


def erase_inactive(store: ParquetStore, cutoff: date) -> None:
    """Null out the names and birthdates of customers whose record and sales are all dated before ``cutoff``.

    A null date counts as active, and an ERP birthdate is retained while an active customer shares its customer number.
    No rows are deleted and no keys change. Earlier versions of the five PII tables are overwritten too, but landing
    files are not. Rerun the erasure after reloading those files, or if it was interrupted.
    """
    sales = store.read(SILVER, Feed.SALES)
    buyers = (
        sales.filter(_is_active_since(cutoff, "sls_order_dt"))
        .select(col("sls_cust_id").alias("cst_id"))
        .distinct()
    )
    flagged = flag_matching_keys(
        store.read(SILVER, Feed.CUSTOMERS), materialise(buyers), "bought"
    )
    is_active = col("bought") | _is_active_since(cutoff, "cst_create_date")
    customers = materialise(
        flagged.select("cst_id", "cst_key", is_active.alias("active"))
    )

    inactive_ids, inactive_numbers = (
        materialise(
            customers.groupBy(key)
            .agg(F.max("active").alias("active"))
            .filter("NOT active")
            .select(key)
        )
        for key in ("cst_id", "cst_key")
    )
    crm_spec = col("cst_id"), inactive_ids, ["cst_firstname", "cst_lastname"]
    erasure_specs = {
        (BRONZE, Feed.CUSTOMERS): crm_spec,
        (BRONZE, Feed.DEMOGRAPHICS): (
            normalise_erp_customer_number(col("cid")),
            inactive_numbers,
            ["bdate"],
        ),
        (SILVER, Feed.CUSTOMERS): crm_spec,
        (SILVER, Feed.DEMOGRAPHICS): (col("cid"), inactive_numbers, ["bdate"]),
        (GOLD, DIM_CUSTOMERS): (
            col("customer_id"),
            inactive_ids,
            ["first_name", "last_name", "birthdate"],
        ),
    }
    run_concurrently(
        store.spark,
        [
            partial(_erase_columns, store, *table, *erasure_specs[table])
            for table in PII_TABLES
        ],
    )


def read_personal_data(store: ParquetStore) -> DataFrame:
    """Return the customer id, number, names and birthdate from every row of the five PII tables."""
    columns = list(dict.fromkeys(GOLD_COLUMN_NAMES.values()))
    combined = store.read(GOLD, DIM_CUSTOMERS).limit(0)
    for layer, name in PII_TABLES:
        rows = store.read(layer, name).withColumnsRenamed(GOLD_COLUMN_NAMES)
        labelled = rows.withColumns({"layer": lit(layer), "table_name": lit(name)})
        combined = combined.unionByName(labelled, allowMissingColumns=True)
    return combined.select("layer", "table_name", *columns)


def _is_active_since(cutoff: date, date_column: str) -> Column:
    return col(date_column).isNull() | (col(date_column) >= cutoff)


def _erase_columns(
    store: ParquetStore,
    layer: str,
    name: str,
    key: Column,
    keys: DataFrame,
    columns: Sequence[str],
) -> None:
    rows = store.read(layer, name)
    flagged = flag_matching_keys(
        rows.withColumn("subject", key), keys.toDF("subject"), "erased"
    )
    redacted = flagged.withColumns(
        {column: when(~col("erased"), col(column)) for column in columns}
    )
    manifest = store.manifest(layer, name)
    store.rewrite(
        layer,
        name,
        redacted.select(rows.columns),
        manifest.partition_by,
        stamp=manifest.stamp,
    )
    store.purge(layer, name)
