"""Stable customer surrogate keys, assigned once and never renumbered so that stored facts stay valid across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.operators.numbering import number_rows
from starloom.sources.feeds import INGESTED_AT
from starloom.sources.stores import GOLD, ParquetStore

REGISTRY_TABLE = "customer_keys"
# Each run adds one partition, named after the first key it assigned. Existing partitions are not modified.
FIRST_KEY_OF_RUN = "first_key_of_run"


def create_registry(store: ParquetStore, customers: DataFrame) -> None:
    """Create the registry from a full export if it does not exist, assigning keys in ascending id order."""
    if not store.exists(GOLD, REGISTRY_TABLE):
        customer_ids = _get_first_delivery_times(
            customers.withColumn(INGESTED_AT, lit(None).cast("timestamp"))
        )
        store.replace(
            GOLD,
            REGISTRY_TABLE,
            _assign_surrogate_keys(customer_ids, 1),
            partition_by=FIRST_KEY_OF_RUN,
        )


def extend_registry(store: ParquetStore, deliveries: DataFrame) -> None:
    """Assign the next available keys to new customer ids, ordered by first delivery time."""
    registry = store.read(GOLD, REGISTRY_TABLE)
    next_key = registry.count() + 1
    new_keys = _assign_surrogate_keys(
        _get_first_delivery_times(deliveries).join(
            registry, "customer_id", "left_anti"
        ),
        next_key,
    )
    if not new_keys.isEmpty():
        store.rewrite(GOLD, REGISTRY_TABLE, new_keys, FIRST_KEY_OF_RUN, [next_key])


def read_registry(store: ParquetStore) -> DataFrame:
    """Return each customer id with its surrogate key and first delivery time (null for ids from the full export)."""
    return store.read(GOLD, REGISTRY_TABLE).select(
        "customer_id", "customer_key", "first_delivered_at"
    )


def _get_first_delivery_times(records: DataFrame) -> DataFrame:
    by_id = records.dropna(subset="cst_id").groupBy(col("cst_id").alias("customer_id"))
    return by_id.agg(F.min(INGESTED_AT).alias("first_delivered_at"))


def _assign_surrogate_keys(customer_ids: DataFrame, first_key: int) -> DataFrame:
    numbered = number_rows(
        customer_ids, ["first_delivered_at", "customer_id"], "customer_key", first_key
    )
    return numbered.withColumn(FIRST_KEY_OF_RUN, lit(first_key).cast("long"))
