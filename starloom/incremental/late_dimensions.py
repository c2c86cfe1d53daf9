"""Handle late-arriving dimensions by holding sales lines until their customer and product master data arrives.

Held lines are stored in ``silver.held_sales``, in the partitions ``state=parked`` and ``state=released``. Using
one table lets a line move from parked to released in a single, recoverable write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from starloom.functions.conditions import all_of, any_of
from starloom.operators.lookup import flag_orphan_keys, lookup
from starloom.plans.silver import product_number
from starloom.sources.feeds import INGESTED_AT
from starloom.sources.stores import SILVER, ParquetStore

HELD_SALES = "held_sales"
KNOWN, LATE, MISSING = "known", "late", "missing"
STATUS_COLUMN_BY_KEY = {
    "sls_cust_id": "customer_status",
    "sls_prd_key": "product_status",
}


def hold_unmatched_sales(
    store: ParquetStore, sales: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Overwrite the held sales table with the sales lines whose customer or product is missing from silver."""
    parent_keys = {
        "sls_cust_id": customers.select("cst_id"),
        "sls_prd_key": products.select("prd_key"),
    }
    flagged = flag_orphan_keys(sales, parent_keys)
    orphan_flags = {
        status: col(f"{key}_dangles") for key, status in STATUS_COLUMN_BY_KEY.items()
    }
    unmatched = flagged.filter(any_of(orphan_flags.values())).select(
        *sales.columns,
        *(
            when(is_orphan, MISSING).otherwise(KNOWN).alias(status)
            for status, is_orphan in orphan_flags.items()
        ),
        lit(None).cast("timestamp").alias("last_arrival"),
    )
    store.replace(SILVER, HELD_SALES, _with_state(unmatched), partition_by="state")


def release_sales(
    store: ParquetStore, customer_deliveries: DataFrame, product_deliveries: DataFrame
) -> None:
    """Mark missing keys found in the raw deliveries as late, and release the lines whose keys are all resolved."""
    delivered_keys = {
        "sls_cust_id": customer_deliveries.select("cst_id", INGESTED_AT),
        "sls_prd_key": product_deliveries.select(
            product_number(col("prd_key")), INGESTED_AT
        ),
    }
    lines = held_sales = store.read(SILVER, HELD_SALES)
    for key, status in STATUS_COLUMN_BY_KEY.items():
        arrivals = (
            delivered_keys[key]
            .toDF(key, "arrival")
            .groupBy(key)
            .agg(F.min("arrival").alias("arrival"))
        )
        resolved_at = when(col(status) == MISSING, col("arrival"))
        lines = (
            lookup(lines, arrivals, key, few_matches=True, probe=held_sales)
            .withColumn("last_arrival", greatest("last_arrival", resolved_at))
            .withColumn(
                status, when(resolved_at.isNotNull(), LATE).otherwise(col(status))
            )
            .select(held_sales.columns)
        )
    store.rewrite(SILVER, HELD_SALES, _with_state(lines), partition_by="state")


def _with_state(lines: DataFrame) -> DataFrame:
    is_resolved = all_of(
        col(status) != MISSING for status in STATUS_COLUMN_BY_KEY.values()
    )
    released_at = when(is_resolved, col("last_arrival"))
    state = when(is_resolved, "released").otherwise("parked")
    return lines.withColumns({"released_at": released_at, "state": state})
