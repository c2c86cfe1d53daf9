"""Track customer changes over time (SCD Type 2) and between refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, when

from starloom.functions.conditions import is_distinct_from
from starloom.operators.changes import UNCHANGED, compare_snapshots
from starloom.operators.latest import keep_latest, top_per_key
from starloom.operators.validity import join_as_of, build_versions_from_snapshots
from starloom.plans.gold import CUSTOMER_COLUMNS
from starloom.plans.silver import CUSTOMER_ATTRIBUTES, standardise_customers


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from dated raw records: one version per change, with no gaps or overlaps."""
    dated_records = standardise_customers(records).dropna(subset="cst_create_date")
    daily_snapshots = keep_latest(
        dated_records, ["cst_id", "cst_create_date"], CUSTOMER_ATTRIBUTES
    )
    return build_versions_from_snapshots(
        daily_snapshots, "cst_id", "cst_create_date", CUSTOMER_ATTRIBUTES
    )


def diff_dimensions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers that differ between two dimension snapshots, even if only the surrogate key changed.

    Each snapshot is first deduplicated by customer id, keeping the row with the lowest surrogate key.
    """
    old, new = (
        top_per_key(rows, ["customer_id"], [asc("customer_key")], 1, "rank")
        for rows in (old, new)
    )
    old_key = col("old.customer_key")
    new_key = col("new.customer_key")
    change_type = col("change_type")
    return (
        compare_snapshots(old, new, "customer_id", list(CUSTOMER_COLUMNS))
        .filter((change_type != UNCHANGED) | is_distinct_from(old_key, new_key))
        .select(
            "customer_id",
            when(change_type == UNCHANGED, "rekeyed")
            .otherwise(change_type)
            .alias("change_type"),
            old_key.alias("old_key"),
            new_key.alias("new_key"),
            "changed_columns",
        )
    )


def join_customer_as_of_order_date(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each silver sales line to the customer version valid on its order date, or to nulls if there is none."""
    lines = sales.select("sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales")
    attributes = [
        "version_no",
        "cst_marital_status",
        "cst_gndr",
        "valid_from",
        "valid_to",
    ]
    customer_versions = versions.select(col("cst_id").alias("sls_cust_id"), *attributes)
    return join_as_of(
        lines,
        customer_versions,
        "sls_cust_id",
        "sls_order_dt",
        "valid_from",
        "valid_to",
    )
