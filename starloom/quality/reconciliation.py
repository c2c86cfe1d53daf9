"""Reconciliation across layers and source systems.

Both jobs union their inputs and aggregate once, which avoids join skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from starloom.functions.amounts import total
from starloom.functions.dates import date_from_number, month_start
from starloom.operators.frames import union_all
from starloom.quality.suites import FACT_FOREIGN_KEY_CHECK
from starloom.sources.stores import BRONZE, GOLD, SILVER, TableReader


def reconcile_sales_layers(
    bronze_sales: DataFrame, silver_sales: DataFrame, gold: TableReader
) -> DataFrame:
    """Return line counts and revenue per order month in each layer, exposing dropped, repaired and duplicated lines."""
    default_orphan_flag = lit(False)
    layers = {
        BRONZE: bronze_sales.select(
            date_from_number(col("sls_order_dt")), "sls_sales", default_orphan_flag
        ),
        SILVER: silver_sales.select("sls_order_dt", "sls_sales", default_orphan_flag),
        GOLD: FACT_FOREIGN_KEY_CHECK.flagged(gold).select(
            "order_date", "sales_amount", "orphaned"
        ),
    }
    lines = union_all(
        df.toDF("day", "amount", "orphaned").withColumn("layer", lit(layer))
        for layer, df in layers.items()
    )
    group_conditions = {layer: col("layer") == layer for layer in layers} | {
        "orphan": col("orphaned")
    }
    measures = []
    for name, condition in group_conditions.items():
        measures.append(count_if(condition).alias(f"{name}_lines"))
        measures.append(total(when(condition, col("amount"))).alias(f"{name}_amount"))
    return lines.groupBy(month_start(col("day")).alias("order_month")).agg(*measures)


def reconcile_customer_numbers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return customer numbers that are missing or duplicated in a silver table, or have conflicting genders."""
    systems = {
        "crm": customers.select("cst_key", "cst_gndr"),
        "demographic": demographics.select("cid", "gen"),
        "location": locations.select("cid", lit(None).cast("string")),
    }
    all_records = union_all(
        df.toDF("customer_number", "gender").withColumn("system", lit(system))
        for system, df in systems.items()
    )

    def has_gender(system: str, gender: str) -> Column:
        return count_if((col("system") == system) & (col("gender") == gender)) > 0

    def has_conflict(crm_gender: str, erp_gender: str) -> Column:
        return has_gender("crm", crm_gender) & has_gender("demographic", erp_gender)

    return (
        all_records.dropna(subset="customer_number")
        .groupBy("customer_number")
        .agg(
            *(
                count_if(col("system") == system).alias(f"{system}_rows")
                for system in systems
            ),
            (has_conflict("Male", "Female") | has_conflict("Female", "Male")).alias(
                "gender_conflict"
            ),
        )
        .filter(
            "crm_rows != 1 OR demographic_rows != 1 OR location_rows != 1 OR gender_conflict"
        )
    )
