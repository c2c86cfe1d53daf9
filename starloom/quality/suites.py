"""The checks and value profiles that the warehouse runs on every refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least

from starloom.functions.amounts import is_inconsistent
from starloom.functions.conditions import any_of
from starloom.functions.text import is_padded
from starloom.operators.frames import union_all
from starloom.operators.profiling import value_counts
from starloom.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_COLUMNS,
    FACT_SALES,
    SURROGATE_KEYS,
)
from starloom.plans.silver import silver_columns
from starloom.quality.checks import (
    UniqueKeyCheck,
    ForeignKeyCheck,
    RowCheck,
    Suite,
    ValueCheck,
)
from starloom.sources.feeds import Feed
from starloom.sources.stores import GOLD, SILVER, TableReader

# Earlier birthdates are treated as placeholders or typos.
EARLIEST_BIRTHDATE = date(1924, 1, 1)

AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")

# Standardised silver columns, profiled to expose unexpected spellings.
PROFILED_COLUMNS = {
    "cst_marital_status": Feed.CUSTOMERS,
    "prd_line": Feed.PRODUCTS,
    "gen": Feed.DEMOGRAPHICS,
    "cntry": Feed.LOCATIONS,
    "maintenance": Feed.CATEGORIES,
}

CUSTOMER_ID_CHECK = UniqueKeyCheck("customer_id", Feed.CUSTOMERS, "cst_id")
DIMENSION_KEY_CHECKS = [
    UniqueKeyCheck(key, dimension, key, required=False)
    for dimension, key in SURROGATE_KEYS.items()
]
FACT_FOREIGN_KEY_CHECK = ForeignKeyCheck(
    "fact_orphans",
    FACT_SALES,
    {"product_key": DIM_PRODUCTS, "customer_key": DIM_CUSTOMERS},
    list(FACT_COLUMNS),
)


def has_invalid_dates() -> Column:
    """Return whether a cleansed sales line's order date is after its ship date or due date."""
    return col("sls_order_dt") > least("sls_ship_dt", "sls_due_dt")


def has_invalid_amounts(tolerance: float = 0.0) -> Column:
    """Return whether a cleansed sales line's amount, quantity and price are still inconsistent."""
    return is_inconsistent(*map(col, AMOUNT_COLUMNS), tolerance)


def silver_suite(
    read_table: TableReader, today: date, amount_tolerance: float = 0.0
) -> Suite:
    """Build the suite of ten silver checks. By default amounts must match exactly, even with a derived price."""
    cost = col("prd_cost")
    ends_before_start = col("prd_end_dt") < col("prd_start_dt")
    birthdate_out_of_range = ~col("bdate").between(EARLIEST_BIRTHDATE, today)
    padded_category = any_of(
        is_padded(col(name)) for name in ("cat", "subcat", "maintenance")
    )
    checks = [
        CUSTOMER_ID_CHECK,
        RowCheck(
            "customer_spaces", Feed.CUSTOMERS, is_padded(col("cst_key")), ["cst_key"]
        ),
        UniqueKeyCheck("product_id", Feed.PRODUCTS, "prd_id"),
        RowCheck("product_spaces", Feed.PRODUCTS, is_padded(col("prd_nm")), ["prd_nm"]),
        RowCheck(
            "product_cost", Feed.PRODUCTS, cost.isNull() | (cost < 0), ["prd_cost"]
        ),
        RowCheck(
            "product_dates",
            Feed.PRODUCTS,
            ends_before_start,
            silver_columns(Feed.PRODUCTS),
        ),
        RowCheck(
            "sales_dates", Feed.SALES, has_invalid_dates(), silver_columns(Feed.SALES)
        ),
        ValueCheck(
            "sales_amounts",
            Feed.SALES,
            has_invalid_amounts(amount_tolerance),
            AMOUNT_COLUMNS,
        ),
        ValueCheck("birthdates", Feed.DEMOGRAPHICS, birthdate_out_of_range, ["bdate"]),
        RowCheck(
            "category_spaces",
            Feed.CATEGORIES,
            padded_category,
            silver_columns(Feed.CATEGORIES),
        ),
    ]
    return Suite(SILVER, checks, read_table)


def gold_suite(read_table: TableReader) -> Suite:
    """Build the suite of three gold checks: surrogate keys are unique, and every fact row matches both dimensions."""
    return Suite(GOLD, [*DIMENSION_KEY_CHECKS, FACT_FOREIGN_KEY_CHECK], read_table)


def value_profiles(read_table: TableReader) -> DataFrame:
    """Return sorted value counts for the standardised silver columns. Profiles have no pass/fail status."""
    counts = (
        value_counts(read_table(feed), [name], "column_value")
        for name, feed in PROFILED_COLUMNS.items()
    )
    return union_all(counts).orderBy("column_name", "column_value")
