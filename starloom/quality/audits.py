"""Audits of the changes made by cleansing and the issues that remain afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.amounts import total
from starloom.functions.conditions import is_distinct_from
from starloom.functions.dates import has_eight_digits
from starloom.operators.frames import union_all
from starloom.operators.gathering import SALT_COLUMN, repartition_with_salt
from starloom.operators.profiling import key_counts, value_counts
from starloom.plans.silver import DECODERS, SALES_DATES, sales_cleansing_expressions
from starloom.sources.feeds import Feed
from starloom.sources.stores import TableReader


def audit_code_mappings(bronze: TableReader) -> DataFrame:
    """Return each raw code's decoded value and row count, exposing values that silently map to ``n/a``."""
    code_cols = {
        feed: [name for name in feed.columns if name in DECODERS] for feed in Feed
    }
    counts = union_all(
        value_counts(bronze(table), names, "raw_value")
        for table, names in code_cols.items()
        if names
    )
    raw = col("raw_value")
    column = col("column_name")
    clean = coalesce(
        *(when(column == name, decoder(raw)) for name, decoder in DECODERS.items())
    )
    return counts.select(column, raw, clean.alias("clean_value"), "row_count")


def sales_repairs_by_cause(raw_sales: DataFrame) -> DataFrame:
    """Count the sales values changed by cleansing and sum the revenue impact, by column and cause."""
    cleansing_exprs = sales_cleansing_expressions()
    comparison_df = raw_sales.filter(col("sls_ord_num").isNotNull()).withColumns(
        {f"clean_{name}": expr for name, expr in cleansing_exprs.items()}
    )
    return (
        comparison_df.select(inline(array(*map(_build_repair_struct, cleansing_exprs))))
        .filter("changed")
        .groupBy("column_name", "cause")
        .agg(
            count("*").alias("changed_count"),
            count_if("now_null").alias("now_null_count"),
            F.sum("amount_change").alias("amount_change"),
        )
    )


def find_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Return duplicate silver sales lines and the revenue added by their extra copies."""
    copies = col("copies")
    columns = Feed.SALES.columns
    counts = key_counts(
        repartition_with_salt(sales.select(columns), "sls_ord_num"),
        [*columns, SALT_COLUMN],
        "copies",
    )
    # A line that is unique within one salt bucket of an order may have duplicates in another.
    candidates = counts.filter((copies > 1) | col(SALT_COLUMN).isNotNull())
    duplicates = (
        candidates.groupBy(columns)
        .agg(total(copies).alias("copies"))
        .filter(copies > 1)
    )
    return duplicates.withColumn("surplus_amount", col("sls_sales") * (copies - 1))


def _build_repair_struct(name: str) -> Column:
    raw, clean = col(name), col(f"clean_{name}")
    cause = when(raw == 0, "zero")
    if name in SALES_DATES:
        changed = raw.isNotNull() & clean.isNull()
        cause = cause.when(has_eight_digits(raw), "impossible_day").otherwise(
            "wrong_form"
        )
    else:
        changed = is_distinct_from(raw, clean)
        cause = (
            cause.when(raw.isNull(), "missing")
            .when(raw < 0, "negative")
            .otherwise("mismatch")
        )
    delta = (
        zeroifnull(clean).cast("long") - zeroifnull(raw)
        if name == "sls_sales"
        else lit(None).cast("long")
    )
    return struct(
        lit(name).alias("column_name"),
        cause.alias("cause"),
        changed.alias("changed"),
        clean.isNull().alias("now_null"),
        delta.alias("amount_change"),
    )
