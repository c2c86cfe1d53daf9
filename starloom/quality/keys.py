"""Diagnostics for the star schema's surrogate, foreign and lookup keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    upper,
    when,
    zeroifnull,
)

from starloom.functions.amounts import total
from starloom.operators.frames import union_all
from starloom.operators.profiling import key_counts
from starloom.operators.validity import current_versions
from starloom.quality.suites import DIMENSION_KEY_CHECKS, FACT_FOREIGN_KEY_CHECK
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from starloom.sources.stores import TableReader


def find_duplicate_dimension_keys(snapshots: Mapping[str, TableReader]) -> DataFrame:
    """Return duplicate surrogate keys in each named snapshot of the star schema, such as before and after a load.

    Duplicates occur when a load appends to the previous one instead of overwriting it.
    """
    return union_all(
        check.violations(gold)
        .select(lit(load_state), lit(check.table), check.key, "row_count")
        .toDF("load_state", "table_name", "surrogate_key", "row_count")
        for load_state, gold in snapshots.items()
        for check in DIMENSION_KEY_CHECKS
    )


def fact_key_coverage(gold: TableReader) -> DataFrame:
    """For each foreign key, count the fact rows where it is null, dangling or matched to a dimension row.

    Dangling keys mean that the dimensions were overwritten without the fact table. Rows are counted per key
    before the join, so only distinct keys are shuffled.
    """

    def compute_coverage(key: str, dimension: str) -> DataFrame:
        dim_keys = gold(dimension).select(key).distinct().withColumn("known", lit(True))
        fact_keys = key_counts(gold(FACT_FOREIGN_KEY_CHECK.table), [key]).join(
            dim_keys, key, "left"
        )
        row_count = col("row_count")
        is_dangling = col(key).isNotNull() & col("known").isNull()
        return fact_keys.agg(
            lit(key).alias("key_column"),
            total(row_count).alias("fact_rows"),
            total(when(col(key).isNull(), row_count)).alias("null_rows"),
            total(when(is_dangling, row_count)).alias("dangling_rows"),
            total(when(col("known"), row_count)).alias("connected_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )

    return union_all(
        compute_coverage(key, dimension)
        for key, dimension in FACT_FOREIGN_KEY_CHECK.parents.items()
    )


def find_duplicate_lookup_keys(silver: TableReader) -> DataFrame:
    """Return duplicate lookup keys and the number of sales lines each affects.

    A duplicate key causes join fan-out in dimension rows and their sales. The gold checks cannot detect it,
    because each duplicate gets its own surrogate key.
    """
    sales = silver(Feed.SALES)
    products = current_versions(silver(Feed.PRODUCTS), "prd_end_dt")

    def roll_up_line_counts(
        key_mapping: DataFrame, line_counts: DataFrame
    ) -> DataFrame:
        joined = key_mapping.toDF("lookup_key", "reached").join(
            line_counts, "lookup_key"
        )
        return joined.groupBy("reached").agg(F.sum("lines")).toDF("lookup_key", "lines")

    by_customer = key_counts(sales, ["sls_cust_id"]).toDF("lookup_key", "lines")
    by_product = key_counts(sales, ["sls_prd_key"]).toDF("lookup_key", "lines")
    by_customer_number = roll_up_line_counts(
        silver(Feed.CUSTOMERS).select("cst_id", "cst_key"), by_customer
    )
    by_category = roll_up_line_counts(
        products.select("prd_key", "cat_id").distinct(), by_product
    )
    lookups = {
        "demographics": (silver(Feed.DEMOGRAPHICS).select("cid"), by_customer_number),
        "locations": (silver(Feed.LOCATIONS).select("cid"), by_customer_number),
        "categories": (silver(Feed.CATEGORIES).select("id"), by_category),
        "products": (products.select("prd_key"), by_product),
    }
    return union_all(
        key_counts(keys.toDF("lookup_key").dropna(), ["lookup_key"])
        .filter(col("row_count") > 1)
        .join(line_counts, "lookup_key", "left")
        .select(
            lit(name).alias("lookup_name"),
            "lookup_key",
            "row_count",
            zeroifnull("lines").alias("affected_lines"),
        )
        for name, (keys, line_counts) in lookups.items()
    )


def find_near_miss_keys(silver: TableReader) -> DataFrame:
    """Return unmatched keys that match exactly one lookup key when case and punctuation are ignored."""
    customer_numbers = silver(Feed.CUSTOMERS).select("cst_key")
    lookups = {
        "demographics": (customer_numbers, silver(Feed.DEMOGRAPHICS).select("cid")),
        "locations": (customer_numbers, silver(Feed.LOCATIONS).select("cid")),
        "categories": (
            silver(Feed.PRODUCTS).select("cat_id"),
            silver(Feed.CATEGORIES).select("id"),
        ),
        "products": (
            silver(Feed.SALES).select("sls_prd_key"),
            silver(Feed.PRODUCTS).select("prd_key"),
        ),
    }
    all_keys = union_all(
        keys.select(lit(name), "*", lit(in_lookup)).toDF(
            "lookup_name", "lookup_key", "listed"
        )
        for name, join_sides in lookups.items()
        for keys, in_lookup in zip(join_sides, (False, True))
    )
    normalised_key = upper(regexp_replace("lookup_key", r"[^\p{L}\p{N}]", ""))
    keys = materialise(
        all_keys.groupBy("lookup_name", "lookup_key")
        .agg(F.max("listed").alias("listed"), count("*").alias("row_count"))
        .withColumn("essence", normalised_key)
    ).filter(col("essence") != "")
    unambiguous_keys = (
        keys.filter("listed")
        .groupBy("lookup_name", "essence")
        .agg(F.min("lookup_key").alias("suggested_key"), count("*").alias("spellings"))
        .filter(col("spellings") == 1)
    )
    near_misses = keys.filter("NOT listed").join(
        unambiguous_keys, ["lookup_name", "essence"]
    )
    return near_misses.select("lookup_name", "lookup_key", "suggested_key", "row_count")
