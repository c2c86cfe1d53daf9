"""Change data feed of the net sales line changes in each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, stack, unix_micros

from starloom.incremental.tables import DELIVERED_AT
from starloom.operators.lookup import flag_matching_keys, lookup
from starloom.operators.profiling import key_counts
from starloom.plans.silver import cleanse_sales
from starloom.sources.feeds import INGESTED_AT, Feed
from starloom.sources.scratch import materialise

SALES_CHANGES = "sales_changes"


def compute_line_changes(export_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the row count delta for each delivery and cleansed line, relative to the order's previous version.

    Both inputs are raw. Each version's lines are added at its own delivery and retracted at the order's next one, so
    lines redelivered unchanged cancel out without a join between versions.
    """
    baseline_df = flag_matching_keys(
        export_df, materialise(deliveries_df.select("sls_ord_num").distinct()), "resent"
    ).filter("resent")
    lines_df = cleanse_sales(
        deliveries_df.unionByName(baseline_df, allowMissingColumns=True)
    )
    line_counts_df = materialise(
        key_counts(lines_df, [*Feed.SALES.columns, INGESTED_AT], "copies")
    )

    next_ingested_at = lead(INGESTED_AT).over(
        Window.partitionBy("sls_ord_num").orderBy(INGESTED_AT)
    )
    # Exported rows have no timestamp. Use a sentinel version because null join keys never match.
    versioned_df = line_counts_df.withColumn(
        "version", coalesce(unix_micros(INGESTED_AT), lit(-(2**63)))
    )
    history_df = (
        versioned_df.select("sls_ord_num", "version", INGESTED_AT)
        .distinct()
        .withColumn("replaced_at", next_ingested_at)
    )
    intervals_df = lookup(
        versioned_df,
        history_df.drop(INGESTED_AT),
        ["sls_ord_num", "version"],
        few_matches=True,
    )

    deltas = stack(lit(2), INGESTED_AT, "copies", "replaced_at", -col("copies")).alias(
        DELIVERED_AT, "change"
    )
    return (
        intervals_df.select(*Feed.SALES.columns, deltas)
        .dropna(subset=DELIVERED_AT)
        .groupBy(*Feed.SALES.columns, DELIVERED_AT)
        .agg(F.sum("change").alias("line_change"))
        .filter(col("line_change") != 0)
    )
