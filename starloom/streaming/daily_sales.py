"""Streaming daily sales totals that account for late, resent and corrected orders.

Only the latest delivery of an order counts, so a resent order must retract its earlier lines from the totals,
which a streaming aggregation cannot do. State is instead stored in a ledger table, bucketed by order, that
records what each order's latest delivery contributes to each day. A micro-batch reads and rewrites only the
affected buckets and applies the delta to the totals. The ledger and the totals each record their last committed
batch ID, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.amounts import total
from starloom.incremental.tables import BucketedTable
from starloom.operators.frames import union_all
from starloom.operators.lookup import lookup
from starloom.plans.silver import cleanse_sales
from starloom.sources.feeds import INGESTED_AT
from starloom.sources.stores import GOLD, SILVER, ParquetStore

LEDGER = "order_ledger"
# Staging tables overwritten by each batch: incoming entries, and the affected orders' entries before and after it.
ARRIVED = "order_ledger_arrived"
BEFORE = "order_ledger_before"
AFTER = "order_ledger_after"
DAILY_SALES = "daily_sales"
ENTRY_KEY = ("order_number", "order_date", INGESTED_AT)
MEASURES = ("line_count", "quantity", "sales_amount")


def total_by_day(store: ParquetStore, sales: DataFrame) -> DataStreamWriter:
    """Maintain ``gold.daily_sales`` from a stream of raw sales lines."""
    ledger = BucketedTable(store, SILVER, LEDGER, "order_number")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.manifest(SILVER, LEDGER).stamp == batch_id:
            return
        new_df = store.publish(
            SILVER, ARRIVED, _merge_entries(_to_ledger_entries(batch_df))
        )
        ledger_df = (
            ledger.read(ledger.buckets_of(new_df))
            if store.exists(SILVER, LEDGER)
            else new_df.limit(0)
        )
        before_df = store.publish(
            SILVER,
            BEFORE,
            ledger_df.join(new_df.select("order_number"), "order_number", "left_semi"),
        )
        after_df = store.publish(
            SILVER, AFTER, _latest_entries(before_df.unionByName(new_df))
        )
        if store.manifest(GOLD, DAILY_SALES).stamp != batch_id:
            current_totals = (
                [store.read(GOLD, DAILY_SALES)]
                if store.exists(GOLD, DAILY_SALES)
                else []
            )
            totals_and_deltas = [
                *current_totals,
                _signed_deltas(after_df, 1),
                _signed_deltas(before_df, -1),
            ]
            store.rewrite(
                GOLD,
                DAILY_SALES,
                _sum_by_day(union_all(totals_and_deltas)),
                stamp=batch_id,
            )
        ledger.upsert(after_df, stamp=batch_id)

    return cleanse_sales(sales).writeStream.foreachBatch(process_batch)


def _to_ledger_entries(sales_df: DataFrame) -> DataFrame:
    columns = (
        "sls_ord_num",
        "sls_order_dt",
        INGESTED_AT,
        lit(1),
        "sls_quantity",
        "sls_sales",
    )
    return sales_df.select(*columns).toDF(*ENTRY_KEY, *MEASURES)


def _merge_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(*ENTRY_KEY).agg(
        *(total(name).alias(name) for name in MEASURES)
    )


def _latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return one entry per order and day from each order's latest delivery, which may span multiple batches."""
    latest_df = entries_df.groupBy("order_number").agg(
        F.max(INGESTED_AT).alias("latest")
    )
    joined_df = lookup(entries_df, latest_df, "order_number", few_matches=True)
    return _merge_entries(joined_df.filter(col(INGESTED_AT) == col("latest")))


def _signed_deltas(entries_df: DataFrame, sign: int) -> DataFrame:
    measures = ((col(name) * sign).alias(name) for name in MEASURES)
    return entries_df.select("order_date", lit(sign).alias("order_count"), *measures)


def _sum_by_day(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("order_count", *MEASURES))
    return df.groupBy("order_date").agg(*sums).filter(col("line_count") > 0)
