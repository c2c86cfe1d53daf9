"""Streaming jobs. Each takes a stream of raw rows and returns a writer for ``runner.start``.

Orders can arrive months late and deliveries out of order, so the jobs use no watermarks and never drop late
data. Spark replays the last micro-batch after a crash, so every sink is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    input_file_name,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.conditions import is_distinct_from
from starloom.functions.literals import array_literal
from starloom.incremental.tables import BucketedTable
from starloom.plans.bronze import loaded_files, stamp_lineage
from starloom.plans.gold import DIMENSIONS, fact_sales
from starloom.plans.silver import (
    CUSTOMER_PRECEDENCE,
    cleanse_sales,
    sales_cleansing_expressions,
    standardise_customers,
)
from starloom.quality.suites import has_invalid_amounts, has_invalid_dates
from starloom.sources.csv_files import CsvSource
from starloom.sources.feeds import INGESTED_AT, Feed
from starloom.sources.stores import AUDIT, BRONZE, GOLD, SILVER, ParquetStore

BATCH = "batch"
FACT_LOG = "fact_sales_log"
CURRENT_CUSTOMERS = "current_customers"
CUSTOMER_CHANGES = "last_customer_changes"
HOURLY_DEFECTS = "hourly_sales_defects"


def ingest_files(store: ParquetStore, source: CsvSource) -> DataStreamWriter:
    """Append each new CSV file to the feed's bronze table with an ingestion timestamp.

    Files loaded by the last full refresh are skipped, so stop this job while a refresh is running.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.manifest(BRONZE, source.feed).stamp != batch_id:
            loaded_file = explode(
                array_literal(loaded_files(store, source.feed), "string")
            ).alias("file")
            new_df = batch_df.join(
                batch_df.sparkSession.range(1, numPartitions=1).select(loaded_file),
                "file",
                "left_anti",
            )
            store.append(BRONZE, source.feed, new_df.drop("file"), stamp=batch_id)

    stream_df = stamp_lineage(source.read_stream(store.spark), source.path)
    if not store.exists(BRONZE, source.feed):
        store.create_empty(BRONZE, source.feed, stream_df.schema)
    return stream_df.withColumn("file", input_file_name()).writeStream.foreachBatch(
        append_batch
    )


def log_facts(store: ParquetStore, sales: DataFrame) -> DataStreamWriter:
    """Cleanse sales lines, look up their keys in the stored dimensions and append them to ``gold.fact_sales_log``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts_df = fact_sales(
            batch_df, *(store.read(GOLD, name) for name in DIMENSIONS), INGESTED_AT
        )
        store.replace_partition(GOLD, FACT_LOG, facts_df, BATCH, batch_id)

    return cleanse_sales(sales).writeStream.foreachBatch(append_batch)


def current_customers(store: ParquetStore) -> BucketedTable:
    """Return the bucketed table maintained by ``track_customers``."""
    return BucketedTable(store, SILVER, CURRENT_CUSTOMERS, "cst_id")


def track_customers(store: ParquetStore, records: DataFrame) -> DataStreamWriter:
    """Maintain ``silver.current_customers`` from a stream of raw customer records.

    Each row holds a customer's highest-precedence record, record count and last delivery time. The streaming
    state is one row per customer, and each batch rewrites only the buckets of the affected customers.
    """

    def upsert_batch(changes_df: DataFrame, _: int) -> None:
        # Stage the changes first: the upsert reads them twice, and each read of the batch would update the state again.
        current_customers(store).upsert(
            store.publish(SILVER, CUSTOMER_CHANGES, changes_df)
        )

    latest_df = (
        standardise_customers(records)
        .groupBy("cst_id")
        .agg(
            F.max(struct(*CUSTOMER_PRECEDENCE)).alias("record"),
            count("*").alias("record_count"),
            F.max(INGESTED_AT).alias("last_delivered_at"),
        )
        .select("*", "record.*")
        .select(*Feed.CUSTOMERS.columns, "record_count", "last_delivered_at")
    )
    return latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def monitor_sales(store: ParquetStore, sales: DataFrame) -> DataStreamWriter:
    """Count defects per UTC ingestion hour in ``audit.hourly_sales_defects``. The state is one row per hour."""
    has_order_number = col("sls_ord_num").isNotNull()
    defects = {
        "dropped_lines": ~has_order_number,
        "undated_lines": has_order_number & col("sls_order_dt").isNull(),
        "repaired_amounts": has_order_number
        & is_distinct_from(col("sls_sales"), col("raw_amount")),
        "bad_dates": has_order_number & has_invalid_dates(),
        "bad_amounts": has_order_number & has_invalid_amounts(),
    }
    hourly_df = (
        sales.withColumns(
            {"raw_amount": col("sls_sales"), **sales_cleansing_expressions()}
        )
        .groupBy(window(INGESTED_AT, "1 hour"))
        .agg(
            count("*").alias("line_count"),
            *(count_if(cond).alias(name) for name, cond in defects.items()),
        )
        .select(col("window.start").alias("hour_start"), "line_count", *defects)
    )
    writer = hourly_df.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda counts_df, _: store.replace(AUDIT, HOURLY_DEFECTS, counts_df)
    )
