"""Entry points that run each streaming job on an export folder.

The folder's deliveries are replayed in two runs. The job stops after processing the first set of deliveries,
then restarts from its checkpoint once the second set has arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starloom.plans.gold import build_dimensions
from starloom.plans.warehouse import Export
from starloom.sources.csv_files import restore_files
from starloom.sources.feeds import Feed
from starloom.sources.scratch import scratch_folder
from starloom.sources.stores import AUDIT, BRONZE, GOLD, ParquetStore
from starloom.streaming import daily_sales, jobs, runner


def stream_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived sales files into bronze: one file first, then the rest after a restart."""
    store = ParquetStore.temporary(spark)
    landing_dir = scratch_folder(spark, "landing")
    lines_df = Export(spark, folder).feed_lines().filter(col("feed") == Feed.SALES)
    in_first_file = col("file_name").eqNullSafe(
        lines_df.agg(F.min("file_name")).first()[0]
    )
    for run_df in (lines_df.filter(in_first_file), lines_df.filter(~in_first_file)):
        source = restore_files(run_df, Feed.SALES, landing_dir)
        runner.start(
            jobs.ingest_files(store, source), store, Feed.SALES
        ).awaitTermination()
    return store.read(BRONZE, Feed.SALES)


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming sales lines to a fact log, looking up keys in prebuilt dimension tables."""
    export = Export(spark, folder)
    store = ParquetStore.temporary(spark)
    build_dimensions(store, export.silver)
    _replay_deliveries(export, Feed.SALES, store, jobs.log_facts)
    return store.read(GOLD, jobs.FACT_LOG).drop(jobs.BATCH)


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's latest cleansed record from a stream of deliveries."""
    store = ParquetStore.temporary(spark)
    _replay_deliveries(
        Export(spark, folder), Feed.CUSTOMERS, store, jobs.track_customers
    )
    return jobs.current_customers(store).read()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily sales totals using only the latest delivery of each order."""
    store = ParquetStore.temporary(spark)
    _replay_deliveries(
        Export(spark, folder), Feed.SALES, store, daily_sales.total_by_day
    )
    return store.read(GOLD, daily_sales.DAILY_SALES)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales defects per ingestion hour so that bad deliveries are visible immediately."""
    store = ParquetStore.temporary(spark)
    _replay_deliveries(Export(spark, folder), Feed.SALES, store, jobs.monitor_sales)
    return store.read(AUDIT, jobs.HOURLY_DEFECTS)


def _replay_deliveries(
    export: Export,
    feed: Feed,
    store: ParquetStore,
    job: Callable[[ParquetStore, DataFrame], DataStreamWriter],
) -> None:
    landing_dir = scratch_folder(store.spark, "landing")
    writer = job(store, runner.read_deliveries(store.spark, feed, landing_dir))
    for run_df in export.delivery_runs(feed):
        run_df.write.parquet(landing_dir, "append")
        runner.start(writer, store, job.__name__).awaitTermination()
