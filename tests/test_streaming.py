"""Test that streaming output is unaffected by arrival order, micro-batch boundaries and crashes."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from starloom.definitions import load_statement
from starloom.incremental.tables import BucketedTable
from starloom.plans.gold import build_dimensions
from starloom.plans.warehouse import DELIVERY_TABLES, Export
from starloom.sources.csv_files import CsvSource
from starloom.sources.feeds import Feed
from starloom.sources.stores import AUDIT, BRONZE, GOLD, SILVER
from starloom.streaming import daily_sales, jobs, runner
from tests.support import (
    to_multiset,
    configured,
    create_dataframe,
    january_timestamp,
    make_sales_row,
    query_export,
)

STREAMS = {
    "stream_fact_sales": (Feed.SALES, jobs.log_facts, GOLD, jobs.FACT_LOG),
    "stream_daily_sales": (
        Feed.SALES,
        daily_sales.total_by_day,
        GOLD,
        daily_sales.DAILY_SALES,
    ),
    "stream_quality_monitor": (
        Feed.SALES,
        jobs.monitor_sales,
        AUDIT,
        jobs.HOURLY_DEFECTS,
    ),
    "stream_latest_customers": (
        Feed.CUSTOMERS,
        jobs.track_customers,
        SILVER,
        jobs.CURRENT_CUSTOMERS,
    ),
}


@pytest.mark.parametrize("statement", STREAMS)
def test_output_is_unaffected_by_out_of_order_data_and_batch_replay(
    spark, store, odd_export, tmp_path, statement
):
    feed, job, layer, table = STREAMS[statement]
    export = Export(spark, odd_export)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    if job is jobs.log_facts:
        build_dimensions(store, export.silver)
    rows = pq.read_table(export.path(DELIVERY_TABLES[feed]))
    arrival_order = random.Random(5).sample(range(len(rows)), len(rows))

    def write_files_and_run_stream(*parts):
        for part in parts:
            pq.write_table(
                rows.take(arrival_order[part::3]), landing_dir / f"{part}.parquet"
            )
        stream_df = runner.read_deliveries(
            spark, feed, str(landing_dir), files_per_batch=1
        )
        # Hourly windows must align to UTC even when the session time zone has a fractional-hour offset.
        with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
            query = runner.start(job(store, stream_df), store, "job")
            query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress]

    assert write_files_and_run_stream(0, 1) == [0, 1]
    # Delete the last checkpoint commit to simulate a crash between writing a batch and committing it.
    for commit in (tmp_path / "warehouse/streams/job/commits").glob("*1*"):
        commit.unlink()
    assert write_files_and_run_stream(2) == [1, 2]

    expected = query_export(odd_export, load_statement(statement))
    assert to_multiset(
        store.read(layer, table).drop(jobs.BATCH, "bucket_of_16")
    ) == to_multiset(expected)


def test_ingestion_without_input_files_creates_empty_table(store, tmp_path):
    (tmp_path / "landing").mkdir()
    job = jobs.ingest_files(store, CsvSource(Feed.SALES, str(tmp_path / "landing")))
    runner.start(job, store, "job").awaitTermination()
    assert store.read(BRONZE, Feed.SALES).isEmpty()


def test_batch_reads_only_affected_ledger_buckets_and_recovers_from_failed_upsert(
    spark, store, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")

    def run_stream(day=None, orders=()):
        if orders:
            rows = [
                (*make_sales_row(order, quantity=day), january_timestamp(day))
                for order in orders
            ]
            create_dataframe(spark, Feed.SALES.delivery_schema, rows).write.parquet(
                landing_dir, "append"
            )
        job = daily_sales.total_by_day(
            store, runner.read_deliveries(spark, Feed.SALES, landing_dir)
        )
        runner.start(job, store, "job").awaitTermination()

    run_stream(1, [f"O{i}" for i in range(100)])
    for file in tmp_path.glob("warehouse/silver/order_ledger*/bucket*/*.parquet"):
        if "O7" not in pq.read_table(file)["order_number"].to_pylist():
            file.write_text("broken on purpose, so that reading it would fail")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(BucketedTable, "upsert", lambda *_, **__: 1 / 0)
        run_stream(5, ["O7"])
    run_stream()

    assert to_multiset(
        store.read(GOLD, daily_sales.DAILY_SALES).drop("order_date")
    ) == to_multiset([(100, 100, 104, 1040)])
