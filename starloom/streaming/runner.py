"""Helpers for reading deliveries as a stream and starting checkpointed, resumable streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.sources.feeds import Feed
from starloom.sources.stores import ParquetStore


def read_deliveries(
    spark: SparkSession, feed: Feed, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder's Parquet files as a stream. Set ``files_per_batch`` to rate-limit a large backlog."""
    reader = spark.readStream.schema(feed.delivery_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    writer: DataStreamWriter,
    store: ParquetStore,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` under the store's location.

    The query stops after processing all available data, unless a trigger ``interval`` such as ``"5 minutes"`` is set.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{store.location}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
