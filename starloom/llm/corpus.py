"""Shared helpers for corpus operators: reading text, building row keys and applying filter results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from starloom.sources.scratch import materialise

# Narrow tables with up to this many rows are broadcast to avoid shuffling the document text.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a join key from the document id and a hash of the text. It works even with null or duplicate ids."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it is small enough. Larger ones join by shuffle."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in the materialised ``excluded_keys``, preserving all columns."""
    return _join_on_row_key(docs, excluded_keys, "left_anti")


def apply_dedup_results(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``dedup_results``, which has a ``row_key`` and ``kept`` flag for every row.

    Among rows with the same id and text, at most one is kept.
    """
    by_key = dedup_results.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialise(by_key.filter(~col("kept") | (col("rows") > 1)))
    unique_docs = exclude_rows(docs, affected_keys)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = _join_on_row_key(docs, duplicate_keys, "left_semi")
    keyed = duplicate_docs.select(
        row_key(duplicate_docs).alias("row_key"), struct("*").alias("row")
    )
    return unique_docs.union(
        keyed.groupBy("row_key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _join_on_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys_df.select("row_key"))
    return docs.join(keys, row_key(docs) == keys["row_key"], how)
