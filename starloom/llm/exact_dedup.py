"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one entry for each text ever seen. Each batch is
reduced to its distinct digests and sort-merge joined with the index, and new digests are appended. Neither the
texts nor the index are ever shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    regexp_replace,
    sha2,
    struct,
)

from starloom.llm.corpus import apply_dedup_results, row_key, sanitise_text
from starloom.operators.lookup import lookup
from starloom.sources.files import SharedPath
from starloom.sources.scratch import materialise, scratch_folder

_INDEX_SCHEMA = "text_sha256 string, keeper struct<doc_id: long, text_hash: long>"


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the text with all ASCII whitespace removed."""
    return sha2(regexp_replace(sanitise_text(text), r"[\x20\x09-\x0D]+", ""), 256)


class DigestIndex:
    """Persistent index from text digest to canonical document. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        """Open the index at ``path``, or create it with ``buckets`` buckets (default: one per shuffle partition)."""
        self._spark = spark
        self._entries = SharedPath(spark, f"{path}/entries")
        layout = SharedPath(spark, f"{path}/layout.json")
        if not layout.exists():
            self._entries.make_folder()
            layout.write_text(
                json.dumps(
                    {
                        "buckets": buckets
                        or int(spark.conf.get("spark.sql.shuffle.partitions"))
                    }
                )
            )
        self.buckets = int(json.loads(layout.read_text())["buckets"])

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index that lasts for the lifetime of the Spark application."""
        return cls(spark, scratch_folder(spark, "digests"))

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch of documents to the index and return a deduplication result for each row.

        A text indexed by an earlier batch keeps its canonical document. Among new duplicates, the one with the
        most code points is kept, with ties broken by lowest id, nulls last. The operation is idempotent: adding a
        batch again returns the same results and appends nothing, so an interrupted run can safely be retried.

        Null, empty and whitespace-only texts are duplicates of each other, and long texts are hashed in full.
        Rows with the same id and text each count towards the group size and get the same result. Other columns
        are ignored, and an empty batch returns no rows.

        Returns:
            ``doc_id``; ``keep_id``, the canonical document's id; ``group_size``, the number of rows with this
            digest in the batch; ``kept``; ``text_sha256``; and ``row_key``.
        """
        digests = materialise(
            docs.select(
                row_key(docs).alias("row_key"),
                text_digest("text").alias("text_sha256"),
                length(sanitise_text()).alias("length"),
            )
        )
        sort_key = struct(-col("length"), isnull("row_key.doc_id"), "row_key")
        groups = materialise(
            digests.groupBy("text_sha256").agg(
                F.min(sort_key)["row_key"].alias("keeper"),
                count("*").alias("group_size"),
            )
        )
        with self._as_table() as table:
            self._append(self._unseen(groups, table), table)
            canonical = materialise(
                groups.drop("keeper").join(
                    self._spark.table(table).hint("merge"), "text_sha256"
                )
            )
        return lookup(digests, canonical, "text_sha256", few_matches=True).select(
            "row_key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("row_key") == col("keeper")).alias("kept"),
            "text_sha256",
            "row_key",
        )

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to ``path``, compacting each bucket's per-batch files into one sorted file."""
        new_index = DigestIndex(self._spark, path, buckets or self.buckets)
        with self._as_table() as source, new_index._as_table() as target:
            new_index._append(
                new_index._unseen(self._spark.table(source), target), target
            )
        return new_index

    def _unseen(self, entries: DataFrame, table: str) -> DataFrame:
        return entries.join(
            self._spark.table(table).hint("merge"), "text_sha256", "left_anti"
        )

    def _append(self, entries: DataFrame, table: str) -> None:
        entries.select("text_sha256", "keeper").repartition(
            self.buckets, "text_sha256"
        ).write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table, since Spark reads bucketing only from its catalog."""
        table = f"digest_index_{uuid4().hex}"
        location = self._entries.qualified().replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Add the documents to ``index`` (default: an empty one) and drop exact duplicates, preserving all columns."""
    return apply_dedup_results(
        docs, (index or DigestIndex.temporary(docs.sparkSession)).add(docs)
    )
