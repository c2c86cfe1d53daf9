"""Helpers for building small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_dataframe, sample_export_path

SCHEMA = "doc_id long, text string"
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    row row_key key node count spans names posting start label verdict score kept keeper component order slice shard
    slot length text_sha256 token_ids n_tokens weight features part step end
""".split()
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add dummy columns to check that operators ignore them and tolerate column name collisions."""
    return rows.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in rows.columns}
    )


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``doc_id, text`` pairs, with clashing columns added."""
    return with_clashing_columns(create_dataframe(spark, SCHEMA, rows))


def evaluate_column(
    spark: SparkSession, column: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate a column expression over ``text`` and return the results in input order."""
    return [
        value
        for _, value in sorted(
            corpus(spark, enumerate(texts)).select("doc_id", column).collect()
        )
    ]


def write_corpus_folder(folder, rows: Iterable[Sequence]) -> str:
    """Write ``doc_id, text`` pairs to ``documents.parquet`` in ``folder`` and return the folder path."""
    pq.write_table(
        create_arrow_table(StructType.fromDDL(SCHEMA), rows),
        folder / "documents.parquet",
    )
    return str(folder)


def read_sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_export_path(scale)}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random seven-letter words that are unlikely to repeat."""
    return ["".join(rng.choices("bcdfgklmnprstaeiou", k=7)) for _ in range(count)]


def sha256_hex(text: str) -> str:
    """Return the SHA-256 hex digest of a string."""
    return sha256(text.encode()).hexdigest()


def span_summary(spans: list[tuple[str, int, int]], kinds: Sequence[str]) -> tuple:
    """Return the per-kind counts and digest expected in a span report for these spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for kind, start, end in sorted_spans
    )
    return *(sum(span[0] == kind for span in spans) for kind in kinds), sha256_hex(
        serialised_spans
    )
