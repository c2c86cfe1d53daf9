"""Utilities for reporting and redacting text spans.

Spans are an array of structs whose first fields are ``kind``, ``start`` and ``end``, sorted by start. Offsets are
zero-based code point indices, and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    struct,
    transform,
)

from starloom.llm.workers import batch_udf


def build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise ``doc_id, spans`` as a count per base kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a ``<KIND>`` placeholder. Overlapping spans are merged, and null text stays null."""

    def redact_batch(batch: pa.StructArray) -> pa.Array:
        return pa.array(
            map(_redact_text, *(field.to_pylist() for field in batch.flatten())),
            pa.string(),
        )

    return batch_udf(redact_batch, "string")(struct(make_valid_utf8(text), spans))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
