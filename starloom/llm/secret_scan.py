"""Secret scanning using only built-in Spark functions.

Each rule's regex is compiled to a trigram query. A trigram index prefilters the documents, and the regex runs only
on the resulting candidates. A rule with no required trigrams falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.functions.literals import array_literal
from starloom.llm.corpus import broadcast_if_small, sanitise_text
from starloom.llm.trigrams import (
    find_candidates,
    posting_id,
    build_trigram_index,
    build_trigram_query,
)
from starloom.sources.scratch import materialise


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Non-overlapping matches are found from left to right, then dropped if their capture ``group`` is shorter than
    ``min_length`` characters. The reported span always covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules, followed by the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,64}+:[^\s/@]{3,128}+@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Scan for secrets and return ``doc_id, spans`` per row, with spans as ``array<struct<kind, start, end>>``.

    Spans are sorted by start offset, with ties broken by the order of ``rules``. Spans of different kinds may
    overlap. Null or empty texts have no spans, and long texts are not truncated. Rows with null or duplicate ids
    each get the spans of their own text. Other columns are ignored, and empty input returns no rows.

    Args:
        postings: a precomputed index from ``build_trigram_index`` that covers ``docs``. Built on the fly if omitted.
    """
    queries = {
        str(rank): query
        for rank, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    texts = docs.select(
        "doc_id", posting_id(docs).alias("posting"), sanitise_text().alias("text")
    )
    if queries:
        candidates = materialise(
            find_candidates(
                build_trigram_index(docs) if postings is None else postings, queries
            )
        )
        texts = texts.join(broadcast_if_small(candidates), "posting", "left")

    def apply_rule(rank: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("names", str(rank)).eqNullSafe(True)
            if str(rank) in queries
            else lit(True)
        )
        return when(
            is_candidate & col("text").rlike(rule.pattern),
            _find_match_spans(rule, rank),
        ).otherwise(array())

    matches = sort_array(
        concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )
    spans = transform(
        matches,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _find_match_spans(rule: SecretRule, rank: int) -> Column:
    """Return the spans of a rule's matches.

    Spark extracts matches without their offsets, so offsets are derived from prefix sums of match and gap lengths.
    """
    pattern = lit(rule.pattern)
    lengths = transform(
        regexp_extract_all("text", pattern, 0),
        lambda match: F.length(match).cast("long"),
    )
    ends = _prefix_sums(
        zip_with(
            split("text", pattern), lengths, lambda gap, length: F.length(gap) + length
        )
    )
    secrets = regexp_extract_all("text", pattern, rule.group)
    matches = arrays_zip(
        ends.alias("end"), lengths.alias("length"), secrets.alias("secret")
    )
    return transform(
        F.filter(matches, lambda match: F.length(match["secret"]) >= rule.min_length),
        lambda match: struct(
            (match["end"] - match["length"]).alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(rule.kind).alias("kind"),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling in O(n log n). Appending would copy the array for every element."""

    def add_shifted(acc: Column, shift: Column) -> Column:
        updated = transform(
            acc, lambda value, i: value + coalesce(get(acc, i - shift), lit(0))
        )
        return when(shift < size(acc), updated).otherwise(acc)

    return aggregate(
        array_literal([1 << power for power in range(31)], "int"), values, add_shifted
    )
