"""A trigram inverted index, and the Boolean trigram query that a regular expression implies.

Trigrams are runs of three ASCII characters, lower-cased. A text can match a pattern only if its trigrams satisfy
the pattern's query, so the index prunes a scan without false negatives (Cox, "Regular Expression Matching with a
Trigram Index", 2012).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    size,
    substring,
    when,
)

from starloom.functions.conditions import all_of, any_of
from starloom.llm.corpus import sanitise_text

# A subpattern is expanded to its exact match set only if it matches at most this many strings.
MAX_EXACT_STRINGS = 12
# Texts are split into chunks of this size so that the offset arrays stay bounded for long documents.
CHUNK_BYTES = 4096

# Nested or intersected character classes, and escapes that Java and Python interpret differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether an array of trigrams satisfies the query."""
        return (all_of if self.needs_all else any_of)(
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )


# The result of analysing a subpattern: its exact match set, a trigram query, or None if unconstrained.
_MatchInfo = frozenset[str] | TrigramQuery | None


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if no required trigrams can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError):
        return None


def posting_id(docs: DataFrame) -> Column:
    """Return each document's id in the index. Null or duplicate ids share postings, which only adds candidates."""
    return coalesce(docs["doc_id"].cast("long"), lit(0))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build the postings of a corpus: one ``trigram, posting`` row per distinct trigram of each document.

    Persist them with ``write_index`` to reuse them across scans. If they are queried directly, Spark pushes the
    trigram filter below the shuffle.
    """
    ascii_bytes = lower(regexp_replace(sanitise_text(), r"[^\x00-\x7F]+", " ")).cast(
        "binary"
    )
    texts = docs.select(posting_id(docs).alias("posting"), ascii_bytes.alias("bytes"))
    trigrams = _split_into_chunks(
        _split_into_chunks(texts, CHUNK_BYTES + 2, CHUNK_BYTES), 3, 1
    )
    return trigrams.select(
        col("bytes").cast("string").alias("trigram"), "posting"
    ).distinct()


def write_index(postings: DataFrame, path: str) -> None:
    """Write postings to a new folder, sorted so that a query reads only the row groups of its trigrams."""
    postings.orderBy("trigram", "posting").write.parquet(path)


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each ``posting`` that satisfies at least one query, with the ``names`` of the matching queries."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    grouped = postings.filter(col("trigram").isin(query_trigrams)).groupBy("posting")
    doc_trigrams = grouped.agg(collect_set("trigram").alias("present"))
    names = array(
        *(when(query.holds(col("present")), name) for name, query in queries.items())
    )
    return doc_trigrams.select("posting", array_compact(names).alias("names")).filter(
        size("names") > 0
    )


def _split_into_chunks(df: DataFrame, length: int, step: int) -> DataFrame:
    """Explode ``bytes`` into chunks that start ``step`` apart and contain at least one trigram."""
    last_start = octet_length("bytes") - 2
    starts = explode_outer(
        when(last_start >= 1, sequence(lit(1), last_start, lit(step)))
    )
    exploded = df.withColumn("start", starts).filter(col("start").isNotNull())
    return exploded.select(
        "posting", substring("bytes", "start", length).alias("bytes")
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required: list[_MatchInfo] = []
    exact_strings = frozenset([""])
    for opcode, argument in nodes:
        node_info = _analyse_node(opcode, argument)
        if not isinstance(node_info, frozenset):
            required += [exact_strings, node_info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(node_info) > MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = node_info
        else:
            exact_strings = frozenset(map("".join, product(exact_strings, node_info)))
    return (
        _and_query(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_node(opcode: object, argument: object) -> _MatchInfo:
    match opcode, argument:
        case syntax.LITERAL, code if code < 128:
            return frozenset([chr(code).lower()])
        case syntax.RANGE, (low, high) if high < min(128, low + MAX_EXACT_STRINGS):
            return frozenset(chr(code).lower() for code in range(low, high + 1))
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return frozenset([""])
        case syntax.IN, members:
            return _analyse_alternation([_analyse_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, added_flags, _, body) if (
            not added_flags & re.UNICODE
        ):
            return _analyse_sequence(body)
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT),
            (min_repeats, max_repeats, body),
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([frozenset([""]), _analyse_sequence(body)])
            return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
    return None


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, frozenset) for branch in branches)
        and len(exact_strings := frozenset().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _or_query(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> TrigramQuery | None:
    if not isinstance(known, frozenset):
        return known
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(known)
    )


def _and_query(terms: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    conjuncts = tuple(dict.fromkeys(term for term in terms if term is not None))
    return TrigramQuery(True, conjuncts) if conjuncts else None


def _or_query(terms: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    disjuncts = tuple(dict.fromkeys(terms))
    return None if None in disjuncts else TrigramQuery(False, disjuncts)
