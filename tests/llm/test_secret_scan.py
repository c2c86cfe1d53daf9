"""Tests for secret scanning and its trigram index. All keys, tokens and passwords are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.queries import secret_report
from starloom.llm.secret_scan import RULES, SecretRule, find_secrets
from starloom.llm.trigrams import (
    CHUNK_BYTES,
    find_candidates,
    build_trigram_index,
    build_trigram_query,
    write_index,
)
from tests.llm.support import (
    PYTHON_OPERATORS,
    corpus,
    write_corpus_folder,
    read_sample_rows,
    span_summary,
)
from tests.support import to_multiset, get_query_plan

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
PATTERNS = [
    r"ab(cd|e)?f[gh]i+jkl",
    r"(foo|ba[rz]){2}x*yz",
    r"(?i)a[^b]cde|fgh.",
    r"x(abc)*y(?=z)z",
    r"[0-3]{4}-end",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def matches_query(text, query):
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def collect_spans(df):
    return to_multiset((row.doc_id, *map(tuple, row.spans)) for row in df.collect())


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [*"==:  \"'é🙂\n", "Token", "PASSWD", "api_key", "apiKey", "to\u212aen"]
    fragments += ["AKIA", "Q7" * 4, "0a1b2c3d", "x-y"]
    texts = [text for (text,) in read_sample_rows("sf0.01", "documents", "text")]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(2000)] + [
        None,
        "",
        "ab",
        "token=secret: abcdefghijklm",
    ]
    expected = [
        (doc_id, *span_summary(reference_spans(text), list(REFERENCE_RULES)))
        for doc_id, text in enumerate(texts)
    ]
    report = secret_report(spark, write_corpus_folder(tmp_path, enumerate(texts)))

    assert all(sum(row[column] for row in expected) > 10 for column in range(1, 4))
    assert to_multiset(report.drop("spans")) == to_multiset(expected)
    assert not any(operator in get_query_plan(report) for operator in PYTHON_OPERATORS)


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES[:2])])
@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_match_satisfies_the_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    query = build_trigram_query(pattern)
    assert query is None or matches_query(text, query)


def test_only_rules_without_mandatory_trigrams_require_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert [
        build_trigram_query(pattern)
        for pattern in ("abc|d", "(abc)?", r"\p{L}abc", "[a[b]]xyz")
    ] == [None] * 4


def test_index_includes_trigrams_across_chunk_boundaries(spark):
    text = "".join(
        random.Random(3).choices(
            "abcdefghijklmnopqrstuvwxyz0123456789", k=2 * CHUNK_BYTES + 3
        )
    )
    expected = {(text[i : i + 3], 7) for i in range(len(text) - 2)}
    assert to_multiset(
        build_trigram_index(corpus(spark, [(7, text.upper()), (8, "ab"), (9, None)]))
    ) == to_multiset(expected)


def test_stored_index_supports_new_rules(spark, tmp_path):
    docs = corpus(spark, [(1, "pin 1234"), (2, "a pin in the hay"), (3, "nothing")])
    write_index(build_trigram_index(docs), str(tmp_path / "index"))
    postings = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"pin \d+")

    assert to_multiset(
        find_candidates(postings, {"pin": build_trigram_query(rule.pattern)}).select(
            "posting"
        )
    ) == to_multiset([(1,), (2,)])
    assert collect_spans(find_secrets(docs, [rule], postings)) == to_multiset(
        [(1, ("pin", 0, 8)), (2,), (3,)]
    )


def test_detects_additional_secret_types_and_handles_edge_case_rows(spark):
    examples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 16,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "://user:wrong@",
    }
    rows = [(None, f"é {secret} ") for secret in examples.values()] + [
        (0, None),
        (1, ""),
        (1, ""),
    ]
    expected = [(None, (kind, 2, 2 + len(secret))) for kind, secret in examples.items()]

    assert collect_spans(find_secrets(corpus(spark, rows))) == to_multiset(
        [*expected, (0,), (1,), (1,)]
    )
    assert find_secrets(corpus(spark, [])).isEmpty()


def test_finds_all_secrets_in_long_text(spark):
    spans = (
        find_secrets(corpus(spark, [(1, "🙂 0123456789abcdef" * 60_000)])).first().spans
    )
    assert [span.start for span in spans] == list(range(2, 18 * 60_000, 18))
