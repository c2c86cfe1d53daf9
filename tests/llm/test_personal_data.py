"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from starloom.llm.personal_data import (
    passes_luhn,
    passes_mod_97,
    find_personal_data_spans,
)
from starloom.llm.queries import personal_data_report
from starloom.llm.spans import redact
from tests.llm.support import (
    corpus,
    write_corpus_folder,
    read_sample_rows,
    span_summary,
)
from tests.support import to_multiset


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def luhn(digits):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 14 <= len(extract_digits(span)) <= 19
        and luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_spans(spark, *texts):
    rows = (
        corpus(spark, enumerate(texts))
        .select("doc_id", find_personal_data_spans("text"))
        .collect()
    )
    return [
        [
            (span.kind, texts[doc_id][span.start : span.end], span.score)
            for span in spans
        ]
        for doc_id, spans in sorted(rows)
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"..@@ -+(_%é🙂\n",
        "a",
        "b.org",
        "1",
        "0255",
        "256",
        "1.2",
        "4111111111111111",
        "+1 555",
        " order ",
    ]
    texts = [text for (text,) in read_sample_rows("sf0.01", "documents", "text")]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(3000)] + [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    expected = [
        (doc_id, *span_summary(reference_spans(text), list(REFERENCE_RULES)))
        for doc_id, text in enumerate(texts)
    ]

    assert all(sum(row[column] for row in expected) > 10 for column in range(1, 5))
    assert to_multiset(
        personal_data_report(
            spark, write_corpus_folder(tmp_path, enumerate(texts))
        ).drop("spans")
    ) == to_multiset(expected)


def test_checksums_detect_single_digit_errors():
    for is_valid, number in (
        (passes_luhn, "4111111111111111"),
        (passes_mod_97, "DE89370400440532013000"),
    ):
        corrupted = (
            number[:i] + str((int(number[i]) + 3) % 10) + number[i + 1 :]
            for i in range(2, len(number))
        )
        assert is_valid(number) and not any(map(is_valid, corrupted))


def test_validates_iban_and_ipv6_matches(spark):
    texts = (
        "pay DE89 3704 0044 0532 0130 00 today",
        "DE88370400440532013000",
        "from 2001:db8::1, at 12:30:45",
    )
    assert detect_pii_spans(spark, *texts) == [
        [("iban", texts[0][4:31], 0.8)],
        [],
        [("ipv6", "2001:db8::1", 0.6)],
    ]


def test_context_words_adjust_score(spark):
    scores = detect_pii_spans(
        spark,
        "Version 10.0.0.1",
        "10.0.0.1",
        "10.0.0.1 is the SERVER",
        "server" + " " * 60 + "10.0.0.1",
    )
    assert [score for ((_, _, score),) in scores] == [0.4, 0.6, 0.95, 0.6]


def test_low_confidence_patterns_require_context(spark):
    texts = (
        "SSN 123-45-6789",
        "part 123-45-6789",
        "SSN 666-45-6789",
        "call (202) 555-0143",
        "lot 202-555-0143",
    )
    assert [
        [kind for kind, *_ in spans] for spans in detect_pii_spans(spark, *texts)
    ] == [["ssn"], [], [], ["local_phone"], []]


def test_long_repetitive_texts_are_fully_scanned_in_one_pass(spark):
    texts = [
        fragment * 1_000_000 + " ; a@b.org" for fragment in ("a", "7", "7 ", "a.")
    ] + ["0" * 9000 + "1.2.3.4"]
    assert [spans[-1][0] for spans in detect_pii_spans(spark, *texts)] == [
        "email"
    ] * 4 + ["ip"]


def test_redaction_uses_code_point_offsets_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "🙂 a@b.org, x@10.0.0.1 é"),
        (1, "🙂 a@b.org, x@10.0.0.1 é"),
        (None, None),
        (3, ""),
    ]
    redacted = redact("text", find_personal_data_spans("text"))
    assert to_multiset(corpus(spark, rows).select("doc_id", redacted)) == to_multiset(
        [(1, "🙂 <EMAIL>, <EMAIL> é")] * 2 + rows[2:]
    )
    assert corpus(spark, []).select(redacted).collect() == []
