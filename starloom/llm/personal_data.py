"""PII detection: regexes find candidate spans, validators check them, and context words adjust the score."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_like, when

from starloom.llm.corpus import sanitise_text
from starloom.llm.workers import batch_udf

MIN_SCORE = 0.4
CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.35, 0.2

# Context words that indicate a number is probably a false positive.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build example invoice isbn order release sample serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class Recogniser:
    """Detector for one kind of personal data.

    Attributes:
        pattern: regex for non-overlapping candidate spans, matched left to right. Substrings of a span that fails
            validation are not retried.
        confirms: checksum or range validator for a candidate span.
        score: base confidence of a validated span, before context adjustments.
        context: lowercase words that raise the score when they appear nearby.
        needs: a character class present in every span, used as a prefilter. Texts without it never leave the JVM.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: frozenset[str]
    needs: str = "[0-9]"

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield ``(kind, start, end, score)`` for each validated span in the text."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                window = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                words = set(_WORD.findall(window.lower()))
                score = (
                    self.score
                    + SUPPORT * bool(words & self.context)
                    - DOUBT * bool(words & NEGATIVE_CONTEXT_WORDS)
                )
                yield self.kind, start, end, round(min(score, 1.0), 2)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits end in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a plausible length and a valid mod-97 checksum."""
    compact = account.replace(" ", "")
    rearranged = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    )


def _extract_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def _is_card(span: str) -> bool:
    return 14 <= len(digits := _extract_digits(span)) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 10 <= len(_extract_digits(span)) <= 15


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        return not ipaddress.IPv6Address(span).is_reserved
    except ValueError:
        return False


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_NETWORK_WORDS = frozenset("address client host ip login server".split())
_PHONE_WORDS = frozenset(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
)

# Every validated span of these kinds reaches MIN_SCORE regardless of context. The lookbehinds do not affect the
# matches: they only prevent a long run of letters or digits from being rescanned from every position.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=bool,
        score=0.85,
        context=frozenset("contact correo courriel email mail write".split()),
        needs="@",
    ),
    Recogniser(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.6, _NETWORK_WORDS
    ),
    Recogniser(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        _is_card,
        score=0.65,
        context=frozenset(
            "amex card carte credit debit karte mastercard tarjeta visa".split()
        ),
    ),
    Recogniser("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.65, _PHONE_WORDS),
)
# Kinds with a base score below MIN_SCORE are reported only when a context word raises the score.
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        passes_mod_97,
        score=0.8,
        context=frozenset("account bank compte cuenta iban konto transfer".split()),
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        score=0.6,
        context=_NETWORK_WORDS,
        needs=":",
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        score=0.3,
        context=frozenset("security social ssn taxpayer".split()),
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+(]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _is_phone,
        score=0.3,
        context=_PHONE_WORDS,
    ),
)


def find_personal_data_spans(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the personal data spans in the full text as ``array<struct<kind, start, end, score>>``.

    Spans are sorted by start offset, with ties in the order of ``recognisers``. Spans of different kinds may overlap.
    A null or empty text has no spans, and runtime is linear in the text length. Rows are scanned independently and
    no other column is affected, so duplicate rows get identical spans and an empty DataFrame stays empty.
    """

    def find_spans(text: str) -> list[tuple[str, int, int, float]]:
        spans = (span for recogniser in recognisers for span in recogniser.spans(text))
        return sorted(
            (span for span in spans if span[3] >= min_score), key=itemgetter(1)
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) if text else [] for text in texts.to_pylist()],
            pa.list_(_SPAN_TYPE),
        )

    passes_prefilter = regexp_like(
        text, lit(f"[{''.join(sorted({r.needs for r in recognisers}))}]")
    )
    scan_udf = batch_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long, score: double>>"
    )
    return scan_udf(when(passes_prefilter, sanitise_text(text)))
