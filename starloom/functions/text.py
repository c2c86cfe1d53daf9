"""String expressions for keys, names and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, translate, trim, upper, when

UNKNOWN = "n/a"


def is_padded(text: Column) -> Column:
    """Check for leading or trailing spaces. Tabs and non-breaking spaces do not count as padding."""
    return text.startswith(" ") | text.endswith(" ")


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than spaces and control characters."""
    return text.rlike(r"[^\x00-\x20]")


def normalise_code(code: Column) -> Column:
    """Trim and uppercase a code for comparison."""
    return upper(trim(code))


def strip_prefix(key: Column, prefix: str, max_length: int) -> Column:
    """Remove one leading ``prefix`` and truncate the rest to ``max_length``. Keys without the prefix are unchanged."""
    return when(
        key.startswith(prefix), key.substr(len(prefix) + 1, max_length)
    ).otherwise(key)


def remove_separators(key: Column, separators: str) -> Column:
    """Delete every occurrence of each character in ``separators``."""
    return translate(key, separators, "")


def map_labels(value: Column, labels: Mapping[str, str]) -> Column:
    """Map a value to its label by exact match, returning null if it is unmapped."""
    return coalesce(*(when(value == code, label) for code, label in labels.items()))


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and padding. Unmapped codes become ``n/a``."""
    return coalesce(map_labels(normalise_code(code), labels), lit(UNKNOWN))


def respell(value: Column, spellings: Mapping[str, str]) -> Column:
    """Trim a value and map it to its canonical spelling. Unmapped values pass through, and blanks become ``n/a``."""
    trimmed = trim(value)
    return coalesce(
        map_labels(trimmed, spellings), nullif(trimmed, lit("")), lit(UNKNOWN)
    )


def coalesce_known(*values: Column) -> Column:
    """Return the first value, in order of source precedence, that is neither null nor ``n/a``; otherwise ``n/a``."""
    return coalesce(*(nullif(value, lit(UNKNOWN)) for value in values), lit(UNKNOWN))
