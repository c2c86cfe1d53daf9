"""Checks on raw CSV text for errors that the permissive bronze load silently ignores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    zeroifnull,
)

from starloom.functions.conditions import concat_true_condition_names
from starloom.functions.literals import array_literal
from starloom.functions.text import has_content
from starloom.operators.frames import filter_computed
from starloom.operators.profiling import key_counts
from starloom.sources.csv_files import (
    DIALECT,
    QUOTED_FIELD_PATTERN,
    truncate_for_parser,
)
from starloom.sources.feeds import TEXT, Feed


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with too few or too many fields, or a value that cannot be parsed as its column's type.

    Each line is parsed with the bronze load's parser, once with the typed schema and once as strings, so this
    check and the load always agree on a value.
    """
    parse_exprs, is_bad = {}, {}
    for feed in Feed:
        string_schema = ", ".join(f"{name} string" for name in feed.columns)
        line = truncate_for_parser(col("line_text"), len(feed.columns))
        for prefix, schema in (
            ("typed", feed.schema.simpleString()),
            ("given", string_schema),
        ):
            parse_exprs[f"{prefix}_{feed}"] = when(
                col("feed") == feed, from_csv(line, schema, DIALECT)
            )
        for name in (field.name for field in feed.schema if field.dataType != TEXT):
            is_bad[name] = (
                col(f"given_{feed}.{name}").isNotNull()
                & col(f"typed_{feed}.{name}").isNull()
            )

    field_count = (
        regexp_count(
            regexp_replace("line_text", f"(?<![^,]){QUOTED_FIELD_PATTERN}", ""),
            lit(","),
        )
        + 1
    )
    validated_df = (
        _filter_known_feeds(lines)
        .filter(_is_data_line())
        .withColumns(parse_exprs)
        .withColumns(
            {
                "surplus": field_count - size(_expected_column_names()),
                "bad_columns": concat_true_condition_names(is_bad),
            }
        )
    )
    count_diff = col("surplus")
    bad_columns = col("bad_columns")
    reason = (
        when(count_diff < 0, "too_few_fields")
        .when(count_diff > 0, "too_many_fields")
        .otherwise("bad_value")
    )
    rejected_df = filter_computed(validated_df, (count_diff != 0) | (bad_columns != ""))
    return rejected_df.select(*lines.columns, reason.alias("reason"), bad_columns)


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's schema. Fields map by position, so drift loads incorrect data."""
    headers = _filter_known_feeds(lines).filter(col("line_no") == 1)
    line_counts = key_counts(lines.filter(_is_data_line()), ["file_name"], "data_lines")
    actual = transform(split(lower("line_text"), ","), lambda name: trim(name))
    expected = _expected_column_names()
    status = (
        when(size(actual) != size(expected), "wrong_count")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("renamed")
    )
    return headers.join(line_counts, "file_name", "left").select(
        "feed",
        "file_name",
        size(actual).alias("field_count"),
        status.alias("status"),
        zeroifnull("data_lines").alias("data_lines"),
    )


def _is_data_line() -> Column:
    return (col("line_no") != 1) & has_content(col("line_text"))


def _filter_known_feeds(lines: DataFrame) -> DataFrame:
    return lines.filter(col("feed").isin(*Feed))


def _expected_column_names() -> Column:
    return coalesce(
        *(
            when(col("feed") == feed, array_literal(feed.columns, "string"))
            for feed in Feed
        )
    )
