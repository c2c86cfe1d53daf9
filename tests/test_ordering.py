"""Test row numbering, running totals, deduplication and validity ranges against plain Python references."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from starloom.operators.frames import RUN_LENGTH, explode_sequence
from starloom.operators.latest import keep_latest
from starloom.operators.numbering import number_rows, running_total
from starloom.operators.validity import PERIOD_DAYS, close_validity_ranges, join_as_of
from tests.support import to_multiset, create_dataframe, get_query_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

VERSION_SCHEMA = "key string, start date, tie int"


def nulls_first(row):
    return [(value is not None, value) for value in row]


def day(offset):
    return date(2020, 1, 1) + timedelta(days=offset)


def generate_version_rows(count=600):
    """Generate random rows with a hot key, many ties, exact duplicates and nulls in every column."""
    choice = random.Random(1).choice
    start_dates = [None, *(day(offset) for offset in (0, 1, 2, 63, 64, 400, 3000))]
    rows = [
        (
            choice(["hot"] * 5 + [None, "", "a", "é", "🙂"]),
            choice(start_dates),
            choice([None, 1, 2, 3]),
        )
        for _ in range(count)
    ]
    return [*rows, ("undated", None, 1), ("undated", None, 2), ("single", day(5), 1)]


def compute_expected_end_dates(rows):
    for _, history in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        for row, next_row in pairwise([*history, (None, None, None)]):
            yield (*row, next_row[1] and next_row[1] - timedelta(days=1))


@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_are_numbered_in_order_without_gaps(spark, partitions):
    df = create_dataframe(spark, VERSION_SCHEMA, generate_version_rows()).repartition(
        partitions
    )
    expected = [
        (number, *row)
        for number, row in enumerate(
            sorted(generate_version_rows(), key=nulls_first), 2**40
        )
    ]
    assert to_multiset(
        number_rows(df, df.columns, "number", first=2**40)
    ) == to_multiset(expected)


def test_number_rows_splits_identical_rows_across_tasks(spark):
    numbered_df = number_rows(
        spark.range(8000, numPartitions=8).select(lit("same").alias("text")),
        ["text"],
        "number",
    )
    assert to_multiset(numbered_df.select("number")) == to_multiset(
        (number,) for number in range(1, 8001)
    )
    assert len(numbered_df.inputFiles()) >= 4


def test_number_rows_handles_empty_input(spark):
    assert number_rows(
        create_dataframe(spark, VERSION_SCHEMA, []), ["key"], "number"
    ).isEmpty()


def test_running_total_accumulates_across_range_partitions(spark):
    weights = random.Random(2).choices(range(-5, 2**33), k=500)
    totals_df = running_total(
        create_dataframe(spark, "place int, weight long", enumerate(weights)),
        ["place"],
        "weight",
        "total",
    )
    assert to_multiset(totals_df.select("place", "total")) == to_multiset(
        enumerate(accumulate(weights))
    )


def test_keep_latest_deduplicates_by_key_with_partial_limit_before_shuffle(spark):
    latest_df = keep_latest(
        create_dataframe(spark, VERSION_SCHEMA, generate_version_rows()),
        ["key"],
        ["start", "tie"],
    )
    assert to_multiset(latest_df) == to_multiset(
        {
            row[0]: row for row in sorted(generate_version_rows(), key=nulls_first)
        }.values()
    )
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_end_date_is_day_before_next_version_starts(spark, partitions):
    df = create_dataframe(spark, VERSION_SCHEMA, generate_version_rows()).repartition(
        partitions
    )
    assert to_multiset(
        close_validity_ranges(df, "key", "start", "end", ["tie"])
    ) == to_multiset(compute_expected_end_dates(generate_version_rows()))


@pytest.mark.parametrize(
    "more_versions", [0, 2 * PERIOD_DAYS], ids=["short histories", "a long history"]
)
def test_as_of_join_matches_version_valid_on_event_date(spark, more_versions):
    history = list(
        compute_expected_end_dates(
            [
                *generate_version_rows(40),
                *(("hot", day(3 * i), 9) for i in range(more_versions)),
            ]
        )
    )
    event_dates = [
        None,
        *(
            day(offset)
            for offset in (
                -20_000,
                -1,
                0,
                1,
                2,
                5,
                62,
                63,
                64,
                65,
                399,
                400,
                2999,
                90_000,
            )
        ),
    ]
    events = [
        (key, event_date)
        for key in ("hot", "hot", "a", "", None, "undated", "single", "unknown")
        for event_date in event_dates
    ]

    def find_version(key, event_date):
        candidates = [
            row[1:]
            for row in history
            if key is not None and event_date and row[0] == key and row[1]
        ]
        return next(
            (row for row in candidates if row[0] <= event_date <= (row[2] or date.max)),
            (None, None, None),
        )

    input_dfs = create_dataframe(
        spark, "key string, day date", events
    ), create_dataframe(spark, f"{VERSION_SCHEMA}, end date", history)
    joined_df = join_as_of(*input_dfs, "key", "day", "start", "end")
    assert to_multiset(joined_df) == to_multiset(
        (*event, *find_version(*event)) for event in events
    )


def test_explode_sequence_is_complete_across_chunk_boundaries(spark):
    lengths = [1, RUN_LENGTH, RUN_LENGTH + 1, 3 * RUN_LENGTH - 1]
    exploded_df = explode_sequence(
        create_dataframe(spark, "last long", [(length,) for length in lengths]),
        "last",
        "number",
    )
    assert to_multiset(exploded_df) == to_multiset(
        (length, number) for length in lengths for number in range(1, length + 1)
    )
