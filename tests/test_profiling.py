"""Test that each column profiling task processes only one column."""

from __future__ import annotations

import re

from starloom.operators.profiling import profile_columns
from starloom.sources.scratch import materialise
from tests.support import to_multiset, create_dataframe, get_query_plan


def test_each_column_is_read_once_in_separate_scan(spark):
    profile_df = profile_columns(
        {
            "t": materialise(
                create_dataframe(
                    spark, "a int, b string", [(9, " x"), (10, None), (9, "y")]
                )
            )
        }
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(profile_df)) == [
        "a:int",
        "b:string",
    ]
    assert to_multiset(profile_df) == to_multiset(
        [("t", "a", 3, 0, 2, 0, "9", "10", 2), ("t", "b", 3, 1, 2, 1, " x", "y", 2)]
    )
