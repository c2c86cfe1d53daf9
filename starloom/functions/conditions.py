"""Helpers for combining and labelling boolean column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
