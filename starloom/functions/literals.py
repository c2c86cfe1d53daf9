"""Literals that are too large to build element by element."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from plain values. Unlike ``lit``, this sends the whole array in one JVM call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
