"""Registry of jobs by name. Each job takes a SparkSession and a folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.identity import queries as identity
from starloom.incremental import queries as incremental
from starloom.models import queries as models
from starloom.plans import queries as plans
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.streaming import queries as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, incremental, streaming, reports, identity, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
