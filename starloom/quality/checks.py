"""Data quality check types, and suites that run them together.

A check returns its violations as a DataFrame and passes if there are none. A condition that evaluates to
null does not count as a violation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from starloom.functions.conditions import any_of
from starloom.operators.frames import union_all
from starloom.operators.lookup import flag_orphan_keys
from starloom.operators.profiling import (
    distinct_values,
    preview_rows,
    key_counts,
    row_count,
)
from starloom.sources.scratch import materialise_all
from starloom.sources.stores import TableReader

SAMPLE_ROWS = 20


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A named data quality rule for one table."""

    name: str
    table: str

    @abstractmethod
    def violations(self, read_table: TableReader) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Report each row matching ``broken`` as a violation, selecting the ``columns`` that exist in the table.

    ``columns`` must include every column that ``broken`` references.
    """

    broken: Column
    columns: Sequence[str]

    def violations(self, read_table: TableReader) -> DataFrame:
        df = read_table(self.table)
        return df.filter(self.broken).select(_existing_columns(self.columns, df))

    def tally(self) -> Column:
        """Return the violation count as an aggregate expression, which can share a scan with other checks."""
        return count_if(self.broken)


@dataclass(frozen=True, eq=False)
class ValueCheck(RowCheck):
    """Report one violation per distinct combination of ``columns`` among the rows matching ``broken``."""

    def violations(self, read_table: TableReader) -> DataFrame:
        return distinct_values(read_table(self.table).filter(self.broken), self.columns)

    def tally(self) -> Column:
        # Use a struct, since count_distinct would otherwise skip combinations that contain a null.
        return count_distinct(when(self.broken, struct(*self.columns)))


@dataclass(frozen=True, eq=False)
class UniqueKeyCheck(Check):
    """Check that ``key`` is unique and, if ``required``, not null. Each failing key value is one violation."""

    key: str
    required: bool = True

    def violations(self, read_table: TableReader) -> DataFrame:
        is_missing = col(self.key).isNull() & lit(self.required)
        return key_counts(read_table(self.table), [self.key]).filter(
            (col("row_count") > 1) | is_missing
        )


@dataclass(frozen=True, eq=False)
class ForeignKeyCheck(Check):
    """Check that each foreign key exists in its table in ``parents``. Violations show the keys and ``columns``."""

    parents: Mapping[str, str]
    columns: Sequence[str]

    def flagged(self, read_table: TableReader) -> DataFrame:
        """Return all rows, key columns first, with ``orphaned`` set if any foreign key is null or unmatched."""
        df = read_table(self.table)
        parent_keys = {
            key: read_table(parent).select(key) for key, parent in self.parents.items()
        }
        flagged_df = flag_orphan_keys(df, parent_keys, numbered=True)
        is_orphan = any_of(col(f"{key}_dangles") for key in self.parents)
        output_columns = dict.fromkeys(
            [*self.parents, *_existing_columns(self.columns, df)]
        )
        return flagged_df.select(*output_columns, is_orphan.alias("orphaned"))

    def violations(self, read_table: TableReader) -> DataFrame:
        return self.flagged(read_table).filter("orphaned").drop("orphaned")


class Suite:
    """The checks for one layer, bound to its tables. Checks never modify a table."""

    def __init__(
        self, layer: str, checks: Iterable[Check], read_table: TableReader
    ) -> None:
        self.layer = layer
        self.checks = {check.name: check for check in checks}
        self._tables = cache(read_table)
        self._violations: dict[str, DataFrame] = {}

    def violations(self, name: str) -> DataFrame:
        """Return the violations of the named check."""
        if name not in self._violations:
            self._violations[name] = self.checks[name].violations(self._tables)
        return self._violations[name]

    def evaluated(self) -> Suite:
        """Run the checks eagerly and materialise violations in scratch space, for reuse by counts and samples.

        Row checks on the same table share one scan. The returned suite does not read the source tables again.
        """
        row_checks, other_names = defaultdict(list), []
        for name, check in self.checks.items():
            if isinstance(check, RowCheck):
                row_checks[check.table].append(check)
            else:
                other_names.append(name)
        failing_dfs = [
            _filter_failing_rows(self._tables(table), checks)
            for table, checks in row_checks.items()
        ]
        materialised = materialise_all(*failing_dfs, *map(self.violations, other_names))

        suite = Suite(
            self.layer,
            self.checks.values(),
            dict(zip(row_checks, materialised)).__getitem__,
        )
        suite._violations.update(zip(other_names, materialised[len(failing_dfs) :]))
        return suite

    def report(self) -> DataFrame:
        """Return each check's violation count and pass/fail status. Row checks on the same table share one scan."""
        counts, aggs_by_table = [], defaultdict(list)
        for name, check in self.checks.items():
            if isinstance(check, RowCheck):
                aggs_by_table[check.table].append(check.tally().alias(name))
            else:
                counts.append(
                    row_count(self.violations(name), "violations", check_name=name)
                )
        for table, aggs in aggs_by_table.items():
            counts.append(
                self._tables(table)
                .agg(*aggs)
                .unpivot([], None, "check_name", "violations")
            )
        return union_all(counts).select(
            lit(self.layer).alias("layer"),
            "check_name",
            "violations",
            (col("violations") == 0).alias("passed"),
        )

    def samples(
        self, size: int = SAMPLE_ROWS, report: DataFrame | None = None
    ) -> DataFrame:
        """Return each failed check's first ``size`` sorted violations as untruncated JSON, with its ``report`` count."""
        report = self.report() if report is None else report
        previews = (
            preview_rows(self.violations(name), size).withColumn(
                "check_name", lit(name)
            )
            for name in self.checks
        )
        samples = (
            union_all(previews)
            .toDF("sample_no", "offending_row", "check_name")
            .join(report, "check_name")
        )
        return samples.select(
            "layer", "check_name", "sample_no", "violations", "offending_row"
        )


def _filter_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    output_columns = {name for check in checks for name in check.columns}
    return df.filter(any_of(check.broken for check in checks)).select(
        _existing_columns(sorted(output_columns), df)
    )


def _existing_columns(columns: Sequence[str], df: DataFrame) -> list[str]:
    return [name for name in columns if name in df.columns]
