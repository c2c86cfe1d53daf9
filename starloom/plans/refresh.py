"""Full refresh: load six CSV feeds through bronze, silver and gold, and run both data quality suites."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from enum import StrEnum, auto
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.dates import as_utc
from starloom.incremental.deliveries import replay_deliveries
from starloom.operators.frames import union_all
from starloom.operators.profiling import row_count
from starloom.plans.bronze import load_bronze
from starloom.plans.gold import DIMENSIONS, GOLD_TABLES, build_dimensions, build_fact
from starloom.plans.silver import build_silver
from starloom.quality.checks import Suite
from starloom.quality.suites import gold_suite, silver_suite, value_profiles
from starloom.sources.csv_files import CsvSource
from starloom.sources.feeds import Feed
from starloom.sources.stores import AUDIT, BRONZE, GOLD, SILVER, TableStore

log = logging.getLogger(__name__)

LAYER_TABLES = {BRONZE: tuple(Feed), SILVER: tuple(Feed), GOLD: GOLD_TABLES}
PROGRESS_TABLE = "refresh_progress"
# The maximum row count that ``DataFrame.show`` accepts.
ALL_ROWS = 2**31 - 1


class Step(StrEnum):
    """Refresh steps in execution order. Each reads only persisted data, so it can be rerun independently."""

    BRONZE_TABLES = auto()
    SILVER_TABLES = auto()
    SILVER_PROFILES = auto()
    SILVER_CHECKS = auto()
    DIMENSIONS = auto()
    FACT = auto()
    GOLD_CHECKS = auto()


# Refresh entry points. Starting from CHECKS keeps the silver tables but reruns their profiles and checks.
CHECKS = "checks"
FIRST_STEPS = {
    BRONZE: Step.BRONZE_TABLES,
    SILVER: Step.SILVER_TABLES,
    CHECKS: Step.SILVER_PROFILES,
    GOLD: Step.DIMENSIONS,
}
# Tables to preview after each step.
PREVIEWS = {
    Step.BRONZE_TABLES: [(BRONZE, feed) for feed in Feed],
    Step.SILVER_TABLES: [(SILVER, feed) for feed in Feed],
    Step.DIMENSIONS: [(GOLD, name) for name in DIMENSIONS],
}

# Callback that shows a title and a DataFrame to the user.
Display = Callable[[str, DataFrame], None]


class QualityError(RuntimeError):
    """Raised when data quality checks fail in strict mode."""


@dataclass
class Progress:
    """How far a store's latest refresh has come. Until it is complete, the tables may not belong together."""

    run_time: str
    paths: dict[str, str]
    finished: list[str]
    complete: bool = False

    @classmethod
    def load(cls, store: TableStore) -> Progress | None:
        """Load the store's checkpoint, or return ``None`` if no refresh has started."""
        state = store.load_state(PROGRESS_TABLE)
        return cls(**state) if state else None

    def save(self, store: TableStore) -> None:
        """Overwrite the store's checkpoint."""
        store.save_state(PROGRESS_TABLE, asdict(self))

    @classmethod
    def has_finished(cls, store: TableStore, step: Step) -> bool:
        """Return whether the step's tables are complete, meaning the latest refresh built or reused them."""
        progress = cls.load(store)
        return progress is not None and step in progress.finished

    def can_resume(self, paths: dict[str, str], run_time: datetime | None) -> bool:
        """Return whether this refresh is incomplete and matches ``paths`` and, if given, ``run_time``."""
        same_time = run_time is None or as_utc(run_time).isoformat() == self.run_time
        return not self.complete and paths == self.paths and same_time


def refresh_warehouse(
    store: TableStore,
    sources: Sequence[CsvSource],
    run_time: datetime | None = None,
    *,
    first_layer: str = BRONZE,
    resume: bool = False,
    strict: bool = False,
    samples: bool = False,
    display: Display | None = None,
) -> DataFrame:
    """Rebuild all 15 tables from the six feeds and return their row counts.

    Check results and value profiles are written to ``audit.silver_checks``, ``audit.silver_profiles`` and
    ``audit.gold_checks``. An interrupted refresh can be rerun without cleanup.

    Args:
        run_time: timestamp used throughout the run; defaults to the current time.
        first_layer: layer to start from, leaving earlier layers unchanged, for instance after a merge into silver.
        resume: reuse the run time and completed steps of an interrupted refresh from the same paths.
            The files must not have changed since.
        strict: raise ``QualityError`` after a suite with a failed check, instead of only reporting it.
        samples: also write samples of failing rows to ``audit.silver_samples`` and ``audit.gold_samples``.
        display: callback that receives the value profiles, the stored failing rows, and a preview of every table
            except the fact table.
    """
    if sorted(source.feed for source in sources) != sorted(Feed):
        raise ValueError(
            f"a refresh needs exactly one source for each of {', '.join(Feed)}"
        )
    paths = {source.feed: source.path for source in sources}
    previous = Progress.load(store)
    if resume and previous and previous.can_resume(paths, run_time):
        progress = previous
    else:
        started_at = as_utc(run_time or datetime.now(UTC))
        progress = Progress(
            started_at.isoformat(), paths, _steps_before(first_layer, previous)
        )

    report = partial(
        report_checks, store, strict=strict, samples=samples, display=display
    )
    steps = _build_steps(
        store, sources, datetime.fromisoformat(progress.run_time), report
    )
    for name, run_step in steps.items():
        if name not in progress.finished:
            progress.save(store)
            log.info("refreshing %s", name)
            run_step()
            progress.finished.append(name)
        if display:
            _display_step(store, name, display)
    progress.complete = True
    progress.save(store)
    return count_table_rows(store)


def count_table_rows(store: TableStore) -> DataFrame:
    """Return the row count of each bronze, silver and gold table."""
    return union_all(
        row_count(store.read(layer, name), layer=layer, table_name=name)
        for layer, names in LAYER_TABLES.items()
        for name in names
    )


def print_rows(title: str, rows: DataFrame, limit: int | None = None) -> None:
    """Print all rows, or the first ``limit``, without truncating values. Usable as a ``Display`` callback."""
    print(title)
    rows.show(limit or ALL_ROWS, truncate=False)


def report_checks(
    store: TableStore,
    suite: Suite,
    *,
    strict: bool = False,
    samples: bool = False,
    display: Display | None = None,
) -> None:
    """Run every check in a suite, write the report and log each result."""
    if samples:
        suite = suite.evaluated()
    report = store.publish(AUDIT, f"{suite.layer}_checks", suite.report())
    results = report.collect()
    for result in results:
        level, status = (
            (logging.INFO, "passed") if result.passed else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "%s check %s %s: %d violations",
            suite.layer,
            result.check_name,
            status,
            result.violations,
        )
    failed_checks = sorted(result.check_name for result in results if not result.passed)
    if samples:
        failing_rows = store.publish(
            AUDIT, f"{suite.layer}_samples", suite.samples(report=report)
        )
        if display and failed_checks:
            display(
                f"offending {suite.layer} rows",
                failing_rows.orderBy("check_name", "sample_no"),
            )
    if strict and failed_checks:
        raise QualityError(f"{suite.layer} checks failed: {', '.join(failed_checks)}")


def _steps_before(layer: str, previous: Progress | None) -> list[str]:
    """Return the steps skipped when starting from ``layer``. Raise if a skipped layer was left incomplete."""
    steps = list(Step)
    skipped = steps[: steps.index(FIRST_STEPS[layer])]
    for upstream in (BRONZE, SILVER):
        if previous and FIRST_STEPS[upstream] in set(skipped).difference(
            previous.finished
        ):
            raise RuntimeError(
                f"the last refresh did not finish the {upstream} tables, so they cannot be kept"
            )
    return skipped


def _display_step(store: TableStore, step: Step, display: Display) -> None:
    for layer, name in PREVIEWS.get(step, []):
        display(f"{layer}.{name}", store.preview(layer, name))
    if step is Step.SILVER_PROFILES and store.exists(AUDIT, "silver_profiles"):
        display(
            "value profiles",
            store.read(AUDIT, "silver_profiles").orderBy("column_name", "column_value"),
        )


def _build_steps(
    store: TableStore,
    sources: Sequence[CsvSource],
    run_time: datetime,
    report: Callable[[Suite], None],
) -> dict[Step, Callable[[], object]]:
    def rebuild_silver() -> None:
        build_silver(store, run_time)
        replay_deliveries(store, run_time)

    silver = store.layer(SILVER)
    return {
        Step.BRONZE_TABLES: lambda: load_bronze(store, sources, run_time),
        Step.SILVER_TABLES: rebuild_silver,
        Step.SILVER_PROFILES: lambda: store.publish(
            AUDIT, "silver_profiles", value_profiles(silver)
        ),
        Step.SILVER_CHECKS: lambda: report(silver_suite(silver, run_time.date())),
        Step.DIMENSIONS: lambda: build_dimensions(store, silver),
        Step.FACT: lambda: build_fact(store, silver),
        Step.GOLD_CHECKS: lambda: report(gold_suite(store.layer(GOLD))),
    }
