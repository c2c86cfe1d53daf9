"""Command-line interface: ``python -m starloom COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from starloom.config import ConfigError, WarehouseConfig, get_jdbc_store
from starloom.incremental.deliveries import MERGES, apply_deliveries
from starloom.incremental.erasure import erase_inactive
from starloom.jobs import JOBS
from starloom.plans.gold import publish_star
from starloom.plans.refresh import (
    FIRST_STEPS,
    LAYER_TABLES,
    Progress,
    QualityError,
    Step,
    print_rows,
    refresh_warehouse,
)
from starloom.plans.warehouse import StoredWarehouse
from starloom.quality.suites import gold_suite, silver_suite, value_profiles
from starloom.session import build_session
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from starloom.sources.stores import BRONZE, GOLD, PREVIEW_ROWS, SILVER, TableStore
from starloom.streaming import daily_sales, jobs, runner

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 300

# The refresh step that completes each layer.
FINAL_STEP_BY_LAYER = {
    BRONZE: Step.BRONZE_TABLES,
    SILVER: Step.SILVER_TABLES,
    GOLD: Step.FACT,
}
STREAMS = {
    "facts": (Feed.SALES, jobs.log_facts),
    "daily_sales": (Feed.SALES, daily_sales.total_by_day),
    "defects": (Feed.SALES, jobs.monitor_sales),
    "customers": (Feed.CUSTOMERS, jobs.track_customers),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for fatal data quality failures and 2 for usage errors."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ConfigError as error:
        parser.error(str(error))
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def refresh(options: argparse.Namespace) -> None:
    """Rebuild the warehouse from its CSV feeds and run both quality suites."""
    config = WarehouseConfig.read(options.config)
    row_counts = refresh_warehouse(
        config.store(_create_session(options)),
        list(config.sources.values()),
        options.run_time,
        first_layer=options.first_layer,
        resume=options.resume,
        strict=options.strict,
        samples=options.samples,
        display=None if options.quiet else print_rows,
    )
    print_rows("stored rows", row_counts, sum(map(len, LAYER_TABLES.values())))


def check(options: argparse.Namespace) -> None:
    """Run data quality checks on a layer's stored tables and show samples of failing rows."""
    tables = _get_store_for_inspection(options).layer(options.layer)
    suite = (
        silver_suite(tables, datetime.now(UTC).date())
        if options.layer == SILVER
        else gold_suite(tables)
    )
    report_df = materialise(suite.report())
    samples_df = materialise(suite.samples(report=report_df)).orderBy(
        "check_name", "sample_no"
    )
    results = {"profiles": value_profiles(tables)} if options.layer == SILVER else {}
    results |= {"checks": report_df, "samples": samples_df}
    for name, df in results.items():
        if options.output:
            df.write.parquet(f"{options.output}/{name}")
        else:
            print_rows(name, df, options.rows)
    if not report_df.filter("NOT passed").isEmpty():
        raise QualityError(f"{options.layer} checks failed")


def preview(options: argparse.Namespace) -> None:
    """Show a few rows from each table in a layer."""
    store = _get_store_for_inspection(options)
    for name in LAYER_TABLES[options.layer]:
        print_rows(
            f"{options.layer}.{name}",
            store.preview(options.layer, name, options.rows),
            options.rows,
        )


def publish(options: argparse.Namespace) -> None:
    """Overwrite the star schema in the configured database with the stored gold tables."""
    spark = _create_session(options)
    publish_star(
        StoredWarehouse(WarehouseConfig.read(options.config).store(spark)).gold,
        get_jdbc_store(spark),
    )


def merge(options: argparse.Namespace) -> None:
    """Store Parquet deliveries in bronze and merge them into silver. Afterwards, run: refresh --from gold."""
    store = WarehouseConfig.read(options.config).parquet_store(_create_session(options))
    _require_finished_step(store, Step.SILVER_TABLES)
    deliveries_df = store.spark.read.schema(options.feed.delivery_schema).parquet(
        options.deliveries
    )
    apply_deliveries(
        store, options.feed, deliveries_df, options.deliveries, datetime.now(UTC)
    )


def erase(options: argparse.Namespace) -> None:
    """Erase names and birthdates from all layers for customers last active before the cutoff date."""
    store = WarehouseConfig.read(options.config).parquet_store(_create_session(options))
    _require_finished_step(store, Step.DIMENSIONS)
    erase_inactive(store, options.cutoff)


def ingest(options: argparse.Namespace) -> None:
    """Append each CSV file in a feed's landing directory to its bronze table exactly once."""
    config = WarehouseConfig.read(options.config)
    store = config.parquet_store(_create_session(options))
    job = jobs.ingest_files(store, config.sources[options.feed])
    runner.start(job, store, options.feed, options.every).awaitTermination()


def stream(options: argparse.Namespace) -> None:
    """Update a table by streaming Parquet deliveries from a landing directory."""
    store = WarehouseConfig.read(options.config).parquet_store(_create_session(options))
    feed, job = STREAMS[options.table]
    if job is jobs.log_facts:
        _require_finished_step(store, Step.DIMENSIONS)
    deliveries_df = runner.read_deliveries(
        store.spark, feed, options.deliveries, options.files_per_batch
    )
    runner.start(
        job(store, deliveries_df), store, options.table, options.every
    ).awaitTermination()


def run(options: argparse.Namespace) -> None:
    """Run one job on a directory, and show its result or write it as Parquet."""
    result_df = JOBS[options.job](_create_session(options), options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        print_rows(options.job, result_df, options.rows)


def list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that can be run on a directory."""
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job)}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.settings))


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _require_finished_step(store: TableStore, step: Step) -> None:
    if not Progress.has_finished(store, step):
        raise ConfigError(
            f"no refresh has finished the step {step}; run or resume one first"
        )


def _get_store_for_inspection(options: argparse.Namespace) -> TableStore:
    """Return the store, only warning if the layer is incomplete, since partially built tables help with debugging."""
    store = WarehouseConfig.read(options.config).store(_create_session(options))
    if not Progress.has_finished(store, FINAL_STEP_BY_LAYER[options.layer]):
        log.warning(
            "no refresh has finished the %s layer, so its tables may not belong together",
            options.layer,
        )
    return store


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A sales warehouse on PySpark."
    )
    parser.add_argument(
        "--config",
        default="warehouse.toml",
        help="the configuration file (default: %(default)s)",
    )
    parser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, which overrides the defaults of this program",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        return command

    command = add_command("refresh", refresh)
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, help="an ISO time (default: now)"
    )
    command.add_argument(
        "--from",
        dest="first_layer",
        choices=FIRST_STEPS,
        default=BRONZE,
        help="keep earlier layers",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep what an interrupted refresh had finished",
    )
    command.add_argument("--strict", action="store_true", help="stop if a check fails")
    add_flag = partial(command.add_argument, action=argparse.BooleanOptionalAction)
    add_flag(
        "--samples",
        default=True,
        help="find, store and show offending rows of the checks that fail",
    )
    add_flag(
        "--quiet", default=False, help="show no previews, profiles or offending rows"
    )

    command = add_command("check", check)
    command.add_argument("layer", choices=[SILVER, GOLD])
    command.add_argument(
        "--rows", type=int, help="show only so many rows of each finding (default: all)"
    )
    command.add_argument(
        "--output", help="write the findings as Parquet to this new folder instead"
    )

    command = add_command("preview", preview)
    command.add_argument("layer", choices=LAYER_TABLES)
    command.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    add_command("publish", publish)

    command = add_command("merge", merge)
    command.add_argument("feed", type=Feed, choices=list(MERGES))
    command.add_argument("deliveries")

    add_command("erase", erase).add_argument(
        "cutoff", type=date.fromisoformat, help="an ISO day"
    )

    interval_help = "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    command = add_command("ingest", ingest)
    command.add_argument("feed", type=Feed, choices=list(Feed))
    command.add_argument("--every", help=interval_help)

    command = add_command("stream", stream)
    command.add_argument("table", choices=STREAMS)
    command.add_argument("deliveries")
    command.add_argument("--every", help=interval_help)
    command.add_argument("--files-per-batch", type=int)

    command = add_command("run", run)
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("folder")
    command.add_argument(
        "--rows",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="0 shows all (default: %(default)s)",
    )
    command.add_argument(
        "--output", help="write the whole result to this new folder instead"
    )

    add_command("jobs", list_jobs)
    return parser
