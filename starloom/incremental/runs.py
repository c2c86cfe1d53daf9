"""Incremental warehouse loads, with an audit log of the warehouse state after each run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    sort_array,
    struct,
)

from starloom.functions.amounts import total
from starloom.incremental.deliveries import apply_deliveries
from starloom.operators.frames import union_all
from starloom.plans.gold import FACT_SALES
from starloom.plans.refresh import (
    CHECKS,
    LAYER_TABLES,
    Display,
    print_rows,
    refresh_warehouse,
)
from starloom.session import run_concurrently
from starloom.sources.csv_files import CsvSource
from starloom.sources.feeds import Feed
from starloom.sources.stores import AUDIT, BRONZE, GOLD, SILVER, ParquetStore

RUN_LOG = "run_log"
AMOUNT_COLUMNS = {Feed.SALES: "sls_sales", FACT_SALES: "sales_amount"}


class LoggedWarehouse:
    """A warehouse with numbered, logged runs. Repeating the latest run with the same number is idempotent."""

    def __init__(
        self,
        store: ParquetStore,
        sources: Sequence[CsvSource],
        display: Display | None = print_rows,
    ) -> None:
        self.store = store
        self._refresh = partial(
            refresh_warehouse, store, sources, samples=True, display=display
        )

    def load(self, run_no: int, run_time: datetime) -> None:
        """Load the warehouse with a full refresh."""
        self._refresh(run_time, first_layer=BRONZE)
        self._log(run_no)

    def update(
        self,
        run_no: int,
        run_time: datetime,
        deliveries: Mapping[Feed, DataFrame],
        source: str,
    ) -> None:
        """Load deliveries into bronze and silver, validate silver, then rebuild and validate the star schema."""
        tasks = [
            partial(apply_deliveries, self.store, *item, source, run_time)
            for item in deliveries.items()
        ]
        run_concurrently(self.store.spark, tasks)
        self._refresh(run_time, first_layer=CHECKS)
        self._log(run_no)

    def log(self) -> DataFrame:
        """Return each run's row count and revenue per table, and its violations and sample failing rows per check."""
        entries = self.store.read(AUDIT, RUN_LOG)
        return entries.select(
            col("run_no").cast("int"), *entries.drop("run_no").columns
        )

    def _log(self, run_no: int) -> None:
        table_entries = [
            self._table_entry(layer, name)
            for layer, names in LAYER_TABLES.items()
            for name in names
        ]
        check_entries = [self._check_entries(layer) for layer in (SILVER, GOLD)]
        entries = union_all(table_entries).unionByName(
            union_all(check_entries), allowMissingColumns=True
        )
        self.store.replace_partition(AUDIT, RUN_LOG, entries, "run_no", run_no)

    def _table_entry(self, layer: str, name: str) -> DataFrame:
        amount = (
            total(AMOUNT_COLUMNS[name])
            if name in AMOUNT_COLUMNS
            else lit(None).cast("long")
        )
        entry = self.store.read(layer, name).agg(
            lit(layer), lit("table"), lit(name), count("*"), amount
        )
        return entry.toDF(
            "layer", "item_kind", "item_name", "row_count", "sales_amount"
        )

    def _check_entries(self, layer: str) -> DataFrame:
        sorted_rows = sort_array(collect_list(struct("sample_no", "offending_row")))[
            "offending_row"
        ]
        samples = (
            self.store.read(AUDIT, f"{layer}_samples")
            .groupBy("check_name")
            .agg(sorted_rows.alias("samples"))
        )
        checks = self.store.read(AUDIT, f"{layer}_checks").join(
            samples, "check_name", "left"
        )
        formatted_samples = format_string("[%s]", concat_ws(",", "samples"))
        entries = checks.select(
            "layer", lit("check"), "check_name", "violations", formatted_samples
        )
        return entries.toDF(
            "layer", "item_kind", "item_name", "row_count", "offending_rows"
        )
