"""Update a stored star schema incrementally, without renumbering its surrogate keys.

The fact table is partitioned by order month. Each row retains its natural keys (customer id and product number), so
that a null surrogate key can be backfilled when the customer or product arrives.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starloom.functions.conditions import any_of
from starloom.incremental.merges import merge_orders
from starloom.incremental.tables import (
    DELIVERED_AT,
    ORDER_MONTH,
    Amendment,
    MonthlyTable,
    collect_order_months,
    with_delivery_time,
)
from starloom.operators.frames import union_all
from starloom.operators.latest import top_per_key
from starloom.operators.lookup import is_broadcastable, lookup, prefer_hash_join
from starloom.operators.numbering import number_rows
from starloom.plans import gold, silver
from starloom.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIMENSIONS,
    NATURAL_KEYS,
    SURROGATE_KEYS,
)
from starloom.session import run_concurrently
from starloom.sources.feeds import INGESTED_AT, Feed
from starloom.sources.scratch import materialise, materialise_all
from starloom.sources.stores import GOLD, ParquetStore, TableReader


class IncrementalStarSchema:
    """A stored star schema. Each update step relies only on persisted state, so any update can be safely rerun."""

    def __init__(self, store: ParquetStore) -> None:
        self.store = store
        self.fact = MonthlyTable(
            store, GOLD, gold.FACT_SALES, "order_number", "order_date"
        )

    def create(self, read_silver: TableReader) -> None:
        """Build the star schema from the silver tables."""
        gold.build_dimensions(self.store, read_silver)
        self.fact.create(self._with_keys(read_silver(Feed.SALES)))

    def update(
        self, deliveries: Mapping[Feed, DataFrame], read_erp: TableReader
    ) -> None:
        """Apply raw customer, product and sales deliveries, enriching new dimension rows from the silver ERP tables."""
        dimension_tasks = [
            partial(self._add_customers, deliveries[Feed.CUSTOMERS], read_erp),
            partial(self._add_products, deliveries[Feed.PRODUCTS], read_erp),
        ]
        run_concurrently(self.store.spark, dimension_tasks)
        merge_orders(
            self.fact, deliveries[Feed.SALES], self._with_keys, self._missing_keys()
        )

    def for_key_lookups(self, name: str) -> DataFrame:
        """Read a gold table for joins of the full fact table that select only each dimension's natural key."""
        table = self.store.read(GOLD, name)
        if name not in DIMENSIONS:
            return table
        surrogate_key, (_, natural_key) = SURROGATE_KEYS[name], NATURAL_KEYS[name]
        return prefer_hash_join(table, [surrogate_key, natural_key])

    def _with_keys(self, lines: DataFrame) -> DataFrame:
        customers, products = (self.store.read(GOLD, name) for name in DIMENSIONS)
        join_keys = [join_key for join_key, _ in NATURAL_KEYS.values()]
        return gold.fact_sales(
            with_delivery_time(lines), customers, products, *join_keys, DELIVERED_AT
        )

    def _add_customers(self, records: DataFrame, read_erp: TableReader) -> None:
        rows = gold.dim_customers(
            silver.cleanse_customers(records),
            read_erp(Feed.DEMOGRAPHICS),
            read_erp(Feed.LOCATIONS),
        )
        self._add_unknown(DIM_CUSTOMERS, rows, records.select("cst_id", INGESTED_AT))

    def _add_products(self, records: DataFrame, read_erp: TableReader) -> None:
        rows = gold.dim_products(
            silver.cleanse_products(records), read_erp(Feed.CATEGORIES)
        )
        self._add_unknown(
            DIM_PRODUCTS,
            rows,
            records.select(silver.product_number(col("prd_key")), INGESTED_AT),
        )

    def _add_unknown(self, name: str, rows: DataFrame, arrivals: DataFrame) -> None:
        """Append one row per natural key missing from the dimension, assigning surrogate keys in arrival order."""
        stored, surrogate_key, (_, natural_key) = (
            self.store.read(GOLD, name),
            SURROGATE_KEYS[name],
            NATURAL_KEYS[name],
        )
        first_seen = (
            arrivals.toDF(natural_key, "arrival")
            .groupBy(natural_key)
            .agg(F.min("arrival").alias("arrival"))
        )
        new_keys = first_seen.join(stored.select(natural_key), natural_key, "left_anti")
        new_rows = materialise(
            top_per_key(rows, [natural_key], [col(surrogate_key)], 1, "rank")
            .drop(surrogate_key)
            .join(new_keys, natural_key)
        )
        if not new_rows.isEmpty():
            numbered = number_rows(
                new_rows,
                ["arrival", natural_key],
                surrogate_key,
                first=stored.count() + 1,
            )
            self.store.append(GOLD, name, numbered.select(stored.columns))

    def _missing_keys(self) -> Amendment | None:
        """Return an amendment that backfills null keys for late-arriving dimension rows, or None if there are none."""

        def find_resolved_keys(name: str) -> DataFrame:
            surrogate_key, (join_key, natural_key) = (
                SURROGATE_KEYS[name],
                NATURAL_KEYS[name],
            )
            unmatched = (
                self.fact.read()
                .filter(col(surrogate_key).isNull())
                .select(join_key, ORDER_MONTH)
                .distinct()
            )
            return unmatched.join(
                self.store.read(GOLD, name)
                .select(natural_key, surrogate_key)
                .toDF(join_key, "found"),
                join_key,
            )

        def look_up_keys(lines: DataFrame) -> DataFrame:
            backfilled = lines
            for name, keys in key_mappings.items():
                surrogate_key, (join_key, _) = SURROGATE_KEYS[name], NATURAL_KEYS[name]
                backfilled = lookup(
                    backfilled, keys, join_key, few_matches=True, probe=lines
                )
                backfilled = backfilled.withColumn(
                    surrogate_key, coalesce(surrogate_key, "found")
                ).select(lines.columns)
            return backfilled

        def backfill_keys(lines: DataFrame) -> DataFrame:
            if all(map(is_broadcastable, key_mappings.values())):
                return look_up_keys(lines)
            # The lookups will shuffle and sort their input, so pass them only the lines with a null key.
            has_null_key = any_of(col(key).isNull() for key in SURROGATE_KEYS.values())
            return lines.filter(~has_null_key).unionByName(
                look_up_keys(lines.filter(has_null_key))
            )

        resolved_keys = dict(
            zip(DIMENSIONS, materialise_all(*map(find_resolved_keys, DIMENSIONS)))
        )
        key_mappings = {
            name: keys.drop(ORDER_MONTH).distinct()
            for name, keys in resolved_keys.items()
        }
        months = collect_order_months(
            union_all(keys.select(ORDER_MONTH) for keys in resolved_keys.values())
        )
        return Amendment(months, backfill_keys) if months else None
