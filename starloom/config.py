"""Warehouse configuration: storage settings and source feed locations."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.sources.csv_files import CsvSource
from starloom.sources.feeds import Feed
from starloom.sources.jdbc import (
    SETTING_PREFIX,
    ENV_VAR_PREFIX,
    JdbcSettings,
    JdbcStore,
)
from starloom.sources.stores import CatalogStore, ParquetStore, TableStore

FILE_STORES = {"parquet": ParquetStore, "catalog": CatalogStore}
DATABASE = "database"


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or does not support the requested operation."""


@dataclass(frozen=True)
class WarehouseConfig:
    """Settings parsed from a configuration file. Never contains credentials."""

    kind: str
    location: str | None
    sources: dict[Feed, CsvSource]

    @classmethod
    def read(cls, path: str) -> WarehouseConfig:
        """Read a TOML file with the tables ``[storage]`` and ``[feeds]``."""
        try:
            raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
        storage = raw_config.get("storage", {})
        feeds = raw_config.get("feeds", {})
        kind = storage.get("kind", "parquet")
        if kind not in (*FILE_STORES, DATABASE):
            raise ConfigError(
                f"storage.kind must be one of {', '.join([*FILE_STORES, DATABASE])}, not {kind}"
            )
        if kind != DATABASE and "location" not in storage:
            raise ConfigError("storage.location is missing")
        if set(feeds) != set(Feed):
            raise ConfigError(f"[feeds] must name exactly {', '.join(Feed)}")
        options = {
            feed: (
                feeds[feed] if isinstance(feeds[feed], dict) else {"path": feeds[feed]}
            )
            for feed in Feed
        }
        return cls(
            kind,
            storage.get("location"),
            {feed: CsvSource(feed, **options[feed]) for feed in Feed},
        )

    def store(self, spark: SparkSession) -> TableStore:
        """Return the configured table store."""
        return (
            get_jdbc_store(spark)
            if self.kind == DATABASE
            else FILE_STORES[self.kind](spark, self.location)
        )

    def parquet_store(self, spark: SparkSession) -> ParquetStore:
        """Return the configured store for Parquet-only jobs, raising ``ConfigError`` for other storage kinds."""
        store = self.store(spark)
        if not isinstance(store, ParquetStore):
            raise ConfigError(
                f"merges and streams need storage.kind parquet, not {self.kind}"
            )
        return store


def get_jdbc_store(spark: SparkSession) -> JdbcStore:
    """Return the JDBC store configured in the Spark session or through environment variables."""
    settings = JdbcSettings.configured(spark)
    if settings is None:
        raise ConfigError(
            f"no database is configured; set {SETTING_PREFIX}url or {ENV_VAR_PREFIX}URL"
        )
    return JdbcStore(spark, settings)
