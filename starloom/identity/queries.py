"""Identity resolution jobs. Each runs on a directory containing a stored warehouse or an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.identity import matching, rules
from starloom.plans.gold import DIM_CUSTOMERS
from starloom.plans.warehouse import Warehouse, open_warehouse
from starloom.sources.feeds import Feed


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs with the same birthdate and similar names."""
    return rules.find_near_duplicates(
        _load_personal_details(open_warehouse(spark, folder))
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account a master id, shared by those transitively linked by customer number or personal details."""
    warehouse = open_warehouse(spark, folder)
    return rules.build_identity_clusters(
        warehouse.raw(Feed.CUSTOMERS), _load_personal_details(warehouse)
    )


def golden_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per person by merging all accounts that share a master id."""
    customers_df = open_warehouse(spark, folder).gold(DIM_CUSTOMERS)
    return rules.build_golden_records(
        customer_identity_clusters(spark, folder), customers_df
    )


def probabilistic_customer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find probable duplicate accounts using learned weights, including those the deterministic rules miss."""
    warehouse = open_warehouse(spark, folder)
    profiles_df = matching.build_account_profiles(
        *map(warehouse.silver, (Feed.CUSTOMERS, Feed.DEMOGRAPHICS, Feed.LOCATIONS))
    )
    return matching.match_accounts(warehouse.raw(Feed.CUSTOMERS), profiles_df)


def _load_personal_details(warehouse: Warehouse) -> DataFrame:
    return rules.get_personal_details(
        warehouse.silver(Feed.CUSTOMERS), warehouse.silver(Feed.DEMOGRAPHICS)
    )
