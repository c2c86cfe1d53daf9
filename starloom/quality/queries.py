"""Data quality jobs. Each runs on a folder containing a stored warehouse or an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.frames import union_all
from starloom.operators.profiling import (
    profile_columns,
    distinct_values,
    find_frequent_values,
)
from starloom.operators.sampling import sample_by_key
from starloom.plans.warehouse import Export, open_warehouse
from starloom.quality import (
    audits,
    feed_files,
    keys,
    quarantine,
    reconciliation,
    suites,
)
from starloom.quality.checks import Suite
from starloom.sources.feeds import Feed
from starloom.sources.stores import AUDIT, BRONZE, SILVER, ParquetStore

AUDIT_FRACTION = 0.05
AUDIT_SEED = 1
DOMINANT_PERCENT = 1


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violation count and pass/fail status for each of the ten checks on the stored silver tables."""
    warehouse = open_warehouse(spark, folder)
    checked_feeds = [feed for feed in Feed if feed is not Feed.LOCATIONS]
    return suites.silver_suite(
        warehouse.stored_silver(checked_feeds), warehouse.today
    ).report()


def gold_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violation count and pass/fail status for each of the three checks on the stored star schema."""
    return suites.gold_suite(open_warehouse(spark, folder).stored_gold()).report()


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a combined report of all thirteen checks on the stored silver and gold layers."""
    return union_all(suite.report() for suite in _stored_suites(spark, folder))


def dq_violation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 20 violations per failed check, to help with fixing the source data."""
    return union_all(suite.samples() for suite in _stored_suites(spark, folder))


def dq_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or duplicate customer ids before and after cleansing."""
    warehouse = open_warehouse(spark, folder)
    return union_all(
        suites.CUSTOMER_ID_CHECK.violations(read_table).select(
            lit(layer).alias("layer"), "*"
        )
        for layer, read_table in ((BRONZE, warehouse.raw), (SILVER, warehouse.silver))
    )


def dq_customer_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers with leading or trailing spaces, which fail to join to their ERP rows."""
    return _silver_violations(spark, folder, "customer_spaces")


def dq_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or duplicate product version ids."""
    return _silver_violations(spark, folder, "product_id")


def dq_product_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return product names with leading or trailing spaces."""
    return _silver_violations(spark, folder, "product_spaces")


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or negative product costs."""
    return _silver_violations(spark, folder, "product_cost")


def dq_product_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions whose end date is before their start date."""
    return _silver_violations(spark, folder, "product_dates")


def dq_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines whose order date is after their ship date or due date."""
    return _silver_violations(spark, folder, "sales_dates")


def dq_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted combinations of amount, quantity and price that are still inconsistent after cleansing."""
    return _silver_violations(spark, folder, "sales_amounts")


def dq_birthdates(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-range birthdates that remain after cleansing."""
    return _silver_violations(spark, folder, "birthdates")


def dq_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories whose text has leading or trailing spaces."""
    return _silver_violations(spark, folder, "category_spaces")


def dq_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate keys in the customer dimension. A correct build has none."""
    return _gold_violations(spark, folder, "customer_key")


def dq_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate keys in the product dimension. A correct build has none."""
    return _gold_violations(spark, folder, "product_key")


def dq_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows with no match in one or both dimensions."""
    return suites.FACT_FOREIGN_KEY_CHECK.violations(
        open_warehouse(spark, folder).gold_with_stored_fact()
    )


def dq_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate lookup keys, which fan out sales rows even when every other check passes."""
    return keys.find_duplicate_lookup_keys(open_warehouse(spark, folder).silver)


def dq_near_miss_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys whose lookup fails only because of case, whitespace or punctuation, with the suggested match."""
    return keys.find_near_miss_keys(open_warehouse(spark, folder).silver)


def silver_value_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the five standardised silver columns."""
    return suites.value_profiles(open_warehouse(spark, folder).silver)


def profile_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct marital statuses in silver."""
    return _silver_values(spark, folder, "cst_marital_status")


def profile_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product lines in silver."""
    return _silver_values(spark, folder, "prd_line")


def profile_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ERP gender values in silver."""
    return _silver_values(spark, folder, "gen")


def profile_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries in silver."""
    return _silver_values(spark, folder, "cntry")


def profile_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct maintenance flags in silver."""
    return _silver_values(spark, folder, "maintenance")


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, padding and value range for every column of the six raw feeds."""
    warehouse = open_warehouse(spark, folder)
    return profile_columns({feed: warehouse.raw(feed) for feed in Feed})


def feed_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Store the CSV lines that the bronze load would null out or truncate, with their location and the reason."""
    rejected_df = feed_files.find_malformed_lines(Export(spark, folder).feed_lines())
    return ParquetStore.temporary(spark).publish(AUDIT, "rejected_lines", rejected_df)


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each delivered file's header still matches its feed's columns."""
    return feed_files.detect_header_drift(Export(spark, folder).feed_lines())


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales lines that pass every check, quarantine the rest and return the quarantine table."""
    warehouse = open_warehouse(spark, folder)
    store = ParquetStore.temporary(spark)
    customers = warehouse.silver(Feed.CUSTOMERS)
    products = warehouse.silver(Feed.PRODUCTS)
    quarantine.quarantine_sales(store, warehouse.raw(Feed.SALES), customers, products)
    return store.read(AUDIT, quarantine.QUARANTINED_SALES)


def repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate sales lines and the revenue they add."""
    return audits.find_duplicate_lines(open_warehouse(spark, folder).silver(Feed.SALES))


def code_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw code's decoded value and row count."""
    return audits.audit_code_mappings(open_warehouse(spark, folder).raw)


def sales_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the sales values changed by cleansing, by column and cause."""
    return audits.sales_repairs_by_cause(open_warehouse(spark, folder).raw(Feed.SALES))


def sales_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly line counts and revenue across bronze, silver and gold."""
    warehouse = open_warehouse(spark, folder)
    raw = warehouse.raw(Feed.SALES)
    cleansed = warehouse.silver(Feed.SALES)
    return reconciliation.reconcile_sales_layers(
        raw, cleansed, warehouse.gold_with_stored_fact()
    )


def crm_erp_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers with mismatches between the CRM and the ERP."""
    tables = map(
        open_warehouse(spark, folder).silver,
        (Feed.CUSTOMERS, Feed.DEMOGRAPHICS, Feed.LOCATIONS),
    )
    return reconciliation.reconcile_customer_numbers(*tables)


def dominant_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return hot keys: customers, products and orders with a disproportionate share of the raw sales rows."""
    sales = open_warehouse(spark, folder).raw(Feed.SALES)
    hot_keys = find_frequent_values(
        sales, ["sls_cust_id", "sls_prd_key", "sls_ord_num"], DOMINANT_PERCENT
    )
    return hot_keys.withColumnRenamed("row_count", "estimated_rows")


def sales_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5 percent sample of whole orders, for manual audits and test warehouses."""
    sales = open_warehouse(spark, folder).silver(Feed.SALES).select(Feed.SALES.columns)
    return sample_by_key(sales, "sls_ord_num", AUDIT_FRACTION, AUDIT_SEED)


def _silver_violations(spark: SparkSession, folder: str, check: str) -> DataFrame:
    warehouse = open_warehouse(spark, folder)
    return suites.silver_suite(warehouse.silver, warehouse.today).violations(check)


def _gold_violations(spark: SparkSession, folder: str, check: str) -> DataFrame:
    return suites.gold_suite(open_warehouse(spark, folder).gold).violations(check)


def _silver_values(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return distinct_values(
        open_warehouse(spark, folder).silver(suites.PROFILED_COLUMNS[column]), [column]
    )


def _stored_suites(spark: SparkSession, folder: str) -> list[Suite]:
    warehouse = open_warehouse(spark, folder)
    return [
        suites.silver_suite(warehouse.stored_silver(), warehouse.today),
        suites.gold_suite(warehouse.stored_gold()),
    ]
