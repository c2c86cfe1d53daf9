"""Silver layer: cleanse the feeds, map codes to labels and normalise CRM and ERP keys to a common format."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, translate, trim, zeroifnull

from starloom.functions.amounts import repair_amount, repair_price
from starloom.functions.dates import as_utc, date_from_number, null_after
from starloom.functions.text import decode, remove_separators, respell, strip_prefix
from starloom.operators.latest import keep_latest
from starloom.operators.validity import close_validity_ranges
from starloom.plans.bronze import is_delivered
from starloom.session import run_concurrently
from starloom.sources.feeds import Feed
from starloom.sources.stores import BRONZE, SILVER, TableStore

CREATED_AT = "dwh_create_date"

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Key formats. A product key is a category, a dash and the product number. Most customer numbers in the
# ERP demographics feed have a prefix.
CATEGORY_WIDTH = 5
PRODUCT_NUMBER_WIDTH = 100
ERP_CUSTOMER_PREFIX = "NAS"
ERP_CUSTOMER_WIDTH = 99

DECODERS = {
    "cst_marital_status": partial(decode, labels=MARITAL_STATUSES),
    "cst_gndr": partial(decode, labels=CRM_GENDERS),
    "prd_line": partial(decode, labels=PRODUCT_LINES),
    "gen": partial(decode, labels=ERP_GENDERS),
    "cntry": partial(respell, spellings=COUNTRIES),
}

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
# Deduplication keeps each customer's latest record. The attributes break ties so the result is deterministic.
CUSTOMER_PRECEDENCE = ("cst_create_date", *CUSTOMER_ATTRIBUTES)
# Sort order for versions of a product with the same start date.
PRODUCT_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line", "cat_id")

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def silver_columns(feed: Feed) -> list[str]:
    """Return the columns of a feed's silver table, excluding the internal columns that merges add."""
    return [*feed.columns, *(["cat_id"] if feed is Feed.PRODUCTS else []), CREATED_AT]


def decode_column(name: str) -> Column:
    """Map the named column's codes to labels."""
    return DECODERS[name](col(name)).alias(name)


def standardise_customers(raw: DataFrame) -> DataFrame:
    """Drop records with a null ID, trim names and map codes to labels. Other columns pass through."""
    trimmed_cols = {name: trim(name) for name in ("cst_firstname", "cst_lastname")}
    decoded_cols = {
        name: decode_column(name) for name in ("cst_marital_status", "cst_gndr")
    }
    return raw.filter(col("cst_id").isNotNull()).withColumns(
        trimmed_cols | decoded_cols
    )


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Standardise and deduplicate customers, keeping the latest record for each."""
    return keep_latest(standardise_customers(raw), ["cst_id"], CUSTOMER_PRECEDENCE)


def product_number(key: Column) -> Column:
    """Extract the product number, the join key for sales lines, from a CRM product key."""
    return key.substr(CATEGORY_WIDTH + 2, PRODUCT_NUMBER_WIDTH)


def category_id(key: Column) -> Column:
    """Extract the category ID from a CRM product key and convert it to the ERP format."""
    return translate(key.substr(1, CATEGORY_WIDTH), "-", "_")


def standardise_products(raw: DataFrame) -> DataFrame:
    """Split each version's product key, decode its product line and default a null cost to 0."""
    key = col("prd_key")
    return raw.withColumns(
        {
            "prd_key": product_number(key),
            "prd_cost": zeroifnull("prd_cost"),
            "prd_line": decode_column("prd_line"),
            "prd_start_dt": col("prd_start_dt").try_cast("date"),
            "cat_id": category_id(key),
        }
    )


def close_product_histories(versions: DataFrame) -> DataFrame:
    """Derive end dates from start dates, since the end dates exported by the CRM are unreliable.

    History is tracked by product number, so it continues across category changes.
    """
    return close_validity_ranges(
        versions, "prd_key", "prd_start_dt", "prd_end_dt", PRODUCT_TIEBREAKERS
    )


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Standardise product versions and make each valid until the next one starts."""
    return close_product_histories(standardise_products(raw))


def sales_cleansing_expressions() -> dict[str, Column]:
    """Return the sales cleansing expressions, keyed by column name and defined over the raw columns."""
    quantity = col("sls_quantity")
    price = col("sls_price")
    amount = repair_amount(col("sls_sales"), quantity, price)
    dates = {name: date_from_number(col(name)) for name in SALES_DATES}
    return dates | {
        "sls_sales": amount,
        "sls_price": repair_price(amount, quantity, price),
    }


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Drop lines with a null order number, parse dates and repair amounts. Also supports streaming DataFrames."""
    return raw.filter(col("sls_ord_num").isNotNull()).withColumns(
        sales_cleansing_expressions()
    )


def normalise_erp_customer_number(key: Column) -> Column:
    """Convert a customer number from the ERP demographics feed to the CRM format."""
    return strip_prefix(key, ERP_CUSTOMER_PREFIX, ERP_CUSTOMER_WIDTH)


def cleanse_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Normalise customer numbers to the CRM format, set future birthdates to null and decode gender."""
    return raw.select(
        normalise_erp_customer_number(col("cid")).alias("cid"),
        null_after(col("bdate"), today).alias("bdate"),
        decode_column("gen"),
    )


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Normalise customer numbers to the CRM format and map country codes to names."""
    return raw.select(
        remove_separators(col("cid"), "-").alias("cid"), decode_column("cntry")
    )


def add_audit_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the silver load timestamp to each row."""
    return df.withColumn(CREATED_AT, lit(as_utc(run_time)))


def cleanse(feed: Feed, bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Apply a feed's cleansing rules and replace the bronze lineage columns with an audit timestamp."""
    transforms = {
        Feed.CUSTOMERS: cleanse_customers,
        Feed.PRODUCTS: cleanse_products,
        Feed.SALES: cleanse_sales,
        Feed.DEMOGRAPHICS: partial(cleanse_demographics, today=as_utc(run_time).date()),
        Feed.LOCATIONS: cleanse_locations,
        Feed.CATEGORIES: lambda raw: raw,
    }
    return add_audit_timestamp(transforms[feed](bronze.select(feed.columns)), run_time)


def build_silver(
    store: TableStore, run_time: datetime, feeds: Iterable[Feed] = Feed
) -> None:
    """Rebuild each feed's silver table from bronze, excluding incremental deliveries, which are merged separately."""

    def write_table(feed: Feed) -> None:
        store.replace(
            SILVER,
            feed,
            cleanse(feed, store.read(BRONZE, feed).filter(~is_delivered()), run_time),
        )

    store.create_layer(SILVER)
    run_concurrently(store.spark, [partial(write_table, feed) for feed in feeds])
