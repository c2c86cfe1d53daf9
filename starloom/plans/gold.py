"""Gold layer: a star schema with one sales fact table and two dimensions.

Surrogate keys are regenerated on every build, so a fact table is only valid with the dimensions it was built from.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.text import coalesce_known
from starloom.operators.lookup import (
    build_compact_lookup,
    lookup,
    lookup_with_partial_broadcast,
    lookup_each,
)
from starloom.operators.numbering import number_rows
from starloom.operators.validity import current_versions
from starloom.session import run_concurrently
from starloom.sources.feeds import Feed
from starloom.sources.stores import GOLD, TableReader, TableStore

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)
GOLD_TABLES = (*DIMENSIONS, FACT_SALES)
SURROGATE_KEYS = {DIM_CUSTOMERS: "customer_key", DIM_PRODUCTS: "product_key"}
# Each dimension's natural key, as (sales column, dimension column).
NATURAL_KEYS = {
    DIM_CUSTOMERS: ("sls_cust_id", "customer_id"),
    DIM_PRODUCTS: ("sls_prd_key", "product_number"),
}

# Target-to-source column mappings for each gold table, in output order.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cid",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "gender",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
# Sort order used to assign each dimension's surrogate keys.
KEY_SORT_COLUMNS = {
    DIM_CUSTOMERS: ["customer_id", "country", "gender", "birthdate"],
    DIM_PRODUCTS: list(
        dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMNS])
    ),
}


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension, with surrogate keys ordered by customer ID."""
    return _add_surrogate_key(
        DIM_CUSTOMERS, build_customer_rows(customers, demographics, locations)
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension, with surrogate keys ordered by start date and product number."""
    return _add_surrogate_key(DIM_PRODUCTS, build_product_rows(products, categories))


def build_customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with their ERP birthdate and country.

    The CRM takes precedence for gender. Duplicate ERP keys produce multiple rows for a customer.
    """
    crm_customers = customers.withColumnRenamed("cst_key", "cid")
    enriched = lookup(
        crm_customers, demographics.select(Feed.DEMOGRAPHICS.columns), "cid"
    )
    enriched = lookup(
        enriched, locations.select(Feed.LOCATIONS.columns), "cid", probe=crm_customers
    )
    enriched = enriched.withColumn(
        "gender", coalesce_known(col("cst_gndr"), col("gen"))
    )
    return _project(enriched, CUSTOMER_COLUMNS)


def build_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join the current version of each product to its category."""
    category_lookup = categories.select(Feed.CATEGORIES.columns).withColumnRenamed(
        "id", "cat_id"
    )
    enriched = lookup(
        current_versions(products, "prd_end_dt"), category_lookup, "cat_id"
    )
    return _project(enriched, PRODUCT_COLUMNS)


def join_dimensions(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join silver sales lines to the dimensions on their natural keys and apply the gold column names.

    Unmatched lines are kept with nulls. Lines always join to the current product version. Filters on the
    result's sales columns are pushed down to the sales scan.
    """
    lookups = {}
    for name, dim_df in ((DIM_PRODUCTS, products), (DIM_CUSTOMERS, customers)):
        sales_key, dim_key = NATURAL_KEYS[name]
        lookups[sales_key] = dim_df.withColumn(sales_key, col(dim_key))
    return _rename_to_gold_columns(lookup_each(sales, lookups))


def fact_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the sales fact table, replacing natural keys with surrogate keys and appending ``extra_cols``.

    Even when the dimensions are too large to broadcast, the compact customer key lookup and the most frequent
    product keys usually fit. Only the lines for the remaining products are then shuffled.
    """
    (customer_fk, customer_id), (product_fk, product_number) = (
        NATURAL_KEYS[DIM_CUSTOMERS],
        NATURAL_KEYS[DIM_PRODUCTS],
    )
    customer_keys = customers.select(
        "customer_key", col(customer_id).alias(customer_fk)
    )
    product_keys = products.select("product_key", col(product_number).alias(product_fk))
    lookups = {
        product_fk: product_keys,
        customer_fk: build_compact_lookup(customer_keys, customer_fk, "customer_key"),
    }
    return _rename_to_gold_columns(
        lookup_with_partial_broadcast(sales, lookups, product_fk)
    ).select(*FACT_COLUMNS, *extra_cols)


def wide_sales(read_gold: TableReader, *extra_cols: str) -> DataFrame:
    """Denormalise the fact table by appending customer attributes, product attributes and ``extra_cols``.

    Filters on the result's fact columns are pushed down to the fact table scan. If the product dimension is too
    large to broadcast, the most frequent products are still broadcast, and only the remaining lines are reshuffled
    with their customer attributes.
    """
    dimensions = {SURROGATE_KEYS[name]: read_gold(name) for name in DIMENSIONS}
    wide = lookup_with_partial_broadcast(
        read_gold(FACT_SALES),
        dimensions,
        SURROGATE_KEYS[DIM_PRODUCTS],
        few_matches=True,
    )
    return wide.select(*FACT_COLUMNS, *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS, *extra_cols)


def dimension(name: str, silver: TableReader) -> DataFrame:
    """Build the named dimension from its silver source tables."""
    return _add_surrogate_key(name, build_dimension_rows(name, silver))


def build_dimension_rows(name: str, silver: TableReader) -> DataFrame:
    """Build a dimension's rows without surrogate keys, which avoids a sort."""
    if name == DIM_CUSTOMERS:
        return build_customer_rows(
            silver(Feed.CUSTOMERS), silver(Feed.DEMOGRAPHICS), silver(Feed.LOCATIONS)
        )
    if name == DIM_PRODUCTS:
        return build_product_rows(silver(Feed.PRODUCTS), silver(Feed.CATEGORIES))
    raise ValueError(f"unknown dimension: {name}")


def build_dimensions(store: TableStore, silver: TableReader) -> None:
    """Overwrite both dimensions. The stored fact table is stale until ``build_fact`` has run."""

    def write_dimension(name: str) -> None:
        store.replace(GOLD, name, dimension(name, silver))

    store.create_layer(GOLD)
    run_concurrently(
        store.spark, [partial(write_dimension, name) for name in DIMENSIONS]
    )


def build_fact(store: TableStore, silver: TableReader) -> None:
    """Overwrite the fact table, looking up surrogate keys in the stored dimensions."""
    customers = store.read(GOLD, DIM_CUSTOMERS)
    products = store.read(GOLD, DIM_PRODUCTS)
    store.replace(GOLD, FACT_SALES, fact_sales(silver(Feed.SALES), customers, products))


def build_gold(store: TableStore, silver: TableReader) -> None:
    """Rebuild every table in the star schema."""
    build_dimensions(store, silver)
    build_fact(store, silver)


def publish_star(read_gold: TableReader, target: TableStore) -> None:
    """Overwrite the star schema in ``target``, typically a reporting database."""
    target.create_layer(GOLD)
    copy_tasks = [
        partial(target.replace, GOLD, name, read_gold(name)) for name in GOLD_TABLES
    ]
    run_concurrently(target.spark, copy_tasks)


def _add_surrogate_key(name: str, rows: DataFrame) -> DataFrame:
    return number_rows(rows, KEY_SORT_COLUMNS[name], SURROGATE_KEYS[name])


def _rename_to_gold_columns(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(
        {source: name for name, source in FACT_COLUMNS.items()}
    )


def _project(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    return rows.select(*columns.values()).toDF(*columns)
