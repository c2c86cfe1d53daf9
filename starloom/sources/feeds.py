"""The six source feeds and their fixed schemas.

The source systems export without constraints, so every column is nullable and any key may have duplicates.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INGESTED_AT = "ingestion_timestamp"

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()


class Feed(StrEnum):
    """A source feed. Its string value is the name of its bronze and silver tables."""

    CUSTOMERS = "crm_cust_info"
    PRODUCTS = "crm_prd_info"
    SALES = "crm_sales_details"
    DEMOGRAPHICS = "erp_cust_az12"
    LOCATIONS = "erp_loc_a101"
    CATEGORIES = "erp_px_cat_g1v2"

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return list(_COLUMNS[self])

    @property
    def schema(self) -> StructType:
        """The schema of a full export."""
        return StructType(
            [StructField(name, data_type) for name, data_type in _COLUMNS[self].items()]
        )

    @property
    def delivery_schema(self) -> StructType:
        """The schema of incremental deliveries, which adds an ingestion timestamp."""
        return self.schema.add(INGESTED_AT, TimestampType())


# Column names and types as exported by the CRM and ERP systems.
_COLUMNS = {
    Feed.CUSTOMERS: {
        "cst_id": ID,
        "cst_key": TEXT,
        "cst_firstname": TEXT,
        "cst_lastname": TEXT,
        "cst_marital_status": TEXT,
        "cst_gndr": TEXT,
        "cst_create_date": DATE,
    },
    Feed.PRODUCTS: {
        "prd_id": ID,
        "prd_key": TEXT,
        "prd_nm": TEXT,
        "prd_cost": INTEGER,
        "prd_line": TEXT,
        "prd_start_dt": DATE,
        "prd_end_dt": DATE,
    },
    Feed.SALES: {
        "sls_ord_num": TEXT,
        "sls_prd_key": TEXT,
        "sls_cust_id": ID,
        "sls_order_dt": INTEGER,
        "sls_ship_dt": INTEGER,
        "sls_due_dt": INTEGER,
        "sls_sales": INTEGER,
        "sls_quantity": INTEGER,
        "sls_price": INTEGER,
    },
    Feed.DEMOGRAPHICS: {"cid": TEXT, "bdate": DATE, "gen": TEXT},
    Feed.LOCATIONS: {"cid": TEXT, "cntry": TEXT},
    Feed.CATEGORIES: {"id": TEXT, "cat": TEXT, "subcat": TEXT, "maintenance": TEXT},
}
