"""Validate bronze sales lines, publishing valid lines downstream and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starloom.functions.conditions import concat_true_condition_names
from starloom.operators.lookup import flag_orphan_keys
from starloom.plans.silver import sales_cleansing_expressions
from starloom.quality.suites import has_invalid_amounts, has_invalid_dates
from starloom.sources.feeds import Feed
from starloom.sources.stores import AUDIT, SILVER, ParquetStore

ACCEPTED_SALES = "accepted_sales"
QUARANTINED_SALES = "quarantined_sales"


def validate_sales(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Cleanse each line and add an ``accepted`` flag. Invalid lines carry their raw values and reasons in ``rejected``.

    Lines are validated after cleansing, against the silver customers and products.
    """
    parent_keys = {
        "sls_cust_id": customers.select("cst_id"),
        "sls_prd_key": products.select("prd_key"),
    }
    rejection_rules = {
        "no_order_number": col("sls_ord_num").isNull(),
        "bad_dates": has_invalid_dates(),
        "bad_amounts": has_invalid_amounts(),
        "unknown_customer": col("sls_cust_id_dangles"),
        "unknown_product": col("sls_prd_key_dangles"),
    }
    validated_df = (
        flag_orphan_keys(raw_sales, parent_keys)
        .withColumn("raw", struct(*Feed.SALES.columns))
        .withColumns(sales_cleansing_expressions())
        .withColumn("reasons", concat_true_condition_names(rejection_rules))
    )
    is_valid = col("reasons") == ""
    rejected_record = when(~is_valid, col("raw").withField("reasons", col("reasons")))
    return validated_df.select(
        *Feed.SALES.columns,
        is_valid.alias("accepted"),
        rejected_record.alias("rejected"),
    )


def quarantine_sales(
    store: ParquetStore, raw_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Overwrite ``silver.accepted_sales`` and ``audit.quarantined_sales``, validating each line once."""
    validated_df = validate_sales(raw_sales, customers, products)
    rejected_df = store.replace_sifted(
        SILVER, ACCEPTED_SALES, validated_df, "accepted", Feed.SALES.columns
    )
    store.publish(AUDIT, QUARANTINED_SALES, rejected_df.select("rejected.*"))
