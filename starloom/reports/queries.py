"""Report entry points. Each reads from a folder containing a stored warehouse or an export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starloom.plans.warehouse import open_warehouse
from starloom.reports import customers, fulfilment, products, sales
from starloom.sources.feeds import Feed
from starloom.sources.stores import GOLD, ParquetStore

BACKLOG_YEARS = 4


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, flagging orders with inconsistent lines."""
    return sales.aggregate_orders(_silver_sales(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and other quantiles of order value per year, for setting review thresholds."""
    return sales.order_value_quantiles(order_fact(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with a running total and year-over-year growth."""
    return sales.monthly_trend(_silver_sales(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year, country and category, including all subtotals."""
    warehouse = open_warehouse(spark, folder)
    return sales.cube(
        warehouse.sales_with("country", "category"),
        warehouse.silver(Feed.SALES).select("sls_ord_num"),
    )


def sales_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, distinct buyers and revenue per country and category."""
    return sales.aggregate_by_market(
        open_warehouse(spark, folder).sales_with("customer_id", "country", "category")
    )


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each product line's sales by customer age, gender and marital status."""
    attributes = "customer_id", "birthdate", "gender", "marital_status", "product_line"
    return sales.aggregate_by_demographics(
        open_warehouse(spark, folder).sales_with(*attributes)
    )


def customer_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's lifetime orders, spending and recency."""
    warehouse = open_warehouse(spark, folder)
    return customers.lifetime_sales(
        warehouse.gold(FACT_SALES), warehouse.gold(DIM_CUSTOMERS), warehouse.today
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first purchase month."""
    return customers.monthly_cohorts(_silver_sales(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    warehouse = open_warehouse(spark, folder)
    return customers.rfm_scores(
        customers.rfm_measures(warehouse.silver(Feed.SALES), warehouse.today)
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate distinct buyers per day, month and year."""
    sketches = customers.daily_buyer_sketches(_silver_sales(spark, folder))
    return customers.estimate_buyers_per_period(
        ParquetStore.temporary(spark).publish(GOLD, "daily_buyers", sketches)
    )


def sales_at_product_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line with its cost and margin, using the product version valid on the order date."""
    warehouse = open_warehouse(spark, folder)
    return products.historical_margins(
        warehouse.silver(Feed.SALES), warehouse.silver(Feed.PRODUCTS)
    )


def product_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current product's buyer count, revenue, margin and share of category revenue."""
    warehouse = open_warehouse(spark, folder)
    row_count = warehouse.raw(Feed.SALES).count()
    return products.product_margins(
        warehouse.gold(FACT_SALES), warehouse.gold(DIM_PRODUCTS), row_count
    )


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue per country and year."""
    return products.best_sellers(
        open_warehouse(spark, folder).sales_with("country", "product_number")
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs frequently ordered together and their lift."""
    return products.find_frequent_pairs(
        products.order_baskets(_silver_sales(spark, folder))
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of two or more products that are frequently ordered together."""
    return products.find_frequent_itemsets(
        products.order_baskets(_silver_sales(spark, folder))
    )


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping times and late line counts by country and month."""
    return fulfilment.shipping_times(
        open_warehouse(spark, folder).sales_with("country")
    )


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily open and overdue backlog for four calendar years, ending the day before the run date."""
    warehouse = open_warehouse(spark, folder)
    last_day = warehouse.today - timedelta(days=1)
    first_day = date(last_day.year - BACKLOG_YEARS + 1, 1, 1)
    return fulfilment.daily_backlog(warehouse.silver(Feed.SALES), first_day, last_day)


def _silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return open_warehouse(spark, folder).silver(Feed.SALES)
