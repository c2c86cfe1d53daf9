"""Entry points that run each model on a folder containing a stored warehouse or an export.

The last weeks or months before the run time are held out, so that each result can be used to evaluate its model.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.models import (
    anomalies,
    demand,
    imputation,
    recommendations,
    repeat_purchase,
    segments,
)
from starloom.plans.gold import DIM_PRODUCTS
from starloom.plans.warehouse import open_warehouse
from starloom.reports.customers import filter_purchases, rfm_measures
from starloom.sources.feeds import Feed

HALF_YEAR = timedelta(days=184)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    warehouse = open_warehouse(spark, folder)
    return segments.segment_buyers(
        rfm_measures(warehouse.silver(Feed.SALES), warehouse.today)
    )


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the last half year, alongside the actual outcome."""
    warehouse = open_warehouse(spark, folder)
    cutoff = warehouse.today - HALF_YEAR
    return repeat_purchase.predict_repeat_purchases(
        warehouse.silver(Feed.SALES), cutoff, HALF_YEAR.days
    )


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast, baseline and actual daily units per category for the last four weeks."""
    warehouse = open_warehouse(spark, folder)
    start_date = warehouse.today - timedelta(days=demand.HORIZON_DAYS)
    return demand.forecast_demand(warehouse.sales_with("category"), start_date)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products to each buyer, based on purchases before the last half year."""
    warehouse = open_warehouse(spark, folder)
    history = filter_purchases(warehouse.silver(Feed.SALES)).filter(
        col("order_date") < warehouse.today - HALF_YEAR
    )
    return recommendations.recommend(history)


def missing_cost_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a cost for every current product, since defaulting missing costs to 0 inflates margins."""
    warehouse = open_warehouse(spark, folder)
    return imputation.estimate_costs(
        warehouse.gold(DIM_PRODUCTS), warehouse.silver(Feed.SALES)
    )


def missing_product_line_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a product line for every current product, as a suggestion wherever decoding left ``n/a``."""
    return imputation.predict_product_lines(
        open_warehouse(spark, folder).gold(DIM_PRODUCTS)
    )


def sales_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the lines that pass the sales checks, and rank those that are outliers for their product or customer."""
    warehouse = open_warehouse(spark, folder)
    read_silver = warehouse.stored_silver([Feed.SALES])
    return anomalies.rank_anomalies(
        read_silver(Feed.SALES), warehouse.silver(Feed.PRODUCTS)
    )
