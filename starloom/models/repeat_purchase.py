"""Repeat purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    median,
    when,
)

from starloom.reports.customers import filter_purchases
from starloom.sources.scratch import materialise, materialise_all

REGULARISATION = 1e-4


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the probability that each buyer seen before ``cutoff`` orders within the horizon, with the outcome.

    A logistic regression is trained at an earlier cutoff, with a label window that ends at ``cutoff``, so no data
    from ``cutoff`` onwards leaks into the predictions. At least half of the history precedes the label window. If
    that makes the window shorter than the horizon, the probability is compounded to the horizon's length.
    """
    visits = materialise(
        filter_purchases(sales).select("customer_id", "order_date").distinct()
    )
    median_age_days = _median_visit_age_days(visits, cutoff)
    window_days = max(min(horizon_days, median_age_days - 1), 1)
    train_cutoff = cutoff - timedelta(days=window_days)
    train_df, scoring_df = materialise_all(
        _build_buyer_features(
            visits,
            train_cutoff,
            window_days,
            window_days,
            max(2 * median_age_days - window_days, 1),
        ),
        _build_buyer_features(
            visits, cutoff, horizon_days, window_days, 2 * median_age_days
        ),
    )
    model_columns = {
        "features": array_to_vector("habits"),
        "label": col("bought_again").cast("double"),
    }

    num_examples, num_positives = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION, tol=1e-3
        )
        scoring_df = estimator.fit(train_df.withColumns(model_columns)).transform(
            scoring_df.withColumns(model_columns)
        )
        probability = 1 - F.pow(1 - col("prediction"), horizon_days / window_days)
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    rounded = F.round(probability, 6).alias("probability")
    return scoring_df.select("customer_id", "last_order_date", "bought_again", rounded)


def _median_visit_age_days(visits: DataFrame, cutoff: date) -> int:
    """Return the median age in days of visits before the cutoff. Unlike the maximum, it is robust to mistyped dates."""
    age = datediff(lit(cutoff), "order_date")
    return int(visits.filter(age > 0).agg(median(age)).first()[0] or 1)


def _build_buyer_features(
    visits: DataFrame,
    cutoff: date,
    horizon_days: int,
    window_days: int,
    history_days: int,
) -> DataFrame:
    """Build each buyer's features from visits before ``cutoff``, labelled by whether they bought within the horizon.

    Visit counts are normalised to a rate per ``window_days`` of available history, to be comparable across cutoffs.
    """
    age = datediff(lit(cutoff), "order_date")
    past_age = when(age > 0, age)
    rates = [
        count_if(past_age <= days) * window_days / min(days, history_days)
        for days in (window_days, 2 * window_days)
    ]
    rates.append(count(past_age) * window_days / history_days)
    recency, tenure = F.min(past_age), F.max(past_age)
    return (
        visits.groupBy("customer_id")
        .agg(
            F.max(when(age > 0, col("order_date"))).alias("last_order_date"),
            F.max(age.between(1 - horizon_days, 0)).alias("bought_again"),
            array(*map(log1p, [recency, recency / window_days, tenure, *rates])).alias(
                "habits"
            ),
        )
        .dropna(subset="last_order_date")
    )
