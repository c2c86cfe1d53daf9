"""Imputation of the product attributes that cleansing could only fill with 0 or ``n/a``.

Products are hashed into folds by product number, and each fold is predicted by a model trained on the other folds.
All predictions are out-of-fold, so they can be evaluated against the known values without leakage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from starloom.functions.text import UNKNOWN
from starloom.operators.frames import union_all
from starloom.operators.lookup import lookup
from starloom.plans.silver import PRODUCT_LINES
from starloom.session import run_concurrently
from starloom.sources.scratch import materialise

FOLDS = 3
MIN_KNOWN_PRODUCTS = 10
COST_REGULARISATION = 0.01
# Feature hashing: buckets per distinct token, and a cap on the number of features to bound the model size.
WEIGHTS_PER_TOKEN, GREATEST_WIDTH = 32, 2**22


def estimate_costs(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Estimate a cost for every row of the product dimension. All estimates are null if too few costs are known.

    A ridge regression predicts the log ratio of cost to typical selling price from a product's name,
    category and line. Unsold products fall back to the typical price across all products; that case is trained
    on a copy of every product with its price masked.
    """
    has_cost = col("cost") > 0
    columns = [
        "product_key",
        "product_number",
        "category_id",
        "cost",
        has_cost.alias("cost_known"),
    ]
    if not _has_enough_products(products.filter(has_cost)):
        return products.select(
            *columns, lit(None).cast("double").alias("estimated_cost")
        )

    sales_by_product = sales.filter(col("sls_price") > 0).groupBy(
        col("sls_prd_key").alias("product_number")
    )
    prices = sales_by_product.agg(avg(log("sls_price")).alias("log_price"))
    with_prices = materialise(
        lookup(products, prices, "product_number", few_matches=True)
    )

    baseline = coalesce(
        "log_price", lit(with_prices.agg(avg("log_price")).first()[0] or 0.0)
    )
    token_prefix = when(isnull("log_price"), "unsold ").otherwise("sold ")
    tokens = concat(
        _tokenize_name(),
        _categorical_tokens("category", "category_id", "product_line"),
        lit(["any"]),
    )
    model_columns = {
        "tokens": transform(tokens, lambda token: concat(token_prefix, token)),
        "label": log("cost") - baseline,
    }
    masked = with_prices.dropna(subset="log_price").withColumn("log_price", lit(None))
    labelled_df = with_prices.union(masked).filter(has_cost).withColumns(model_columns)
    predictions = _predict_out_of_fold(
        _ridge_regression, labelled_df, with_prices.withColumns(model_columns), [0.0]
    )
    estimate = greatest(F.round(exp(col("prediction") + baseline), 2), lit(0.01))
    return predictions.select(*columns, estimate.alias("estimated_cost"))


def predict_product_lines(products: DataFrame) -> DataFrame:
    """Predict a line for every row of the product dimension. All predictions are null if too few lines are known.

    Uses Naive Bayes on the name tokens, the category and the order of magnitude of the cost.
    """
    is_labelled = col("product_line") != UNKNOWN
    columns = ["product_key", "product_number", "product_line"]
    if not _has_enough_products(products.filter(is_labelled)):
        return products.select(
            *columns, lit(None).cast("string").alias("predicted_line")
        )

    product_lines = lit(list(PRODUCT_LINES.values()))
    encoded = products.withColumn("magnitude", floor(log2("cost"))).withColumns(
        {
            "tokens": concat(
                _tokenize_name(), _categorical_tokens("category_id", "magnitude")
            ),
            "label": array_position(product_lines, col("product_line")) - 1.0,
        }
    )
    labels = [float(label) for label in range(len(PRODUCT_LINES))]
    predictions = _predict_out_of_fold(
        _naive_bayes, encoded.filter(is_labelled), encoded, labels
    )
    return predictions.select(
        *columns, product_lines[col("prediction").cast("int")].alias("predicted_line")
    )


def _ridge_regression() -> Estimator:
    return LinearRegression(
        solver="l-bfgs",
        maxIter=25,
        regParam=COST_REGULARISATION,
        standardization=False,
        fitIntercept=False,
    )


def _naive_bayes() -> Estimator:
    """Create a Naive Bayes estimator with smoothing scaled down, because most hash buckets are empty."""
    return NaiveBayes(smoothing=1 / WEIGHTS_PER_TOKEN)


def _has_enough_products(labelled_df: DataFrame) -> bool:
    return (
        labelled_df.agg(count_distinct("product_number")).first()[0]
        >= MIN_KNOWN_PRODUCTS
    )


def _tokenize_name() -> Column:
    words = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"\p{L}+"), 0
    )
    return array_distinct(words)


def _categorical_tokens(*columns: str) -> Column:
    return array(*(concat_ws("=", lit(name), name) for name in columns))


def _predict_out_of_fold(
    make_estimator: Callable[[], Estimator],
    labelled_df: DataFrame,
    scoring_df: DataFrame,
    labels: Sequence[float],
) -> DataFrame:
    """Add a ``prediction`` from each row's ``tokens``, using a model trained on the other folds of ``labelled_df``.

    Every training set is padded with one row without tokens for each of ``labels``, so that it is never empty
    or missing a class.
    """
    vocab_size = scoring_df.select(explode("tokens")).distinct().count()
    num_features = min(
        2 ** (WEIGHTS_PER_TOKEN * vocab_size).bit_length(), GREATEST_WIDTH
    )
    hash_tokens = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform
    padding_df = scoring_df.sparkSession.range(1, numPartitions=1).select(
        array(), explode(lit(list(labels)))
    )
    fold = pmod(xxhash64("product_number"), lit(FOLDS))

    def predict_fold(held_out: int) -> DataFrame:
        train_df = (
            labelled_df.filter(fold != held_out)
            .select("tokens", "label")
            .union(padding_df)
        )
        return (
            make_estimator()
            .fit(hash_tokens(train_df))
            .transform(hash_tokens(scoring_df.filter(fold == held_out)))
        )

    return union_all(
        run_concurrently(
            scoring_df.sparkSession,
            [partial(predict_fold, index) for index in range(FOLDS)],
        )
    )
