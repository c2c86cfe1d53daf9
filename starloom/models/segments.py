"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starloom.operators.profiling import key_counts
from starloom.sources.scratch import materialise

MEASURES = ("recency_days", "order_count", "sales_amount")
NUM_SEGMENTS = 5
BUYERS_PER_TASK = 500_000
MIN_TASKS = 8
# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def segment_buyers(
    rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add a 1-based ``segment`` by running k-means on the log-scaled, standardised RFM measures."""
    rfm_df = materialise(rfm_df)
    log_measures = [log1p(greatest(name, lit(0))) for name in MEASURES]
    # Round off floating-point noise, which depends on the order in which partitions are summed.
    moments = [
        struct(F.round(avg(value), 9), F.round(stddev_pop(value), 9))
        for value in log_measures
    ]
    num_buyers, *stats = rfm_df.agg(count("*"), *moments).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", lit(1))
    z_scores = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_measures, stats)
    ]
    features = array_to_vector(array(*z_scores))

    # K-means initialisation depends on partitioning and row order. Fixing both makes it reproducible on any cluster.
    points = (
        key_counts(rfm_df, MEASURES, "buyers")
        .repartition(max(MIN_TASKS, num_buyers // BUYERS_PER_TASK), *MEASURES)
        .sortWithinPartitions(*MEASURES)
        .select(features.alias("features"), "buyers")
    )
    # Only the row solver handles fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        weightCol="buyers",
        seed=seed,
        tol=TOLERANCE,
        maxIter=100,
        solver="row",
    ).fit(points)
    predictions = model.transform(rfm_df.withColumn("features", features))
    return predictions.select(*rfm_df.columns, (col("prediction") + 1).alias("segment"))
