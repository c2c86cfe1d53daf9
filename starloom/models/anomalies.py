"""Anomaly detection for sales lines that pass all data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from starloom.operators.lookup import flag_orphan_keys, lookup
from starloom.operators.numbering import number_rows
from starloom.quality.suites import has_invalid_amounts, has_invalid_dates
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise, materialise_all

ANOMALY_THRESHOLD = 4.0
# If the customer has fewer other lines than this, quantity is scored against the product's statistics instead.
MIN_PEER_LINES = 3
# An order this many days before its product's first version scores one point.
PRELAUNCH_DAYS = 365


class Signal(NamedTuple):
    """A numeric feature that is expected to be similar across the lines of one product or customer.

    ``spread`` is a floor on the standard deviation. Without it, any discount on a fixed price would be an outlier.
    """

    value: Column
    spread: float


def rank_anomalies(
    sales: DataFrame, products: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every silver sales line that passes the sales checks and has a customer id and a known product.

    A line's score is its largest absolute z-score relative to the other lines of its product or its
    customer; ``reason`` names that signal. Leave-one-out statistics keep an outlier from masking itself by
    inflating the variance. Lines scoring at least ``threshold`` are ``flagged`` and get an ``anomaly_rank``,
    highest score first.
    """
    signals = _build_signals()
    is_valid = ~(coalesce(has_invalid_dates(), lit(False)) | has_invalid_amounts())
    checked = flag_orphan_keys(
        sales, {"sls_prd_key": products.select("prd_key")}
    ).dropna(subset="sls_cust_id")
    valid_lines = checked.filter(is_valid & ~col("sls_prd_key_dangles")).select(
        Feed.SALES.columns
    )

    launch_dates = products.groupBy(col("prd_key").alias("sls_prd_key")).agg(
        F.min("prd_start_dt").alias("launch")
    )
    product_stats = _compute_peer_moments(
        valid_lines, "sls_prd_key", signals["sls_prd_key"]
    ).join(launch_dates, "sls_prd_key")
    customer_stats = _compute_peer_moments(
        valid_lines, "sls_cust_id", signals["sls_cust_id"]
    )
    product_stats, customer_stats = materialise_all(product_stats, customer_stats)

    def compute_z_scores(group_key: str) -> dict[str, Column]:
        return {
            name: _peer_z_score(name, signal)
            for name, signal in signals[group_key].items()
        }

    # Compute the customer z-scores first, so the next shuffle carries two scores instead of the statistics.
    has_customer_history = col("has_habit")
    with_customer_scores = (
        lookup(valid_lines, customer_stats, "sls_cust_id", few_matches=True)
        .withColumns(
            compute_z_scores("sls_cust_id")
            | {"has_habit": col("usual_quantity_for_customer.lines") > MIN_PEER_LINES}
        )
        .select(*valid_lines.columns, *signals["sls_cust_id"], has_customer_history)
    )
    with_product_stats = lookup(
        with_customer_scores,
        product_stats,
        "sls_prd_key",
        few_matches=True,
        probe=valid_lines,
    )

    scores = compute_z_scores("sls_prd_key") | {
        name: col(name) for name in signals["sls_cust_id"]
    }
    scores["ordered_before_launch"] = (
        datediff("launch", "sls_order_dt") / PRELAUNCH_DAYS
    )
    scores["quantity_for_customer"] = when(
        has_customer_history, scores["quantity_for_customer"]
    )
    scores["quantity_for_product"] = when(
        ~has_customer_history, scores["quantity_for_product"]
    )
    max_score = greatest(*scores, lit(0.0))
    reason = coalesce(*(when(col(name) == max_score, name) for name in scores))
    result_columns = F.round(max_score, 4).alias("anomaly_score"), reason.alias(
        "reason"
    )
    scored = materialise(
        with_product_stats.withColumns(scores).select(
            *Feed.SALES.columns, *result_columns
        )
    )
    scored = scored.withColumn("flagged", col("anomaly_score") >= threshold)

    flagged = scored.filter("flagged").withColumn("descending", -col("anomaly_score"))
    ranked = number_rows(
        flagged, ["descending", *Feed.SALES.columns], "anomaly_rank"
    ).drop("descending")
    return ranked.unionByName(scored.filter("NOT flagged"), allowMissingColumns=True)


def _build_signals() -> dict[str, dict[str, Signal]]:
    """Return the signals by peer group key. Prices and quantities vary multiplicatively, so they are log-scaled."""
    return {
        "sls_prd_key": {
            "price_for_product": Signal(log("sls_price"), 0.2),
            "quantity_for_product": Signal(log("sls_quantity"), 0.7),
            "date_for_product": Signal(unix_date("sls_order_dt").cast("double"), 365.0),
            "shipping_time_for_product": Signal(
                log1p(datediff("sls_ship_dt", "sls_order_dt")), 0.5
            ),
        },
        "sls_cust_id": {
            "quantity_for_customer": Signal(log("sls_quantity"), 0.7),
            "due_time_for_customer": Signal(
                log1p(datediff("sls_due_dt", "sls_order_dt")), 0.4
            ),
        },
    }


def _compute_peer_moments(
    lines: DataFrame, group_key: str, signals: Mapping[str, Signal]
) -> DataFrame:
    def build_moments(name: str) -> Column:
        value = signals[name].value
        moments = (
            count(value).alias("lines"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
        )
        return struct(*moments).alias(f"usual_{name}")

    return (
        lines.dropna(subset=group_key)
        .groupBy(group_key)
        .agg(*map(build_moments, signals))
    )


def _peer_z_score(name: str, signal: Signal) -> Column:
    """Return the line's absolute leave-one-out z-score within its peer group, or null if it has no peers."""
    line_count, mean, variance = (
        col(f"usual_{name}.{field}") for field in ("lines", "mean", "variance")
    )
    peer_count = nullif(line_count - 1, lit(0))
    deviation = signal.value - mean
    peer_variance = (
        (variance - deviation * deviation / peer_count) * line_count / peer_count
    )
    return F.abs(deviation) * sqrt(
        line_count / peer_count / greatest(peer_variance, lit(signal.spread**2))
    )
