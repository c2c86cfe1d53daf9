"""Daily demand forecast per category: the category's recent level times a seasonal and a weekday factor.

Both factors are estimated across all categories, because a single category's daily sales are too noisy. Past days
are weighted with exponential decay.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from starloom.functions.amounts import total
from starloom.functions.literals import array_literal
from starloom.sources.scratch import materialise

DAYS_PER_WEEK = 7
HORIZON_DAYS = 4 * DAYS_PER_WEEK
BASELINE_DAYS = 52 * DAYS_PER_WEEK
# Half-lives in weeks for the level, and for the weekday and seasonal factors.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 9, 104
# A prior year is used for seasonality only if this much history precedes the forecast date in that year.
SEASON_LEAD_DAYS = 2 * LEVEL_HALF_LIFE * DAYS_PER_WEEK
PEAK_DAY_QUANTILE = 0.995


def forecast_demand(
    sales: DataFrame,
    start_date: date,
    horizon_days: int = HORIZON_DAYS,
    busy_quantile: float = PEAK_DAY_QUANTILE,
) -> DataFrame:
    """Forecast daily units from ``start_date`` using only earlier sales, alongside actuals and a flat baseline.

    Args:
        busy_quantile: daily totals are capped at this quantile before fitting, so that one mistyped quantity
            cannot distort the forecast. Use 1 to disable capping.
    """
    if not 0 < horizon_days <= BASELINE_DAYS:
        raise ValueError(
            f"the horizon must be 1 to {BASELINE_DAYS} days, not {horizon_days}"
        )
    offset, units = col("offset"), col("units")
    demand = materialise(
        sales.dropna(subset=["category", "order_date"])
        .filter(col("quantity") > 0)
        .groupBy("category", datediff("order_date", lit(start_date)).alias("offset"))
        .agg(F.sum("quantity").alias("units"))
        .filter(offset < horizon_days)
    )
    # Safe to collect: there is at most one row per calendar day.
    daily_totals = dict(
        demand.filter(offset < 0).groupBy(offset).sum("units").collect()
    )
    daily_cap = np.quantile(list(daily_totals.values()) or [0], busy_quantile)
    history = np.zeros(-min(daily_totals, default=-1))
    history[list(daily_totals)] = np.minimum(list(daily_totals.values()), daily_cap)

    outlier_days = [
        {"day": day, "share": daily_cap / units_sold}
        for day, units_sold in daily_totals.items()
        if units_sold > daily_cap
    ]
    cap_ratios = map_from_entries(
        array_literal(outlier_days, "struct<day: int, share: double>")
    )
    capped_units = units * coalesce(try_element_at(cap_ratios, offset), lit(1.0))
    decay_weight = when(
        offset < 0, F.pow(0.5, floor((-1 - offset) / DAYS_PER_WEEK) / LEVEL_HALF_LIFE)
    )

    category_stats = demand.groupBy("category").agg(
        F.min(offset).alias("first_sale"),
        (total(when(offset.between(-BASELINE_DAYS, -1), units)) / BASELINE_DAYS).alias(
            "baseline_units"
        ),
        (
            total(capped_units * decay_weight)
            / _decay_weights(_count_trading_days(history), LEVEL_HALF_LIFE).sum()
        ).alias("level"),
        map_from_entries(collect_list(when(offset >= 0, struct(offset, units)))).alias(
            "actuals"
        ),
    )
    factors = _weekday_factors(history, horizon_days) * _seasonal_factors(
        history, horizon_days
    )
    return (
        category_stats.filter(col("first_sale") < 0)
        .select(
            "*",
            posexplode(array_literal(factors.tolist(), "double")).alias(
                "offset", "factor"
            ),
        )
        .select(
            "category",
            date_add(lit(start_date), offset).alias("forecast_day"),
            zeroifnull(try_element_at("actuals", offset)).alias("actual_units"),
            "baseline_units",
            F.round(col("level") * col("factor"), 4).alias("forecast_units"),
        )
    )


def _weekday_factors(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Return each forecast day's weekday mean relative to the average day, given daily totals up to yesterday."""
    trading_days = _count_trading_days(history)
    if trading_days < DAYS_PER_WEEK:
        return np.ones(horizon_days)
    weekdays = np.arange(-len(history), 0) % DAYS_PER_WEEK
    weights = _decay_weights(len(history), PATTERN_HALF_LIFE)
    means = np.bincount(weekdays, history * weights) / np.bincount(
        weekdays[-trading_days:], weights[-trading_days:]
    )
    return (
        np.resize(means / means.mean(), horizon_days)
        if means.any()
        else np.ones(horizon_days)
    )


def _seasonal_factors(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Return prior years' demand on each forecast day, relative to the level before the start date in those years."""
    # A centred 7-day moving average removes the weekday effect.
    smoothed = np.convolve(history, np.ones(DAYS_PER_WEEK) / DAYS_PER_WEEK, "same")
    trading_days = _count_trading_days(history)
    level_before = 0.0
    demand_after = np.zeros(horizon_days)
    for lag in (
        np.arange(365.25, trading_days - SEASON_LEAD_DAYS, 365.25).round().astype(int)
    ):
        weight = 0.5 ** (lag / DAYS_PER_WEEK / PATTERN_HALF_LIFE)
        lookback = (trading_days - lag) // DAYS_PER_WEEK * DAYS_PER_WEEK
        level_before += weight * np.average(
            history[-lag - lookback : -lag],
            weights=_decay_weights(lookback, LEVEL_HALF_LIFE),
        )
        demand_after += weight * smoothed[-lag : horizon_days - lag]
    return demand_after / level_before if level_before else np.ones(horizon_days)


def _count_trading_days(history: np.ndarray) -> int:
    """Count the days since sales began or last resumed after a gap of over a year. Earlier days are not zero demand."""
    sale_days = np.flatnonzero(history)
    period_starts = sale_days[
        np.diff(sale_days, prepend=-BASELINE_DAYS - 1) > BASELINE_DAYS
    ]
    return len(history) - int(period_starts.max(initial=0))


def _decay_weights(days: int, half_life: int) -> np.ndarray:
    """Return exponential decay weights, oldest day first. Weights are constant within a week to avoid weekday bias."""
    return 0.5 ** (np.arange(days)[::-1] // DAYS_PER_WEEK / half_life)
