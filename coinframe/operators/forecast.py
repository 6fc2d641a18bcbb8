"""Forecast the volatility of an asset's coming rows with a linear model.

The model rests on sums that Spark combines, so it learns from any number of rows at
once. It sees each asset's short and long volatility and their past mean, as short
volatility returns towards that. Rows count by the inverse of their volatility, so
that wild assets do not decide alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike, date_lit
from coinframe.operators.features import SHORT_WINDOW, asset_window

LEAST_VOLATILITY = 1e-3  # calmer rows count no more than these
INPUTS = ["_one", "volatility_7d", "volatility_30d", "_mean"]
UNTAUGHT = [0.0, 0.0, 0.0, 1.0]  # without earlier rows, an asset's own mean is the forecast


def with_inputs(rows: DataFrame) -> DataFrame:
    """Rows with both volatilities, the model's inputs, and the volatility seven rows on (``actual``, on ``_seen``) if it is there."""
    w = asset_window()
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "asset_id", "date", "volatility_7d", "volatility_30d", F.lit(1.0).alias("_one"), F.avg("volatility_7d").over(past).alias("_mean"),
        F.lead("volatility_7d", SHORT_WINDOW).over(w).alias("actual"), F.lead("date", SHORT_WINDOW).over(w).alias("_seen"),
    ).filter(F.col("volatility_7d").isNotNull() & F.col("volatility_30d").isNotNull())


def learn(rows: DataFrame, cutoff: DateLike) -> list[float]:
    """Weights of the inputs, by least squares over what had happened before ``cutoff``."""
    weight = 1 / F.greatest("volatility_30d", F.lit(LEAST_VOLATILITY))
    columns = [*INPUTS, "actual"]
    products = [F.sum(F.col(a) * F.col(b) * weight * weight) for i, a in enumerate(columns) for b in columns[i:]]
    known = rows.filter((F.col("_seen") < date_lit(cutoff)) & F.col("actual").isNotNull())
    sums = known.agg(*products).first()
    if sums[0] is None:
        return UNTAUGHT
    table = np.zeros((len(columns), len(columns)))
    table[np.triu_indices(len(columns))] = sums
    table = table + np.triu(table, 1).T
    return [float(w) for w in np.linalg.lstsq(table[:-1, :-1], table[:-1, -1], rcond=1e-10)[0]]


def predicted(weights: list[float]) -> Column:
    """The forecast, never below 0."""
    return F.greatest(reduce(Column.__add__, [F.col(c) * w for c, w in zip(INPUTS, weights, strict=True)]), F.lit(0.0))


def forecast_volatility(rows: DataFrame, cutoff: DateLike) -> DataFrame:
    """Forecasts for all rows from ``cutoff`` on, learned from earlier ones; ``rows`` holds each asset's volatilities by date.

    A row's forecast uses nothing dated after it. ``rows`` is read twice.
    """
    given = with_inputs(rows)
    weights = learn(given, cutoff)
    return given.filter(F.col("date") >= date_lit(cutoff)).select(
        "asset_id", "date", "volatility_7d", "actual", predicted(weights).alias("forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts, and of taking today's volatility instead, where the outcome is known."""
    return forecasts.filter(F.col("actual").isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("volatility_7d") - F.col("actual"))).alias("repeat_error"))
