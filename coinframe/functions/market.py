"""Market formulas as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinframe.functions.cleaning import as_col

# Upper bounds of the 30-row volatility regimes, in increasing order; a value
# equal to a bound belongs to the next, higher regime.
REGIME_BOUNDS = [(0.02, "LOW"), (0.05, "NORMAL"), (0.08, "HIGH")]
TOP_REGIME = "EXTREME"


def simple_return(close, prev_close) -> Column:
    """``(close - prev) / prev`` when ``prev > 0``, else NULL."""
    close, prev = as_col(close), as_col(prev_close)
    return F.when(prev > 0, (close - prev) / prev)


def log_return(close, prev_close) -> Column:
    """``ln(close / prev)`` when both prices are positive, else NULL."""
    close, prev = as_col(close), as_col(prev_close)
    return F.when((prev > 0) & (close > 0), F.log(close / prev))


def high_low_range(high, low, close) -> Column:
    """Intraday range relative to the close, ``(high - low) / close`` when ``close > 0``."""
    high, low, close = as_col(high), as_col(low), as_col(close)
    return F.when(close > 0, (high - low) / close)


def drawdown(close, peak) -> Column:
    """Distance of ``close`` below the rolling ``peak``: ``(close - peak) / peak`` when ``peak > 0``."""
    close, peak = as_col(close), as_col(peak)
    return F.when(peak > 0, (close - peak) / peak)


def volatility_regime(volatility_30d) -> Column:
    """LOW / NORMAL / HIGH / EXTREME by :data:`REGIME_BOUNDS`; NULL stays NULL."""
    vol = as_col(volatility_30d)
    expr = F.when(vol.isNull(), F.lit(None).cast("string"))
    for bound, label in REGIME_BOUNDS:
        expr = expr.when(vol < bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_REGIME))
