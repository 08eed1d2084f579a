"""Numeric helpers: guarded division, clipping and forecast error measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str, default: float) -> Column:
    """numerator / denominator, or ``default`` when the denominator is 0 or NULL."""
    den = _col(denominator)
    return F.when((den == 0) | den.isNull(), F.lit(float(default))).otherwise(
        _col(numerator).cast("double") / den.cast("double")
    )


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL."""
    x = _col(c)
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def abs_error_sum(actual: Column | str, predicted: Column | str) -> Column:
    return F.sum(F.abs(_col(actual) - _col(predicted)))


def wape(actual: Column | str, predicted: Column | str) -> Column:
    """Weighted absolute percentage error, pooled over the rows of an aggregate.

    100 * sum|y - p| / sum|y|, where a zero denominator counts as 1.
    """
    den = F.sum(F.abs(_col(actual)))
    den = F.when(den == 0, F.lit(1.0)).otherwise(den)
    return F.lit(100.0) * abs_error_sum(actual, predicted) / den


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Mean absolute error over the rows of an aggregate."""
    return F.avg(F.abs(_col(actual) - _col(predicted)))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Root mean squared error over the rows of an aggregate."""
    diff = _col(actual) - _col(predicted)
    return F.sqrt(F.avg(diff * diff))


def improvement(base: Column | str, model: Column | str) -> Column:
    """Relative improvement in percent of ``model`` over ``base``; a zero base counts as 1."""
    b = _col(base)
    return F.lit(100.0) * (b - _col(model)) / F.when(b == 0, F.lit(1.0)).otherwise(b)
