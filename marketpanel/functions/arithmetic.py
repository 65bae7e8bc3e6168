"""Ratios, growth and rounding. Division by zero returns null rather than an error or infinity."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, try_divide, when

from marketpanel.settings import BURDEN_LIMIT


def round_half_away(value: Column, digits: int | None) -> Column:
    """Round half away from zero; ``digits=None`` returns the value unchanged.

    Scaling first resolves ties on the binary value. Spark's ``round(x, n)`` resolves them on the
    decimal representation, so it disagrees with most other tools on values such as 1.005.
    """
    if digits is None:
        return value
    return F.round(value * 10**digits) / 10**digits


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even (banker's rounding), as the reports do."""
    return bround(value * 10**digits) / 10**digits


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def safe_rate(
    numerator: Column,
    denominator: Column,
    scale: float = 100,
    digits: int | None = None,
) -> Column:
    """Return ``numerator / denominator * scale``, rounded to ``digits`` places if given."""
    return round_half_away(try_divide(numerator, denominator) * scale, digits)


def pct_change(value: Column, previous: Column, digits: int | None = None) -> Column:
    """Return the percentage change from ``previous`` to ``value``."""
    return safe_rate(value - previous, previous, 100, digits)


def exceeds_ratio(
    numerator: Column, denominator: Column, threshold: float = BURDEN_LIMIT
) -> Column:
    """Check whether the unrounded ratio is strictly above ``threshold``."""
    return try_divide(numerator, denominator) > threshold


def weighted_score(weights: Mapping[str, float], digits: int | None = 1) -> Column:
    """Return the weighted sum of the named columns, added left to right; null if any is null."""
    terms = (col(name) * weight for name, weight in weights.items())
    return round_half_away(reduce(operator.add, terms), digits)
