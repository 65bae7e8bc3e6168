"""Statistical aggregates that return a defined value or null on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, covar_pop, stddev_pop, try_divide, when

from marketpanel.functions.arithmetic import clip


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(value) < F.max(value)


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), clip(correlation, 1.0))
