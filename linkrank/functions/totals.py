"""Aggregates that return 0 instead of null on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally over only the rows matching ``where``."""
    value = F.col(value) if isinstance(value, str) else value
    return coalesce_zero(F.sum(value if where is None else F.when(where, value)))
