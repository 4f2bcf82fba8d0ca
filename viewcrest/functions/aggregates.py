"""Helpers for null-safe sums and overflow-safe multiplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, when


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`, returning 0 instead of null."""
    values = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(values), lit(0))


def to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that multiplication stays exact."""
    return value.cast("decimal(20,0)")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
