"""Arithmetic and ordering helpers with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(count: Column | str) -> Column:
    """Coalesce a null count to 0 and cast to bigint so that adding two counts cannot overflow."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def nulls_last(*values: Column | str) -> Column:
    """Build a sort key for ``min_by`` that orders by each value ascending, with nulls last."""
    return F.struct(*[F.struct(F.isnull(value), value) for value in values])
