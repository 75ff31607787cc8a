"""Safe casts for raw strings. Unparseable values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_number(text: Column | str) -> Column:
    """Parse a decimal string, ``NaN`` or ``Infinity`` as a double."""
    return _to_column(text).try_cast("double")


def as_count(text: Column | str) -> Column:
    """Parse a number and truncate it toward zero; NaN and values outside the 32-bit range become null."""
    return as_number(text).try_cast("int")


def as_date(text: Column | str) -> Column:
    """Parse a year-month-day date, ignoring any trailing time and time zone."""
    return _to_column(text).try_cast("date")


def as_flag(text: Column | str) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 as a boolean, ignoring case."""
    return _to_column(text).try_cast("boolean")


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(_to_column(number).cast("double")) < float("inf")


def positive_or_null(number: Column | str) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return F.when((_to_column(number) > 0) & is_finite(number), _to_column(number))


def clip(number: Column, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]`` to limit the impact of mistyped outliers. Nulls are preserved."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)
