"""Unit conversions for height and weight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hooplake.functions.casts import is_finite

# The international definitions of the inch, the foot and the pound.
CM_PER_INCH = 2.54
INCHES_PER_FOOT = 12
KG_PER_POUND = 0.45359237


def inches_to_cm(inches: Column) -> Column:
    """Convert inches to centimetres, rounded to two decimals."""
    return F.round(inches * CM_PER_INCH, 2)


def pounds_to_kg(pounds: Column) -> Column:
    """Convert pounds to kilograms, rounded to two decimals."""
    return F.round(pounds * KG_PER_POUND, 2)


def feet_and_inches(inches: Column) -> Column:
    """Format a height as whole ``feet,inches``, e.g. 78.5 as ``6,6``. Non-finite values become null."""
    feet = F.floor(inches / INCHES_PER_FOOT)
    remainder = (inches % INCHES_PER_FOOT).try_cast("int")
    return F.when(
        is_finite(inches),
        F.concat_ws(",", feet.cast("string"), remainder.cast("string")),
    )
