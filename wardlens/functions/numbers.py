"""Numeric cleanup of bills."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c, scale: int = 2) -> Column:
    """Round to `scale` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal form, so 1.005 gives
    1.01. NaN and null pass through.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, scale)


def clamp_min(c, floor: float = 0.0) -> Column:
    """Replace values below floor by floor; null and NaN pass through.

    Unlike greatest(c, floor), a null stays null, and -0.0 is not below 0.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < F.lit(floor), F.lit(floor)).otherwise(col)
