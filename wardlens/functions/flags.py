"""0/1 indicators of exact text values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def indicator(c, value) -> Column:
    """1 when the column equals value exactly (case and spaces count), else 0.

    Null never matches, so the flag itself is never null and rates built by
    averaging it divide by every row of a group.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.eqNullSafe(F.lit(value)).cast("int")
