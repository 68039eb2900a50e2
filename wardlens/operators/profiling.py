"""Whole-table profiles: summary, medians, missing values, describe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions import round_half_up
from wardlens.operators.quantiles import QUARTILES, column_quantiles, valid
from wardlens.schema import MEASURES, NUMERIC_COLUMNS


def summary_stats(df: DataFrame, cols: Sequence[str] = MEASURES, scale: int | None = 2) -> DataFrame:
    """One row: count of rows, then mean and sample deviation of each column.

    Nulls are skipped; a NaN makes that column's mean and deviation NaN; a
    deviation needs two values.
    """
    def r(c):
        return c if scale is None else round_half_up(c, scale)

    return df.agg(
        F.count(F.lit(1)).alias("count"),
        *[r(F.avg(c)).alias(f"mean_{c}") for c in cols],
        *[r(F.stddev_samp(c)).alias(f"stddev_{c}") for c in cols],
    )


def approx_medians(df: DataFrame, cols: Sequence[str] = MEASURES, relative_error: float = 0.0001) -> DataFrame:
    """One row: row count and an approximate median of each column.

    Every median is an observed value whose rank is within relative_error of
    the middle; all columns share one pass over the data. Null and NaN are
    ignored; a column without values gives null.
    """
    accuracy = int(round(1.0 / relative_error))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.percentile_approx(F.when(valid(c), F.col(c).cast("double")), 0.5, accuracy).alias(f"median_{c}")
            for c in cols
        ],
    )


def missing_values(df: DataFrame) -> DataFrame:
    """(column_name, n_missing) for every column; NaN counts as missing in
    floating-point columns."""
    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    wide = df.agg(*[F.count_if(missing(f)).alias(f.name) for f in df.schema.fields])
    return wide.unpivot([], df.columns, "column_name", "n_missing")


def describe_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column, for each group of non-null keys.

    Values are each column's non-null, non-NaN entries. A column without
    values still has a row, with count 0 and nulls elsewhere.
    """
    cols = list(cols)
    stats = df.groupBy(*keys).agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.when(valid(c), 1)).alias("count"),
                F.avg(F.when(valid(c), F.col(c).cast("double"))).alias("mean"),
                F.stddev_samp(F.when(valid(c), F.col(c).cast("double"))).alias("std"),
                F.min(F.when(valid(c), F.col(c).cast("double"))).alias("min"),
                F.max(F.when(valid(c), F.col(c).cast("double"))).alias("max"),
            ).alias(f"_{c}")
            for c in cols
        ]
    )
    per_column = stats.select(*keys, F.explode(F.array(*[f"_{c}" for c in cols])).alias("s")).select(*keys, "s.*")
    probs = {"q25": QUARTILES["q1"], "q50": QUARTILES["median"], "q75": QUARTILES["q3"]}
    quart = column_quantiles(df, cols, probs, keys)
    out = per_column.join(quart, [*keys, "column_name"], "left")
    return out.select(*keys, "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
