"""Grouped means, rates and counts.

Null keys form their own group, as in Spark SQL; pass drop_null_keys=True
for the convention of tabular tools that leave them out. Rates average a 0/1
flag over every row of a group, so a null or differently spelled value counts
as "no" rather than being skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions import indicator, round_half_up


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def _source(df: DataFrame, keys, drop_null_keys: bool) -> DataFrame:
    if drop_null_keys:
        for k in _keys(keys):
            df = df.where(F.col(k).isNotNull())
    return df


def _scaled(c: Column, scale):
    return c if scale is None else round_half_up(c, scale)


def mean_of(col: str, skip_nan: bool = False) -> Column:
    """Mean of the non-null values; with skip_nan NaN values are left out too."""
    c = F.col(col)
    return F.avg(F.when(~F.isnan(c), c) if skip_nan else c)


def rate_of(col: str, value) -> Column:
    """Share of all rows whose col equals value exactly."""
    return F.avg(indicator(col, value))


def count_of(col: str, value) -> Column:
    """Rows whose col equals value exactly (0 when none)."""
    return F.sum(indicator(col, value)).cast("bigint")


def group_agg(df: DataFrame, keys, measures: dict, drop_null_keys: bool = False) -> DataFrame:
    """One row per key with the named aggregate columns, computed in one pass."""
    keys = _keys(keys)
    src = _source(df, keys, drop_null_keys)
    return src.groupBy(*keys).agg(*[c.alias(name) for name, c in measures.items()])


def group_mean(df, keys, col, out=None, scale=None, drop_null_keys=False, skip_nan=False) -> DataFrame:
    out = out or f"avg_{col}"
    return group_agg(df, keys, {out: _scaled(mean_of(col, skip_nan), scale)}, drop_null_keys)


def group_rate(df, keys, col, value, out, scale=None, drop_null_keys=False) -> DataFrame:
    return group_agg(df, keys, {out: _scaled(rate_of(col, value), scale)}, drop_null_keys)


def group_count_if(df, keys, col, value, out, drop_null_keys=False) -> DataFrame:
    return group_agg(df, keys, {out: count_of(col, value)}, drop_null_keys)


def group_count(df, keys, out="count", drop_null_keys=False) -> DataFrame:
    return group_agg(df, keys, {out: F.count(F.lit(1))}, drop_null_keys)


def outcome_measures(which: Sequence[str]) -> dict:
    """Named aggregates shared by the condition and hospital tables."""
    catalog = {
        "admissions": F.count(F.lit(1)),
        "mean_stay": mean_of("length_of_stay"),
        "readmission_rate": rate_of("readmission", "Yes"),
        "mortality_rate": rate_of("survived", "No"),
        "survival_rate": rate_of("survived", "Yes"),
        "success_rate": rate_of("test_results", "Normal"),
        "survivors": count_of("survived", "Yes"),
        "mean_billing": mean_of("billing_amount", skip_nan=True),
    }
    return {name: catalog[name] for name in which}


def ranked_counts(df: DataFrame, key: str, out="count", position="position") -> DataFrame:
    """Counts per non-null key, numbered from the largest; ties by key.

    The window runs over the grouped result (one row per key), not the rows.
    """
    from pyspark.sql import Window

    counts = group_count(df, key, out, drop_null_keys=True)
    w = Window.orderBy(F.desc(out), F.asc(key))
    return counts.withColumn(position, F.row_number().over(w))
