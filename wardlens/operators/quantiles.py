"""Exact and approximate quantiles, per group.

Exact quantiles interpolate linearly at position (n-1)p of the sorted values
(Hyndman and Fan type 7). They are computed from value counts: one
aggregation collapses repeated values map-side, then a running sum over each
group's distinct values gives every value's rank range. Memory per group is
bounded by its number of distinct values, not its number of rows, and the
sort behind the running sum spills to disk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.plans.workspace import stored

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Where a column's value range is cut before ranks are looked up: so far on either side of each wanted quantile.
CUT_AT = (-0.1, -0.01, 0.01, 0.1)


def valid(c) -> Column:
    """Neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def measures_long(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys, column_name, x) for every non-null, non-NaN value of each column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
    return df.select(*keys, F.explode(cells).alias("_m")).select(*keys, "_m.*").where(valid("x"))


def value_counts(df: DataFrame, col: str, keys: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """(keys, value, _c): how often each non-null, non-NaN value occurs.

    If a column `times` is named, each row counts as often as it says.
    """
    v = F.col(col).cast("double").alias("value")
    return (
        df.where(valid(col))
        .groupBy(*keys, v)
        .agg((F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    )


def ranked_values(counts: DataFrame, keys: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Add n and each quantile to every (keys, value, _c) row of its group."""
    keys = list(keys)
    running = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    out = counts.withColumn("_hi", F.sum("_c").over(running)).withColumn("n", F.sum("_c").over(whole))
    out = out.withColumn("_lo", F.col("_hi") - F.col("_c"))
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        lo_i, hi_i = F.floor(h), F.ceil(h)
        at_lo = F.max(F.when((F.col("_lo") <= lo_i) & (lo_i < F.col("_hi")), F.col("value"))).over(whole)
        at_hi = F.max(F.when((F.col("_lo") <= hi_i) & (hi_i < F.col("_hi")), F.col("value"))).over(whole)
        out = out.withColumn(name, at_lo + (at_hi - at_lo) * (h - lo_i))
    return out


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Mapping[str, float] = QUARTILES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """(keys, n, <name> per prob) over the non-null, non-NaN values of col.

    Groups without values are absent.
    """
    keys = list(keys)
    ranked = ranked_values(value_counts(df, col, keys), keys, probs)
    return ranked.groupBy(*keys).agg(
        F.max("n").cast("bigint").alias("n"), *[F.max(name).alias(name) for name in probs]
    )


def slice_of(x: Column, cuts: Sequence[float], first: int = 0) -> Column:
    """first plus the number of the ascending cuts that are below x, found by halving."""
    if not cuts:
        return F.lit(first)
    mid = len(cuts) // 2
    return F.when(x <= cuts[mid], slice_of(x, cuts[:mid], first)).otherwise(slice_of(x, cuts[mid + 1 :], first + mid + 1))


def column_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Mapping[str, float] = QUARTILES, keys: Sequence[str] = ()
) -> DataFrame:
    """(keys, column_name, <name> per prob): exact quantiles of several columns, whatever their number of distinct values.

    Rough quantiles cut each column's values into slices. The sizes of the
    slices tell which of them hold a wanted rank, and only the rows of those
    are shuffled and sorted, each slice by itself. Groups without values are absent.
    """
    g = [*keys, "column_name"]
    points = sorted({min(max(p + d, 0.0), 1.0) for p in probs.values() for d in CUT_AT})
    rough = df.agg(*[F.percentile_approx(F.when(valid(c), F.col(c).cast("double")), points, 1000).alias(c) for c in cols]).first()
    value = {c: F.col(c).cast("double") for c in cols}
    cells = [F.struct(F.lit(c).alias("column_name"), x.alias("x"), slice_of(x, rough[c] or []).alias("_slice")) for c, x in value.items()]
    long = df.select(*keys, F.explode(F.array(*cells)).alias("_m")).select(*keys, "_m.*").where(valid("x"))

    def places(p: float) -> tuple[Column, Column, Column]:
        h = (F.col("_total") - 1) * F.lit(p)
        return h, F.floor(h), F.ceil(h)

    def holds(lo: Column, rank: Column, hi: Column) -> Column:
        return (lo <= rank) & (rank < hi)

    before = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = long.groupBy(*g, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    sizes = sizes.withColumn("_total", F.sum("_n").over(Window.partitionBy(*g)))
    wanted = F.array(*[rank for p in probs.values() for rank in places(p)[1:]])
    sizes = stored(sizes.where(F.exists(wanted, lambda r: holds(F.col("_before"), r, F.col("_before") + F.col("_n")))).drop("_n"))
    counts = long.join(sizes, [*g, "_slice"]).groupBy(*g, "_slice", "_before", "_total", "x").agg(F.count(F.lit(1)).alias("_c"))

    running = Window.partitionBy(*g, "_slice").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_hi", F.col("_before") + F.sum("_c").over(running))
    lo, hi = F.col("_hi") - F.col("_c"), F.col("_hi")
    found = ranked.groupBy(*g, "_total").agg(
        *[F.max(F.when(holds(lo, r, hi), F.col("x"))).alias(f"_{name}_{i}") for name, p in probs.items() for i, r in enumerate(places(p)[1:])]
    )
    between = lambda name, h, low: F.col(f"_{name}_0") + (F.col(f"_{name}_1") - F.col(f"_{name}_0")) * (h - low)
    return found.select(*g, *[between(name, *places(p)[:2]).alias(name) for name, p in probs.items()])


def approx_quantiles(
    df: DataFrame,
    col: str,
    probs: Mapping[str, float] = QUARTILES,
    keys: Sequence[str] = (),
    relative_error: float = 0.001,
) -> DataFrame:
    """(keys, n, <name> per prob) within relative_error rank error.

    Uses Spark's mergeable quantile sketch, so a hot group is summarised
    map-side and never gathers its rows in one task. Each result is one of
    the group's values.
    """
    keys = list(keys)
    accuracy = int(round(1.0 / relative_error))
    v = F.col(col).cast("double")
    names = list(probs)
    sketch = F.percentile_approx(v, [probs[n] for n in names], accuracy)
    out = df.where(valid(col)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("_q")
    )
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
