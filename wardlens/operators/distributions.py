"""Distribution statistics behind histograms, density curves and box plots.

Each takes optional group keys, so the same statistic can be computed per
dashboard selection. What each group needs (ranges, bandwidths, fences) is
stored as a table first. Spark then knows its size: a small one is broadcast,
so that no row is shuffled to meet it, and a large one is joined by key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.quantiles import QUARTILES, measures_long, ranked_values, valid, value_counts
from wardlens.plans.workspace import stored
from wardlens.schema import HISTOGRAM_MEASURES

# Grid points further than this many bandwidths from a value get a kernel
# weight of exactly zero in double precision.
REACH = 41.0


def histogram(
    df: DataFrame, cols: Sequence[str] = HISTOGRAM_MEASURES, bins: int = 30, keys: Sequence[str] = ()
) -> DataFrame:
    """(keys, column_name, bin, lo, hi, n): equal-width bin counts.

    Bins span the values' min to max (±0.5 when they are equal) and are
    half-open except the last, which also takes the max. Empty bins appear
    with n = 0; a column without values has no rows.
    """
    g = [*keys, "column_name"]
    long = measures_long(df, cols, keys)
    rng = long.groupBy(*g).agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    rng = rng.select(
        *g,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    rng = stored(rng).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    x, lo, w = F.col("x"), F.col("_lo"), F.col("_w")
    last = bins - 1
    i0 = F.least(F.floor((x - lo) / w).cast("int"), F.lit(last))
    i1 = F.when(x < lo + i0 * w, i0 - 1).otherwise(i0)
    i2 = F.when((i1 < last) & (x >= lo + (i1 + 1) * w), i1 + 1).otherwise(i1)
    counts = (
        long.join(rng, g)
        .select(*g, i2.alias("bin"))
        .groupBy(*g, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = rng.select(*g, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bin"))
    grid = grid.select(
        *g,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == last, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
    )
    return grid.join(counts, [*g, "bin"], "left").select(
        *g, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def density_curve(
    df: DataFrame,
    cols: Sequence[str] = HISTOGRAM_MEASURES,
    points: int = 200,
    bins: int = 30,
    keys: Sequence[str] = (),
) -> DataFrame:
    """(keys, column_name, i, x, density, scaled): Gaussian kernel density.

    Bandwidth by Scott's rule, h = s * n^(-1/5), evaluated on `points` evenly
    spaced points from min to max; `scaled` multiplies by n times the
    histogram bin width so the curve overlays bin counts. Columns with fewer
    than two values or no spread are skipped. Repeated values are collapsed
    first, so the kernel sum runs over distinct values with their counts,
    generated and partially summed within each task.
    """
    g = [*keys, "column_name"]
    long = measures_long(df, cols, keys)
    params = (
        long.groupBy(*g)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("x").alias("_s"),
            F.min("x").alias("_mn"),
            F.max("x").alias("_mx"),
        )
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    params = stored(params)
    distinct_values = long.groupBy(*g, "x").agg(F.count(F.lit(1)).alias("_c"))
    step = (F.col("_mx") - F.col("_mn")) / (points - 1)
    grid_x = F.col("_mn") + F.col("i") * (F.col("_mx") - F.col("_mn")) / (points - 1)
    z = (grid_x - F.col("x")) / F.col("_h")
    # exp(-z*z/2) is exactly 0.0 in double precision beyond |z| > 38.6, so each
    # value only visits the grid points within REACH bandwidths: the sums
    # are unchanged and the work per value stays small for wide ranges.
    reach = F.lit(REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - reach - F.col("_mn")) / step).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + reach - F.col("_mn")) / step).cast("int"))
    near = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    terms = (
        distinct_values.join(params, g)
        .select(*g, "x", "_c", "_mn", "_mx", "_h", F.explode(near).alias("i"))
        .select(*g, "i", (F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    )
    sums = terms.groupBy(*g, "i").agg(F.sum("_k").alias("_sum"))
    grid = params.select(*g, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    width = (F.col("_mx") - F.col("_mn")) / bins
    density = F.coalesce(F.col("_sum"), F.lit(0.0)) / norm
    return (
        grid.join(sums, [*g, "i"], "left")
        .join(params, g)
        .select(
            *g,
            F.col("i").cast("int").alias("i"),
            grid_x.alias("x"),
            density.alias("density"),
            (density * F.col("_n") * width).alias("scaled"),
        )
    )


def _box_frame(df: DataFrame, keys: Sequence[str], col: str, times: str | None = None) -> DataFrame:
    """Value counts with quartiles and fences on every row of each group."""
    keys = list(keys)
    src = df
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    ranked = ranked_values(value_counts(src, col, keys, times), keys, QUARTILES)
    return ranked


def box_stats(df: DataFrame, keys: Sequence[str], col: str, whis: float = 1.5, times: str | None = None) -> DataFrame:
    """(keys, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers).

    Quartiles interpolate linearly; whiskers end at the most extreme values
    within whis * IQR of the box and never inside it. Rows with a null key or
    value are left out. If a column `times` is named, each row counts as often as it says.
    """
    keys = list(keys)
    r = _box_frame(df, keys, col, times)
    iqr = F.col("q3") - F.col("q1")
    lo_f = F.col("q1") - whis * iqr
    hi_f = F.col("q3") + whis * iqr
    v = F.col("value")
    return r.groupBy(*keys).agg(
        F.max("n").cast("bigint").alias("n"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.least(F.max("q1"), F.min(F.when(v >= lo_f, v))).alias("whisker_lo"),
        F.greatest(F.max("q3"), F.max(F.when(v <= hi_f, v))).alias("whisker_hi"),
        F.sum(F.when((v < lo_f) | (v > hi_f), F.col("_c")).otherwise(0)).cast("bigint").alias("n_outliers"),
    )


def box_outliers(df: DataFrame, keys: Sequence[str], col: str, whis: float = 1.5) -> DataFrame:
    """The rows of df whose col lies outside its group's box-plot fences."""
    keys = list(keys)
    fences = stored(
        box_stats(df, keys, col, whis).select(
            *keys,
            (F.col("q1") - whis * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
            (F.col("q3") + whis * (F.col("q3") - F.col("q1"))).alias("_hi_fence"),
        )
    )
    v = F.col(col)
    return (
        df.where(valid(col))
        .join(fences, keys)
        .where((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")))
        .drop("_lo_fence", "_hi_fence")
    )


def share(df: DataFrame, key: str, keys: Sequence[str] = (), out_n: str = "n", out_pct: str = "pct",
          scale: int = 1) -> DataFrame:
    """(keys, key, n, pct): each non-null key's percentage of rows with a
    known key, rounded with exact halves to even."""
    keys = list(keys)
    counts = df.where(F.col(key).isNotNull()).groupBy(*keys, key).agg(F.count(F.lit(1)).alias(out_n))
    if keys:
        totals = counts.groupBy(*keys).agg(F.sum(out_n).alias("_total"))
        with_total = counts.join(totals, keys)
        total = F.col("_total")
    else:
        with_total = counts
        total = counts.select(F.sum(out_n)).scalar()
    pct = F.bround(F.lit(100.0) * F.col(out_n) / total, scale)
    return with_total.select(*keys, key, out_n, pct.alias(out_pct))


def step_intervals(df: DataFrame, keys: Sequence[str], time: str, out: str = "valid_to") -> DataFrame:
    """Add the next later time of the same key (null for the last), so each
    row holds until then; meant for a grouped series, one row per time."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumn(out, F.lead(time).over(w))
