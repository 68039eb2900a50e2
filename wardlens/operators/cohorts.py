"""Dashboard cohorts: facet values, saved selections and previews.

A saved selection holds, per filtered column, a list of accepted values. A
row is kept when every filtered column's value is in its list (exact text; a
null element accepts null); a null list does not filter and an empty list
keeps nothing.

Selections are matched against the distinct combinations of facet values
that the rows hold. That small table is stored, and the rows then join it
once, each carrying the list of selections that keep it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.plans.workspace import stored
from wardlens.schema import FACETS


def facet_values(df: DataFrame, cols: Sequence[str] = FACETS, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, facet, value): the distinct values of each column, null included."""
    cells = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*keys, F.explode(cells).alias("_f")).select(*keys, "_f.*").distinct()


def matching_selections(df: DataFrame, selections: DataFrame, facets: Sequence[str], id_col: str = "selection_id") -> DataFrame:
    """(facets..., _selections): every combination of facet values in df that some selection keeps, with their ids.

    A selection meets the combinations through the first column that it
    filters, and its other lists are tested on those. One that filters
    nothing keeps every combination.
    """
    def anchored(values: str, at: int):
        return F.transform(values, lambda v: F.struct(F.lit(at).alias("at"), v.alias("value")))

    def accepts(values: str, column: str):
        accepted = F.when(F.col(column).isNull(), F.exists(values, lambda v: v.isNull())).otherwise(F.array_contains(values, F.col(column)))
        return F.col(values).isNull() | F.coalesce(accepted, F.lit(False))

    facets = list(facets)
    lists = [f"_in_{c}" for c in facets]
    sel = selections.select(F.col(id_col).alias("_id"), *[F.col(c).alias(a) for c, a in zip(facets, lists)])
    anchors = F.coalesce(
        *[anchored(a, i) for i, a in enumerate(lists)],
        F.array(F.struct(F.lit(len(facets)).alias("at"), F.lit(None).cast("string").alias("value"))),
    )
    sel = sel.withColumn("_anchor", F.explode(F.array_distinct(anchors))).select("*", "_anchor.*").drop("_anchor")
    cells = [F.struct(F.lit(i).alias("c_at"), F.col(c).alias("c_value")) for i, c in enumerate(facets)]
    cells.append(F.struct(F.lit(len(facets)).alias("c_at"), F.lit(None).cast("string").alias("c_value")))
    combos = df.select(*facets).distinct().select(*facets, F.explode(F.array(*cells)).alias("_c")).select(*facets, "_c.*")
    pairs = combos.join(sel, (F.col("c_at") == F.col("at")) & F.col("c_value").eqNullSafe(F.col("value")))
    for c, a in zip(facets, lists):
        pairs = pairs.where(accepts(a, c))
    return pairs.groupBy(*facets).agg(F.collect_set("_id").alias("_selections"))


def select_cohorts(
    df: DataFrame, selections: DataFrame, facets: Sequence[str], id_col: str = "selection_id"
) -> DataFrame:
    """(id_col, df columns...): every row kept by each selection.

    df is read twice, the first time for its facet columns only: pass a
    stored table rather than one that is costly to derive.
    """
    matches = stored(matching_selections(df, selections, facets, id_col))
    matches = matches.select(*[F.col(c).alias(f"_m_{c}") for c in facets], "_selections")
    kept = df.join(matches, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in facets])
    return kept.select(F.explode("_selections").alias(id_col), *df.columns)


def filter_cohort(df: DataFrame, selection: dict) -> DataFrame:
    """Rows whose value is in the given list for every named column.

    None in a list accepts null; an omitted column is not filtered; an empty
    list keeps nothing.
    """
    for c, values in selection.items():
        if values is None:
            continue
        vals = list(values)
        non_null = [v for v in vals if v is not None]
        cond = F.col(c).isin(non_null) if non_null else F.lit(False)
        if any(v is None for v in vals):
            cond = cond | F.col(c).isNull()
        df = df.where(F.coalesce(cond, F.lit(False)))
    return df


def preview_order(df: DataFrame, time: str = "date_of_admission"):
    """Most recent first (nulls last), then every other column ascending."""
    return [F.col(time).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in df.columns if c != time]


def preview(df: DataFrame, n: int = 20, time: str = "date_of_admission") -> DataFrame:
    """The first n rows in preview order; a top-n per task, then a merge."""
    return df.orderBy(*preview_order(df, time)).limit(n)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order, n: int, salt_buckets: int = 64) -> DataFrame:
    """The first n rows of each group in `order`.

    Two rounds keep a hot group from landing in one task: first the top n
    within each (group, salt) slice, then the top n of those candidates.
    """
    keys = list(keys)
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
    cand = first.where(F.col("_r") <= n).drop("_r", "_salt")
    final = cand.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return final.where(F.col("_r") <= n).drop("_r")


def preview_per_group(df: DataFrame, keys: Sequence[str], n: int = 20, time: str = "date_of_admission") -> DataFrame:
    """The first n rows of each group in preview order.

    Counts per day tell which days hold them, and only the rows of those days are sorted.
    """
    by = [*keys, time]
    newer = Window.partitionBy(*keys).orderBy(F.col(time).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
    days = stored(days.where(F.col("_newer") < n).select(*[F.col(c).alias(f"_d_{c}") for c in by]))
    rows = df.join(days, [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in by], "left_semi")
    return top_n_per_group(rows, keys, preview_order(df.drop(*keys), time), n)
