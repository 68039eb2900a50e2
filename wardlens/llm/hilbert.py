"""Order documents along a Hilbert curve and cut the order into shards.

Several metadata columns are quantised into cells of equal population. The
Hilbert index of a cell keeps neighbours in every dimension close together,
so each shard, and each file of it, covers a small box of all dimensions and
readers can skip files by their column statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import numbered, stored

#: Bits of each dimension's cell number: 2**5 cells.
CELL_BITS = 5


def hilbert_index(cells: list[Column], bits: int = CELL_BITS) -> Column:
    """Position on the Hilbert curve of a cell given by one number below 2**bits for each dimension.

    The curve's rotations are undone from the highest bit down, the result is Gray coded, and its bits are interleaved.
    """
    n = len(cells)
    steps = F.array(*(F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(d).alias("axis")) for b in range(bits - 1, 0, -1) for d in range(n)))

    def rotate(x: Column, step: Column) -> Column:
        first, own, low = x[0], F.get(x, step["axis"]), step["bit"] - 1
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, k: F.when(own.bitwiseAND(step["bit"]) != 0, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v)).otherwise(
                F.when((k == 0) | (k == step["axis"]), v.bitwiseXOR(swapped)).otherwise(v)
            ),
        )

    zero = F.lit(0).cast("long")
    turned = F.aggregate(steps, F.array(*(c.cast("long") for c in cells)), rotate)

    def interleaved(x: Column) -> Column:
        gray = F.transform(x, lambda v, k: F.aggregate(F.slice(x, 1, k + 1), zero, lambda a, b: a.bitwiseXOR(b)))
        flips = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))

        def joined(g: Column) -> Column:
            flip = F.aggregate(flips, zero, lambda t, q: F.when(F.get(g, F.lit(n - 1)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
            at = F.array(*(F.struct(F.lit(b).alias("bit"), F.lit(d).alias("axis")) for b in range(bits - 1, -1, -1) for d in range(n)))
            return F.transform(F.array(flip), lambda t: F.aggregate(at, zero, lambda h, s: h * 2 + F.call_function("getbit", F.get(g, s["axis"]).bitwiseXOR(t), s["bit"])))[0]

        return F.transform(F.array(gray), joined)[0]

    return F.transform(F.array(turned), interleaved)[0]


def text_cuts(rows: DataFrame, dimension: str, tie: Column, bits: int = CELL_BITS) -> list[str]:
    """Values of a string column that split its sorted non-null rows evenly; rows of equal value are ordered by tie."""
    known = numbered(rows.select(dimension, tie.alias("_tie")).where(F.col(dimension).isNotNull()), F.col(dimension), F.col("_tie"))
    n = known.count()
    places = sorted({n * k // (1 << bits) for k in range(1, 1 << bits)})
    return [r[0] for r in known.where(F.col("_rank").isin(places)).select(dimension).distinct().collect()]


def quantised(rows: DataFrame, dimensions: list[str], tie: Column, bits: int = CELL_BITS) -> list[Column]:
    """Cell number of every dimension, from cut points that split the rows evenly; nulls lie in cell 0.

    Strings are compared by their whole value, all other dimensions as numbers.
    """
    kinds, shares = dict(rows.dtypes), [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [d for d in dimensions if kinds[d] != "string"]
    cuts = rows.agg(F.count("*"), *(F.percentile_approx(F.col(d).cast("double"), shares, 10_000).alias(d) for d in numbers)).first()
    made = []
    for d in dimensions:
        points = sorted(set(cuts[d] or [])) if d in numbers else text_cuts(rows, d, tie, bits)
        below = F.size(F.filter(F.array(*map(F.lit, points)), lambda p: p <= F.col(d))) if points else F.lit(0)
        made.append(F.when(F.col(d).isNull(), 0).otherwise(F.floor(below * ((1 << bits) - 1) / max(len(points), 1))))
    return made


def assign_shards(rows: DataFrame, id_col: str, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """Add `curve`, `shard` (from 0) and `slot` (from 0 within a shard) to rows; shards differ by one row at most.

    Equal cells are ordered by id. Rows are range partitioned by that order, numbered inside each partition and offset
    by the partitions before it, so no task needs more than its own range, however many rows share a cell. Whole rows
    are shuffled once and stored, so texts may come along, and null or repeated ids do no harm. An empty table gives an
    empty result.
    """
    axes = [f"_axis{k}" for k in range(len(dimensions))]
    measured = stored(rows.select(F.monotonically_increasing_id().alias("_tie"), *(c.alias(a) for a, c in zip(axes, dimensions.values(), strict=True))))
    cells = hilbert_index(quantised(measured, axes, F.col("_tie")))
    placed = rows.select("*", *(c.alias(a) for a, c in zip(axes, dimensions.values(), strict=True))).withColumn("curve", cells).drop(*axes)
    ranked = numbered(placed, F.col("curve"), F.xxhash64(id_col), F.col(id_col))
    total = measured.count()
    return (
        ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_rank - (cast(shard as bigint) * {total} + {shards - 1}) div {shards}"))
        .drop("_rank")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows of assign_shards as Parquet, one folder per shard, rows in curve order within each file.

    The rows are stored in curve order already, so each task writes a short range of the curve.
    """
    placed.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)


def read_shards(placed: DataFrame, path: str) -> DataFrame:
    """What write_shards wrote of placed."""
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
