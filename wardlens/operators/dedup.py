"""Removing repeated rows and repeated visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.schema import SURVIVOR_ORDER, VISIT_KEY


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal, NaN equals NaN)."""
    return df.distinct()


#: Bits of the bitmap that marks repeated keys, kept in rows of ROW_BITS (4 KB) each: 16 MB at most.
KEY_BITS, ROW_BITS = 1 << 27, 1 << 15


def may_repeat(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """df with the bitmap row of its keys, and the test whether a row's keys may occur again.

    Only hashes of the keys are shuffled. No repeated key fails the test, and few others pass it.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    repeated = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    place_of_key = F.pmod("_key", F.lit(KEY_BITS))
    bits = repeated.select(F.floor(place_of_key / ROW_BITS).alias("_row"), (place_of_key % ROW_BITS).alias("_bit"))
    bitmap = bits.repartition("_row").groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    at = place % ROW_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.call_function("getbit", byte, at.bitwiseAND(7).cast("int")) == 1
    rows = df.withColumn("_row", F.floor(place / ROW_BITS)).join(F.broadcast(bitmap), "_row", "left")
    return rows, F.coalesce(marked, F.lit(False))


def dedup_visits(
    df: DataFrame,
    keys: Sequence[str] = tuple(VISIT_KEY),
    order: Sequence[str] = tuple(SURVIVOR_ORDER),
) -> DataFrame:
    """Keep one row per key: the one smallest in the `order` columns.

    Comparison is column by column, nulls first, text by code point; the
    remaining columns break further ties, so the survivor never depends on
    row order or partitioning. Rows whose key occurs once stay where they are.
    The others run through one aggregation with a map-side partial step, so a
    repeated key never gathers its rows in one place.
    """
    keys = list(keys)
    rest = [c for c in order if c not in keys] + [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_best")
    rows, repeats = may_repeat(df, keys)
    smallest = rows.where(repeats).groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
    return rows.where(~repeats).select(df.columns).union(smallest.select(df.columns))
