"""What the corpus operators share: stored intermediates, label samples and text features."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.plans.workspace import work_path

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Parts in which the ids of one class are ranked before the best of all parts are.
CLASS_SLICES = 64


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared work folder as Parquet and read again, which cuts their lineage."""
    path = work_path(df.sparkSession, "rows", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id's text, modulo buckets; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def sample_by_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """Up to per_class ids of each non-null class, chosen by hash, so that every size and order of input gives a fair sample.

    Only ids and classes are ranked, first within slices of a class, then among the best per_class of every slice, so no
    task sorts a whole class.
    """
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id"))).where(F.col("rank") <= per_class)
    labelled = rows.select(F.col(id_col).alias("id"), F.col(class_col).alias("label")).where("id is not null and label is not null")
    sliced = labelled.withColumn("slice", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(CLASS_SLICES)))
    return (
        ranked(ranked(sliced, "label", "slice"), "label")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )


def sampled_texts(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, label) of sampled ids. The sample has a fixed bound on its rows, so it is broadcast."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with `_rank`, their place from 0 in the given order, which should leave no ties but equal rows.

    Rows are range partitioned by the order and stored; each partition is numbered by itself and shifted by the sizes
    of those before it, so no task holds more than its range.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_rank", rank).drop("_at", "_part", "_before")


_rng = np.random.default_rng(11)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_rng.integers(1 << 40, 1 << 62)) | 1
_space = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F) ^ (h >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of data, in order; words are runs without ASCII white space.

    Running sums of a polynomial over all bytes give each word's sum as a difference, made free of its place by the
    inverse power.
    """
    b = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_space[b], prepend=True, append=True))
    if not len(edges):
        return np.empty(0, np.uint64)
    if len(_powers[0]) <= len(b):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            _powers[k] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * len(b), base, np.uint64)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[b] * _powers[0][: len(b)], dtype=np.uint64)])
    start, end = edges[::2], edges[1::2]
    return mixed((sums[end] - sums[start]) * _powers[1][start])


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `words` words, A-Z lower-cased; a shorter text is one run."""
    w = word_hashes((text or "").encode("utf-8", "replace").lower())
    if not len(w):
        return w
    n = min(words, len(w))
    run = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        run = run * np.uint64(0x9E3779B97F4A7C15) + w[k : k + len(run)]
    return np.unique(mixed(run))


def ngram_slots(data: bytes, n: int, bits: int) -> np.ndarray:
    """The hash slot, below 2**bits, of every n-byte window of data."""
    b = np.frombuffer(data, np.uint8)
    if len(b) < n:
        return np.empty(0, np.int64)
    code = np.zeros(len(b) - n + 1, np.uint32)
    for k in range(n):
        code = code * np.uint32(257) + b[k : k + len(code)]
    code *= np.uint32(2654435761)
    return (code >> np.uint32(32 - bits)).astype(np.int64)
