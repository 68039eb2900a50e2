"""Groups of near-duplicate documents by an exact Jaccard join over word shingles.

Under one order of all shingles, rare ones first, two similar sets share at
least m of the first |x| - need(x) + m shingles of each. A document whose
shingles are frequent takes a longer prefix and a larger m: its partners must
then share more before they are compared. Two sets meet at a shingle only if
both still have enough shared ones from there on. Equal sets count as one, and
documents already known to be in one group are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.corpus import shingles, stored

SHINGLE_WORDS = 5
#: Least similarity in percent: 100 * shared >= SIMILAR * union.
SIMILAR = 75
MOST_MATCHES = 4
#: Costs of comparing two documents, in costs of one more shingle in a prefix.
COMPARE_COST = 20.0
#: Shingle counts are kept in 2**SLOT_BITS slots, in CHUNKS parts that are added up apart from each other.
SLOT_BITS, CHUNKS = 18, 64
#: Longs of the bitmap that stands for a set of shingles when two sets are first compared, and of the coarser one that
#: is looked at before it.
BITMAP_LONGS, SKETCH_LONGS = 32, 8
#: Documents whose signatures a task holds as Python objects at the same time.
SIGNED_ROWS = 1000
#: Groups in which the counts of input partitions are added up first.
PARTS = 1024


def shingle_counts(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur, over all documents. The size is fixed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(seen, (shingles(text, words) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), 1)
        part = TaskContext.get().partitionId() % PARTS
        yield pd.DataFrame({"chunk": range(CHUNKS), "part": part, "seen": [c.tobytes() for c in np.split(seen, CHUNKS)]})

    def add_up(chunk: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << SLOT_BITS) // CHUNKS, np.int64)
        for c in chunk["seen"]:
            total += np.frombuffer(c, np.int64)
        return chunk[:1].assign(seen=[total.tobytes()])

    form = "chunk int, part int, seen binary"
    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, form)
    parts = parts.groupBy("chunk", "part").applyInPandas(add_up, form).groupBy("chunk").applyInPandas(add_up, form).collect()
    found = {r["chunk"]: np.frombuffer(r["seen"], np.int64) for r in parts}
    return np.concatenate([found.get(k, np.zeros((1 << SLOT_BITS) // CHUNKS, np.int64)) for k in range(CHUNKS)])


def prefix(found: np.ndarray, counts: np.ndarray, crowd: float, similar: int = SIMILAR) -> tuple[np.ndarray, int]:
    """The prefix of a set of shingles and how many of it a similar set must share, at the least estimated cost.

    counts holds the slots' counts, and crowd the count up to which a slot has no frequent shingle.
    """
    if not len(found):
        return found, 0
    often = counts[(found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    order = np.lexsort((found, often))
    need = -(-similar * len(found) // 100)
    partners = np.cumsum(np.maximum(often[order] - crowd, 0))
    lengths = [len(found) - need + m for m in range(1, min(MOST_MATCHES, need) + 1)]
    costs = [n + COMPARE_COST * partners[n - 1] / m for m, n in enumerate(lengths, 1)]
    matches = int(np.argmin(costs)) + 1
    return found[order[: lengths[matches - 1]]], matches


def bitmap(found: np.ndarray) -> np.ndarray:
    """One bit for each slot that some shingle of a set falls in, as longs."""
    seen = np.zeros(64 * BITMAP_LONGS, bool)
    seen[(found % np.uint64(len(seen))).astype(np.int64)] = True
    return np.packbits(seen).view(np.int64)


def may_be_similar(similar: int) -> Column:
    """Whether the bitmaps of documents _a and _b leave room for enough common shingles; no similar pair is lost.

    Common shingles either have a common bit of their own or are among those that found their bit taken.
    """
    both = F.col("n_a") + F.col("n_b")
    enough = lambda shared: (100 + similar) * shared >= similar * both
    apart = reduce(add, (F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_LONGS)))
    common = F.aggregate(F.zip_with("bits_a", "bits_b", lambda a, b: F.bit_count(a.bitwiseAND(b))), F.lit(0), add)
    return enough(F.least("n_a", "n_b")) & enough((both - apart) / 2) & enough(common + F.least("taken_a", "taken_b"))


def signatures(docs: DataFrame, counts: np.ndarray, id_col: str, text_col: str, words: int, similar: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, matches, prefix, taken, bits, sketch): set_a and set_b are equal for equal sets of shingles."""
    held = docs.sparkSession.sparkContext.broadcast(counts)
    crowd = float(counts.mean() + 4 * np.sqrt(counts.mean()))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[at : at + SIGNED_ROWS] for b in batches for at in range(0, len(b), SIGNED_ROWS)):
            rows = []
            for text in batch["text"]:
                s = shingles(text, words)
                chosen, matches = prefix(s, held.value, crowd, similar)
                total = int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)), int(s.sum(dtype=np.uint64))
                bits = bitmap(s)
                taken = len(s) - int(np.bitwise_count(bits.view(np.uint64)).sum())
                rows.append((len(s), *(t - (1 << 64) if t >> 63 else t for t in total), matches, chosen.view(np.int64), taken, bits, np.bitwise_or.reduce(bits.reshape(-1, SKETCH_LONGS))))
            names = ["n_shingles", "set_a", "set_b", "matches", "prefix", "taken", "bits", "sketch"]
            yield pd.DataFrame(rows, columns=names, index=batch.index).assign(id=batch["id"])[["id", *names]]

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(sign, "id long, n_shingles long, set_a long, set_b long, matches int, prefix array<long>, taken long, bits array<long>, sketch array<long>")


def among(ids: DataFrame, column: Column) -> tuple[DataFrame, Column, Column]:
    """A bitmap of ids in 256 rows of 4 KB, the row that a column's value falls in, and the byte test for it.

    It lets through every id, and others rarely while ids are few: a filter before a join, which stays exact.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 23))
    bits = ids.groupBy(F.shiftright(slot(F.col("id")), 15).alias("_row")).agg(F.bitmap_construct_agg(slot(F.col("id")).bitwiseAND(32767)).alias("_bits"))
    at = slot(column).bitwiseAND(32767)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return bits, F.shiftright(slot(column), 15), F.call_function("getbit", byte, at.bitwiseAND(7).cast("int")) == 1


def hubs(shared: DataFrame) -> DataFrame:
    """(token, hub) for rows (token, id, holders): the holder of each token whose own tokens have most holders.

    Edited copies of one text often are similar to it but not to each other. Each edit brings tokens that no other copy
    has, so the hub is the text itself, whatever the order of ids. Comparing the others with it first links them all.
    """
    central = shared.groupBy("id").agg(F.sum("holders").alias("central"))
    return shared.join(central, "id").groupBy("token").agg(F.max_by("id", F.struct("central", -F.col("id"))).alias("hub"))


def least_shared(similar: int) -> Column:
    """How many shingles of their prefixes the similar documents _a and _b share at least.

    What they share beyond the prefix that ends first is at most the rest of that document.
    """
    both = F.ceil(similar * (F.col("n_a") + F.col("n_b")) / (100 + similar) - 1e-6)
    return F.greatest(F.least("matches_a", "matches_b"), both - F.greatest("rest_a", "rest_b"))


def meetings(held: DataFrame, sizes: DataFrame, similar: int) -> DataFrame:
    """Pairs of documents at the shingles where they may first meet, for rows (id, component, crowd, holders, held).

    A row stands for the `held` shingles of a prefix that the same documents hold, `crowd` in number. In ascending order of
    crowd, all that two documents share comes after the first row that they share. Both must have as many shingles left
    there as similar documents share, so large crowds are met only by those that share little else with anyone.
    """
    onwards = Window.partitionBy("id").orderBy(F.desc("crowd"), F.desc("holders")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = stored(held.withColumn("left", F.sum("held").over(onwards)).drop("held").join(sizes, "id"))
    keys = ["crowd", "holders"]
    side = lambda name: rows.select(*keys, *(F.col(c).alias(c + name) for c in rows.columns if c not in keys))
    return side("_a").join(side("_b"), keys).where("id_a < id_b and component_a <> component_b").where(F.least("left_a", "left_b") >= least_shared(similar))


def with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b) with the columns of both ids' rows, named _a and _b. Few other rows are shuffled."""
    bits, row, test = among(pairs.select(F.explode(F.array("a", "b")).alias("id")), F.col("id"))
    needed = rows.withColumn("_row", row).join(F.broadcast(bits), "_row").where(test).select(rows.columns)
    side = lambda name: needed.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "id"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def similar_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, similar: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        of = lru_cache(16)(lambda text: shingles(text, words))

        def test(a: str, b: str) -> bool:
            x, y = of(a), of(b)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * shared >= similar * (len(x) + len(y) - shared) > 0

        return pd.Series([test(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return with_both(pairs, texts).where(alike("text_a", "text_b")).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id, component being the smallest id reachable over links (a, b).

    Each step links neighbours to the smallest of them, first the larger ones and then the smaller ones, until every
    id hangs on its group's smallest id. Only links are shuffled, and joins on a hub can be split.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """One row per document: id_col, n_shingles, component_id (the smallest id reachable over similar pairs).

    Null and blank texts have no shingles and are linked with nothing. Rows that share an id link through each of
    their texts. Rows without an id have no component.
    """
    signed = stored(signatures(docs, shingle_counts(docs, text_col, words), id_col, text_col, words, similar))
    same = ["n_shingles", "set_a", "set_b"]
    known = signed.where("n_shingles > 0 and id is not null")
    firsts = stored(known.groupBy(*same).agg(F.min("id").alias("first")))
    unique = known.join(firsts.withColumnRenamed("first", "id"), [*same, "id"], "left_semi")

    rows = unique.select(F.explode("prefix").alias("token"), "id")
    often = rows.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = stored(rows.join(often, "token"))
    size = ["id", F.col("n_shingles").alias("n"), "matches", (F.col("n_shingles") - F.size("prefix")).alias("rest")]
    sizes = unique.select(size)
    of = lambda name: sizes.select(*(F.col(c).alias(c + name) for c in sizes.columns))

    nearest = (
        shared.join(hubs(shared), "token").where("id <> hub").groupBy(F.col("id").alias("id_a"), F.col("hub").alias("id_b")).count()
        .join(of("_a"), "id_a").join(of("_b"), "id_b")
        .where(F.col("count") * 2 >= least_shared(similar))
        .groupBy("id_a").agg(F.max_by("id_b", F.struct("count", -F.col("id_b"))).alias("id_b"))
    )
    sketches = unique.select(*size, "taken", "bits", "sketch")
    sketch = lambda name: sketches.select(*(F.col(c).alias(c + name) for c in sketches.columns))
    close = nearest.join(sketch("_a"), "id_a").join(sketch("_b"), "id_b").where(may_be_similar(similar))
    pairs = lambda found: stored(found.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    links = stored(similar_pairs(pairs(close), docs, id_col, text_col, words, similar))

    group = components(links)
    placed = shared.drop("holders").join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    holders = F.count("*").alias("crowd"), F.bit_xor(F.xxhash64("id")).alias("holders")
    mixed = placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"), *holders).where("x < y").drop("x", "y")
    # Shingles with the same holders are joined as one. Should others share their hash, too much counts as shared at most.
    held = placed.join(mixed, "token").groupBy("id", "component", "crowd", "holders").agg(F.count("*").alias("held"))
    met = pairs(meetings(held, sketches, similar).where(may_be_similar(similar)))
    rest = with_both(met, unique.select(*size, "prefix")).where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= least_shared(similar)).select("a", "b").distinct()
    more = similar_pairs(stored(rest), docs, id_col, text_col, words, similar)
    group = components(links.union(more))

    joined = firsts.join(group.withColumnRenamed("id", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return signed.select("id", *same).join(joined, same, "left").select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
