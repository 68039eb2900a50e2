"""Spelling variants in the vocabulary of a corpus.

Words are near if one inserted, deleted or replaced character turns one into
the other. A bit-sliced index holds a bit set over the words for every
(position, character). Walking along a word, whole machine words of bits keep
track of which indexed words match it without an error so far, and which with
one: at the same position, or shifted by one after an insertion or deletion.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import stored

#: Words that one index holds at most, and characters that the words of one task have together, about.
INDEX_WORDS, TASK_CHARACTERS = 20_000, 250_000
#: Bytes of bit sets that are worked on at a time.
BLOCK_BYTES = 1 << 18
#: A variant's form is used at least so many times as often.
FORM_RATIO = 10


class PositionIndex:
    """Bit sets over a list of words, one for each character at each position."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words])
        codes = _codes(words)
        self.alphabet = np.unique(codes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        key = place * len(self.alphabet) + np.searchsorted(self.alphabet, codes)
        self.keys, row = np.unique(key, return_inverse=True)
        bits = np.zeros((len(self.keys) + 1, -(-len(words) // 64) * 64), bool)
        bits[row, np.repeat(np.arange(len(words)), self.sizes)] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)

    def having(self, codes: np.ndarray, place: int) -> np.ndarray:
        """For each character, the bit set of words that have it at a position."""
        letter = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        key = place * len(self.alphabet) + letter
        row = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return self.bits[np.where((self.keys[row] == key) & (self.alphabet[letter] == codes) & (place >= 0), row, -1)]

    def of_size(self, size: int) -> np.ndarray:
        return np.packbits(np.pad(self.sizes == size, (0, -len(self.sizes) % 64))).view(np.uint64)

    def near(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """(place in words, place in the index) of all near pairs; the words must be equally long."""
        codes = _codes(words).reshape(len(words), -1)
        exact = np.full((len(words), self.bits.shape[1]), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
        for i, column in enumerate(codes.T):
            here = self.having(column, i)
            replaced = replaced & here | exact & ~here
            longer = (longer | exact) & self.having(column, i + 1)
            shorter = shorter & self.having(column, i - 1) | exact
            exact &= here
        size = codes.shape[1]
        found = replaced & self.of_size(size) | (longer | exact) & self.of_size(size + 1) | shorter & self.of_size(size - 1)
        data = found.view(np.uint8)
        row, byte = np.nonzero(data)
        hit, bit = np.nonzero(np.unpackbits(data[row, byte][:, None], axis=1))
        yield from zip(row[hit].tolist(), (byte[hit] * 8 + bit).tolist(), strict=True)


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def _near_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    known = rows[rows["indexed"]].drop_duplicates("word")
    asked = rows.loc[rows["asked"], "word"].drop_duplicates()
    found = []
    if len(known) and len(asked):
        index, names, counts = PositionIndex(known["word"].tolist()), known["word"].to_numpy(), known["n"].to_numpy()
        step = max(BLOCK_BYTES // index.bits[0].nbytes, 1)
        for _, same in asked.groupby(asked.str.len()):
            for start in range(0, len(same), step):
                part = same.iloc[start : start + step].tolist()
                found += ((part[a], names[b], counts[b]) for a, b in index.near(part))
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) of all near pairs, both ways, for distinct words (word, n).

    Of two near words, the shorter one of m characters, either the first m // 2 characters are equal or the last
    m - m // 2. So only words that share such a half are compared, in groups of limited size. If many words share a
    half, they are dealt over several groups, in which each of them meets every other one.
    """
    rows = counts.where("length(word) > 0").withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    rows = rows.withColumn("key", F.explode(F.expr("array(concat(size, '<', left(word, size div 2)), concat(size, '>', right(word, size - size div 2)))")))
    crowds = rows.groupBy("key").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(crowds, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", F.expr("cast(pmod(xxhash64(word), parts) as int)"))
    cells = """if(parts = 1, array(struct(0 as i, 0 as j, true as indexed, true as asked)), concat(
        transform(sequence(0, parts - 1), k -> struct(own as i, k as j, true as indexed, false as asked)),
        transform(sequence(0, parts - 1), k -> struct(k as i, own as j, false as indexed, true as asked))))"""
    rows = rows.withColumn("scale", F.ceil(F.log2(F.col("size") + 1))).select("word", "n", "size", "scale", "key", F.expr(f"inline({cells})"))
    tasks = rows.groupBy("scale").agg(F.ceil(F.sum(F.col("size") + 1) / TASK_CHARACTERS).alias("tasks"))
    rows = rows.join(F.broadcast(tasks), "scale").withColumn("task", F.expr("pmod(xxhash64(key, i, j), tasks)"))
    found = rows.select("scale", "task", "word", "n", "indexed", "asked").groupBy("scale", "task").applyInPandas(lambda g: _near_in_group(g), "word string, near string, near_n long")
    return found.distinct()


def word_counts(words: DataFrame, word_col: str = "word", least_size: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words that are long and frequent enough. Null is no word."""
    long_enough = words.where(F.length(word_col) >= least_size)
    return long_enough.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(counts: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct words (word, n).

    A word's form is the near word of largest n, the smallest one of equals, if it is used FORM_RATIO times as often;
    else null. Its root is where its form's form and so on ends, or the word itself.
    """
    counts = stored(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = counts.join(near, "word", "left").withColumn("much", -F.col("best.less") >= FORM_RATIO * F.col("n"))
    rows = stored(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(much, best.near, null)").alias("form"), F.expr("if(much, -best.less, null)").alias("form_n")))
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    most = counts.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(log10(most) / log10(FORM_RATIO) + 1))):  # each step leads to a far more frequent word
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
