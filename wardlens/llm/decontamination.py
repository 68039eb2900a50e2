"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a run of words: the words under its zeros are not
read, so a hash still matches when one of those was replaced. Hits of the
same seed in a document and a benchmark item line both up, and the words
around the hit are then compared one by one, tolerating substitutions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import mixed, word_hashes

SEEDS = ("11111111", "1110110111", "11011000110111", "1010110011101")
#: Equal words that an overlap needs; an item with fewer words needs all of them.
LEAST_WORDS = 12
#: Items of fewer words, such as a single name, stand in many texts by chance and aren't searched for.
LEAST_ITEM_WORDS = 4
#: Equal words that make up for one replaced word when an overlap is extended.
SUBSTITUTION_COST = 3
#: Benchmark words that are held in memory at a time. More are searched for in further blocks.
BLOCK_WORDS = 2_000_000

_plain = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


#: Characters of scripts that don't part words: Chinese and Japanese, Thai, Lao, Burmese and Khmer.
_unspaced = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without case and ASCII punctuation. Where a script doesn't part words, each character is one."""
    text = text or ""
    if not text.isascii():
        text = _unspaced.sub(r" \g<0> ", text)
    return word_hashes(text.encode("utf-8", "replace").translate(_plain))


def tells_enough(text: str) -> bool:
    """Whether a benchmark item is long enough to be searched for; two characters without spaces count as a word."""
    return len(tokens(text)) - len(_unspaced.findall(text)) / 2 >= LEAST_ITEM_WORDS


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """The hash under a seed at every position where the whole seed fits."""
    size = len(words) - len(seed) + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(size, np.uint64)
    for k, read in enumerate(seed):
        if read == "1":
            h = h * np.uint64(0x9E3779B97F4A7C15) + words[k : k + size]
    return mixed(h)


def overlap(doc: np.ndarray, item: np.ndarray, at: int, start: int) -> tuple[int, int, int]:
    """(equal words, first, end) of the best overlap through doc[at] and item[start], first and end in the document."""
    back, ahead = min(at, start), min(len(doc) - at, len(item) - start)
    same = doc[at - back : at + ahead] == item[start - back : start + ahead]
    gain = np.where(same, 1, -SUBSTITUTION_COST)
    right = np.cumsum(gain[back:])
    left = np.cumsum(gain[:back][::-1])
    end = back + int(right.argmax()) + 1
    first = back - (int(left.argmax()) + 1 if back and left.max() > 0 else 0)
    return int(same[first:end].sum()), at - back + first, at - back + end


class Items:
    """Benchmark items with the sorted seed hashes of all their positions.

    An item that is shorter than every seed has one hash, of all its words.
    """

    def __init__(self, ids: list, words: list[np.ndarray]):
        self.ids, self.words, self.index = ids, words, []
        short = {len(w) for w in words if 0 < len(w) < min(map(len, SEEDS))}
        self.seeds = (*SEEDS, *("1" * n for n in sorted(short)))
        for seed in self.seeds:
            found = [seed_hashes(w if seed in SEEDS or len(w) == len(seed) else w[:0], seed) for w in words]
            item = np.repeat(np.arange(len(words)), [len(f) for f in found])
            place = np.concatenate([np.arange(len(f)) for f in found] or [np.empty(0, int)])
            h = np.concatenate(found or [np.empty(0, np.uint64)])
            order = np.argsort(h, kind="stable")
            self.index.append((h[order], item[order], place[order]))

    def matches(self, doc: np.ndarray) -> Iterator[tuple[object, int, int, int]]:
        """The largest overlap with every item that the document holds enough of: (item id, words, first, end)."""
        best: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for seed, (known, items, places) in zip(self.seeds, self.index, strict=True):
            h = seed_hashes(doc, seed)
            low = np.searchsorted(known, h)
            hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == h) if len(known) else ()
            for at in hits:
                for k in range(low[at], np.searchsorted(known, h[at], "right")):
                    item, start = int(items[k]), int(places[k])
                    end_of_last = best.get(item, (0, 0, 0))
                    if (item, at - start) in tried and end_of_last[1] <= at < end_of_last[2]:
                        continue
                    tried.add((item, at - start))
                    best[item] = max(end_of_last, overlap(doc, self.words[item], int(at), start))
        for item, (equal, first, end) in sorted(best.items()):
            if equal >= min(LEAST_WORDS, len(self.words[item])):
                yield self.ids[item], equal, first, end


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(id_col, item_col, equal_words, first_word, end_word) of every benchmark item that a document holds enough of.

    Clean documents have no row; nor have null texts. Items of fewer than LEAST_WORDS words must be there whole, and
    those of fewer than LEAST_ITEM_WORDS words are left out.
    All documents are read once for each block of BLOCK_WORDS benchmark words.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = int(size // BLOCK_WORDS) + 1
    kinds = dict(benchmark.dtypes)[item_col], dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).orderBy("item", "text").toPandas()
        block = block[block["text"].map(tells_enough).astype(bool)]
        held = spark.sparkContext.broadcast(Items(block["item"].tolist(), [tokens(t) for t in block["text"]]))

        def search(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(i, *m) for i, t in zip(batch["id"], batch["text"], strict=True) for m in held.value.matches(tokens(t))]
                yield pd.DataFrame(hits, columns=["id", "item", "equal_words", "first_word", "end_word"])

        part = rows.mapInPandas(search, f"id {kinds[1]}, item string, equal_words int, first_word int, end_word int")
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id_col), F.col("item").cast(kinds[0]).alias(item_col), "equal_words", "first_word", "end_word")
