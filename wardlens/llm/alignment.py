"""How two tokenizers cut the same texts.

Every distinct text is tokenised and aligned once. Where a token of both
tokenizers ends at the same byte, the two are linked and a group of tokens
that cover the same bytes is complete. The links of each pair of ids are then
counted over the whole corpus, a text counting as often as it occurs, and
every document gets the measures of its text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.chunk_table import ChunkTable, piece_processor, piece_table, word_encoder
from wardlens.llm.pieces import held_model

#: Words that each tokenizer's table remembers, and texts that a worker returns at a time.
MOST_WORDS, BLOCK_TEXTS = 150_000, 128
#: No byte-level token reaches from a character over a single space to the next one.
_between_words = re.compile(r"(?<=\S) (?=\S)")
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
_byte_piece = re.compile("<0x([0-9A-F]{2})>")


def default_tokenizer() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if it is printable, else the next letter from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Chunks of each text without the single space before them. Texts with other white space around a space are cut apart from the rest."""
    lists = pc.split_pattern(texts, " ")
    other = np.flatnonzero(pc.match_substring_regex(texts, f"^{_SPACE}|{_SPACE}{_SPACE}|{_SPACE}$").to_numpy(zero_copy_only=False))
    cut = pa.array([_between_words.split(t) for t in texts.take(pa.array(other)).to_pylist()], lists.type)
    rows = np.arange(len(texts))
    rows[other] = len(texts) + np.arange(len(other))
    return pa.concat_arrays([lists, cut]).take(pa.array(rows))


class Aligner:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        first, pieces, letters = Tokenizer.from_str(definition), piece_processor(model), byte_letters()
        first.encode_special_tokens = True
        self.first, self.second = ChunkTable(spaced_words, word_encoder(first, " "), many=True), piece_table(model)
        self.first.most = self.second.most = MOST_WORDS
        names = map(first.id_to_token, range(first.get_vocab_size()))
        self.bytes_a = [bytes(letters[c] for c in n) if n and letters.keys() >= set(n) else (n or "").encode() for n in names]
        names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := _byte_piece.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
        self.size_a, self.size_b = (np.array([len(b) for b in known]) for known in (self.bytes_a, self.bytes_b))
        numbers = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.followed_by = {mark: np.array([f"{i}{mark}" for i in numbers], object) for mark in ",|;"}

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """(tokens of the first, tokens of the second, groups, the groups' ids as text, linked pairs as numbers) of each text."""
        for text, a, b in zip(texts, self.first.token_ids(texts), self.second.token_ids(texts), strict=True):
            data = f" {text}".encode("utf-8", "replace")
            if not text or any(b"".join(map(known.__getitem__, ids.tolist())) != data for known, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                yield 0, 0, 0, "", np.empty(0, np.int64)
                continue
            ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
            at = np.searchsorted(ends_b, ends_a)
            last_a = np.flatnonzero(ends_b[at] == ends_a)
            last_b = at[last_a]
            linked = ends_a[last_a]
            groups = np.concatenate([2 * np.searchsorted(linked, ends_a), 2 * np.searchsorted(linked, ends_b) + 1])
            names_a, names_b = self.followed_by[","][a], self.followed_by[","][b]
            names_a[last_a], names_b[last_b] = self.followed_by["|"][a[last_a]], self.followed_by[";"][b[last_b]]
            names = np.concatenate([names_a, names_b])[np.argsort(groups, kind="stable")]
            yield len(a), len(b), len(linked), "".join(names.tolist())[:-1], a[last_a].astype(np.int64) * len(self.bytes_b) + b[last_b]


@lru_cache(1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One for each worker process."""
    return Aligner(definition, model)


def distinct_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, copies) of every distinct text; null is one of them."""
    return docs.groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("copies"))


def text_key(text: Column) -> Column:
    """Stands for a text in joins. Null and empty texts share one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def align(texts: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """(text, copies, n_a, n_b, n_groups, groups, links) for distinct_texts.

    groups reads `a1,a2|b1;a3|b2`, links holds a number for each linked pair of ids. Null and empty texts, and those
    that a tokenizer doesn't give back unchanged, have no tokens.
    """
    spark = texts.sparkSession
    model = held_model(spark, model_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    names = ["text", "copies", "n_a", "n_b", "n_groups", "groups", "links"]

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(definition.value, model.value)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_TEXTS):
                part = batch.iloc[start : start + BLOCK_TEXTS]
                found = both.align(part["text"].fillna("").tolist())
                yield pd.DataFrame([(*row, *measures) for row, measures in zip(part.itertuples(index=False), found, strict=True)], columns=names)

    return texts.select("text", "copies").mapInPandas(aligned, "text string, copies long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, links) over all documents.

    Of two linked tokens, the shorter one ends the longer one. So there are at most as many pairs as the tokens of both
    vocabularies have bytes, however large the corpus is.
    """
    return aligned.select(F.explode("links").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("links"))


def with_pair_measures(aligned: DataFrame, counts: DataFrame, model_file: str) -> DataFrame:
    """Adds n_links, n_best (links to the most frequent partner of their second token, ties included) and count_sum."""
    spark = aligned.sparkSession
    with open(model_file, "rb") as f:
        vocabulary = piece_processor(f.read()).get_piece_size()
    found = counts.toPandas().sort_values("pair")
    second = found["pair"] % vocabulary
    best = found["links"] == found.groupby(second)["links"].transform("max")
    held = spark.sparkContext.broadcast((found["pair"].to_numpy(), found["links"].to_numpy(), best.to_numpy()))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def measured(links: pd.Series) -> pd.DataFrame:
        pairs, count, top = held.value
        at = [np.searchsorted(pairs, row) for row in links]
        return pd.DataFrame([(len(i), top[i].sum(), count[i].sum()) for i in at], columns=["n_links", "n_best", "count_sum"])

    return aligned.withColumn("_found", measured("links")).select("*", "_found.*").drop("_found")


def to_documents(docs: DataFrame, measures: DataFrame, text_col: str = "text") -> DataFrame:
    """Every document with the measures of its text; measures has a row for each text_key, in `text_key`."""
    return docs.withColumn("text_key", text_key(F.col(text_col))).drop(text_col).join(measures, "text_key", "left").drop("text_key")
