"""Encoding and decoding with sentencepiece models.

White-space markers begin pieces and never stand inside them, so a word with
its marker is segmented by itself. A table keeps the ids of the distinct
marked words, and a text's ids are joined from it by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.chunk_table import piece_processor, piece_table


def default_model() -> str:
    """The model's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_model(spark: SparkSession, model_file: str) -> Broadcast:
    """The model, whose size doesn't depend on any table, for use in tasks."""
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, spark: SparkSession, model_file: str) -> Column:
    """The ids that the library gives for a text, and the model's end id. Null counts as an empty text, which has the end id only."""
    held = held_model(spark, model_file)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        end_id = piece_processor(held.value).eos_id()
        for texts in batches:
            yield piece_table(held.value).id_lists(texts, end_id)

    return encoded(text)


def decode(ids: Column, spark: SparkSession, model_file: str) -> Column:
    """The text behind token ids. End ids have none; null counts as no ids."""
    held = held_model(spark, model_file)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = piece_processor(held.value)
        for rows in batches:
            yield pd.Series([pieces.decode(r.tolist()) if r is not None and len(r) else "" for r in rows], dtype=object)

    return decoded(ids)
