"""Token ids in ORC files.

Documents lie in ascending order of their ids, so stripe and row-group
statistics prune ranges of ids, and Bloom filters prune single ones. ORC's
integer run-length encoding packs the token ids. Stripes are read in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.chunk_table import unpacked, word_table

#: Ends every document.
END_ID = 2
#: Texts of an Arrow batch that are Python strings at the same time. Words common to them are looked up once.
UNPACKED_TEXTS = 1024
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(16 << 20), "compression": "zstd"}


def default_tokenizer() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(text: Column, spark: SparkSession, tokenizer_file: str, end_id: int) -> Column:
    """Token ids of a text and end_id; a null text is empty. The tokenizer's definition is sent to the tasks."""
    held = _definition(spark, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield word_table(held.value).id_lists(texts, end_id, UNPACKED_TEXTS)

    return encode(text)


def token_count(text: Column, spark: SparkSession, tokenizer_file: str) -> Column:
    """How many token ids a text has, end id included; a null text has only the end id."""
    held = _definition(spark, tokenizer_file)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [word_table(held.value).counts(part) + 1 for part in unpacked(texts, UNPACKED_TEXTS)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count(text)


def _definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write (doc_id, n_tokens, ids) as ORC, in ascending order of ids over all files; nulls come first."""
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select("doc_id", token_ids(F.col("text"), docs.sparkSession, tokenizer_file, end_id).alias("ids"))
    encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids); filters on doc_id are pushed down to stripes and Bloom filters."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(path)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read back from token files; start counts the ids of all documents before.

    Each file's lengths are summed up apart from the others and shifted by the sizes of the files before it.
    """

    @F.pandas_udf("long")
    def crc(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in ids], dtype="int64")

    rows = read_token_files(spark, path).select("doc_id", "n_tokens", crc("ids").alias("ids_crc32"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    sizes = read_token_files(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("size"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("doc_id", "block", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return rows.join(F.broadcast(offsets), "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
