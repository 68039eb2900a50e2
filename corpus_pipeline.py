"""From raw documents to training batches.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is written and read again before the
next stage. All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import decontamination, language, packing, secrets, similarity
from wardlens.llm.corpus import stored
from wardlens.llm.token_files import default_tokenizer, token_count
from wardlens.plans.workspace import work_path
from wardlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language of the labelled texts, and fill in missing languages.

    Without any labelled text to learn from, all documents stay as they are.
    """
    model = language.fit(docs, F.lit(True))
    if model is None:
        return docs
    said = language.identify(docs, model)
    known = (F.col("_said.lang_pred") != language.UNDETERMINED) & (F.col("_said.loss") <= model.most_loss)
    return docs.withColumn("_said", said).where(known).withColumn("lang", F.coalesce("lang", "_said.lang_pred")).drop("_said")


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with a stored `_key` of their own, since ids may be null or repeated."""
    return stored(docs.withColumn("_key", F.monotonically_increasing_id()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows = keyed(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    members = similarity.near_duplicates(rows, "_key").select("_key", "component_id").join(rows.select("_key", "doc_id"), "_key")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first._key")
    return rows.join(kept, "_key", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    rows = keyed(docs)
    found = decontamination.contaminated(rows, read_table(spark, tables, "benchmark"), "_key").select("_key").distinct()
    return rows.join(found, "_key", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in texts, and count the characters anew."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text"))["all"]))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Length bucket and batch of every document. Its text's hash tells apart rows whose ids are null or repeated."""
    length = token_count(F.col("text"), spark, default_tokenizer()).alias("length")
    return packing.pack(docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), length), keep=["text_sha256"])


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, tables, "documents")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
