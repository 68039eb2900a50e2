"""Corpus jobs over a folder of Parquet tables; each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import alignment, decontamination, hilbert, language, packing, pieces, quality_model, quality_rules, secrets, similarity, token_files, toxicity
from wardlens.llm.corpus import id_bucket, stored
from wardlens.llm.token_files import END_ID, default_tokenizer
from wardlens.plans.workspace import work_path
from wardlens.sources.tables import read_table

SHARDS = 8
GOOD_ENOUGH = 0.3


def _scored(docs: DataFrame, held_out: Column, score: Column, least: float) -> DataFrame:
    rows = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    return _scored(docs, held_out, toxicity.score(docs, toxicity.fit(docs, labels, ~held_out)), 0.5)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is never learned from."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    return _scored(docs, held_out, quality_model.score(docs, quality_model.fit(docs, labels, ~held_out)), GOOD_ENOUGH)


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and the places."""
    return decontamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def curve_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents into eight shards of equal row counts, near in language, source and size; return what they hold."""
    docs = read_table(spark, tables, "documents")
    size = lambda data: (F.octet_length(data) + 1).cast("long")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = hilbert.assign_shards(docs, "doc_id", {"lang": F.col("lang"), "source": F.col("source"), "size": size(data)}, SHARDS)
    path = work_path(spark, "shards", uuid.uuid4().hex)
    hilbert.write_shards(placed, path)
    written = hilbert.read_shards(placed, path)
    return written.select("doc_id", size(data).alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document, those in nested encodings included."""
    docs = read_table(spark, tables, "documents")
    rows = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found.open", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.select("doc_id", *map(count, secrets.KINDS), F.sha2(text("found.open"), 256).alias("base_sha256"), text("found.all").alias("spans"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a third of the ids is never learned from."""
    docs = read_table(spark, tables, "documents")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    said = language.identify(docs, language.fit(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), said.alias("said")).select("doc_id", "held_out", "said.lang_pred", "said.score", "said.ambiguous")


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of every document as ORC files and return what they hold."""
    path = work_path(spark, "tokens", uuid.uuid4().hex)
    token_files.write_token_files(read_table(spark, tables, "documents"), path, default_tokenizer(), END_ID)
    return token_files.token_digests(spark, path)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similarity.near_duplicates(read_table(spark, tables, "documents"))


def length_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's length bucket and batch."""
    docs = read_table(spark, tables, "documents")
    return packing.pack(docs.select("doc_id", token_files.token_count(F.col("text"), spark, default_tokenizer()).alias("length")))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.measure(read_table(spark, tables, "documents"))


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with a sentencepiece model, decode its ids again, and return digests of both.

    The ids are stored in between, so a task needs one Python worker at a time, not one for each direction.
    """
    model = pieces.default_model()
    rows = stored(read_table(spark, tables, "documents").select("doc_id", pieces.encode(F.col("text"), spark, model).alias("ids")))
    rows = rows.withColumn("decoded", pieces.decode(F.col("ids"), spark, model))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document, and how usual their pairs are."""
    docs, model = read_table(spark, tables, "documents"), pieces.default_model()
    found = alignment.align(alignment.distinct_texts(docs).where("text <> ''"), alignment.default_tokenizer(), model)
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = stored(found.select(alignment.text_key(F.col("text")).alias("text_key"), "copies", "n_a", "n_b", "n_groups", "links", groups))
    measures = alignment.with_pair_measures(found, alignment.pair_counts(found), model)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = alignment.to_documents(docs.select("doc_id", "text"), measures.select("text_key", *numbers, "groups_sha256"))
    return rows.select("doc_id", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
